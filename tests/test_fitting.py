"""Refitting: Box-Cox exponents against a brute-force search, and the retrained model's quality."""

import numpy as np

from clientscore.jobs import batch as B
from clientscore.jobs import fitting as FT
from clientscore.sources.tables import read_table
from conftest import data_dir


def _profile(x, lam):
    y = np.log(x) if abs(lam) < 1e-12 else (x ** lam - 1) / lam
    return (lam - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())


def test_boxcox_lambdas_maximise_likelihood(spark):
    base = data_dir("sf0.001")
    needs = read_table(spark, base, "needs").toPandas()
    got = {r["feature"]: (r["n"], r["lambda"]) for r in B.fit_boxcox_lambdas(spark, base).collect()}
    for col in ("income", "wealth"):
        x = needs[col].dropna().to_numpy(dtype=float)
        x = x[x > 0]
        grid = np.linspace(-2, 2, 40001)
        best = grid[np.argmax([_profile(x, l) for l in grid])]
        n, lam = got[col]
        assert n == len(x)
        assert abs(lam - best) <= max(1e-3 * abs(best), 2e-4)


def test_retrained_model_beats_median(spark):
    base = data_dir("sf0.01")
    pred = FT.train_risk_model(spark, base).toPandas().set_index("id")["predicted"]
    assert pred.between(0, 1).all()
    needs = read_table(spark, base, "needs").select("id", "risk_propensity").toPandas().set_index("id")
    lab = needs["risk_propensity"].dropna()
    joined = lab.to_frame("y").join(pred, how="inner")
    mae = (joined["y"] - joined["predicted"]).abs().mean()
    base_mae = (joined["y"] - joined["y"].median()).abs().mean()
    assert mae <= 0.6 * base_mae
