"""The network evaluated as expressions against a plain NumPy forward pass, and its validation."""

import numpy as np
import pytest

from clientscore.functions.network import DenseNetwork, ModelError, apply_network, forward_numpy
from clientscore.operators import scoring as S


def _rows(shape, acts, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    fan = shape[0]
    for li, (units, act) in enumerate(zip(shape[1:], acts), start=1):
        for u in range(units):
            for s in range(-1, fan):
                rows.append((li, u, s, float(rng.normal(0, 0.5)), act))
        fan = units
    return rows


SCHEMA = "layer INT, unit INT, source INT, weight DOUBLE, activation STRING"


def test_expressions_match_numpy(spark):
    rows = _rows((9, 16, 8, 1), ("relu", "tanh", "sigmoid"))
    net = S.load_network(spark.createDataFrame(rows, SCHEMA))
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 9))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id BIGINT, " + ", ".join(f"x{i} DOUBLE" for i in range(9)))
    out = apply_network(df, net, [f"x{i}" for i in range(9)], "y", keep=["id"]).orderBy("id").collect()
    assert [r["y"] for r in out] == pytest.approx(list(forward_numpy(net, x)), rel=1e-12, abs=1e-12)


def test_model_validation_flags_bad_layers(spark):
    rows = _rows((9, 4, 2), ("relu", "linear"))
    rows = [r for r in rows if not (r[0] == 1 and r[1] == 2 and r[2] == 5)]  # a missing weight
    rows.append((3, 0, -1, 0.1, "softmax"))
    got = {r["layer"]: (r["fan_in"], r["units"], r["activation"], r["ok"]) for r in S.validate_model(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == (9, 4, "relu", False)
    assert got[2] == (4, 2, "linear", True)
    assert got[3][3] is False
    with pytest.raises(ModelError):
        S.load_network(spark.createDataFrame(rows, SCHEMA))


def test_stored_model_is_valid(spark):
    from conftest import data_dir
    from clientscore.sources.tables import read_table

    weights = read_table(spark, data_dir("sf0.001"), "model_weights")
    assert all(r["ok"] for r in S.validate_model(weights).collect())
    assert isinstance(S.load_network(weights), DenseNetwork)


def test_scoring_plan_has_no_python(spark):
    from conftest import data_dir
    from clientscore.jobs import batch as B

    plan = B.score_risk(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_udf_scoring_agrees_with_expressions(spark):
    from conftest import data_dir
    from clientscore.operators import records as R
    from clientscore.sources.tables import Tables
    from clientscore.plans.scoring import RiskModel

    t = Tables(spark, data_dir("sf0.001"))
    m = RiskModel.load(t.scaler_stats, t.model_weights)
    feats = R.prepare_features(t.needs)
    a = {r["id"]: r["risk_propensity"] for r in S.score_risk(feats, m.means, m.scales, m.network, method="expressions").collect()}
    b = {r["id"]: r["risk_propensity"] for r in S.score_risk(feats, m.means, m.scales, m.network, method="udf").collect()}
    assert a.keys() == b.keys() and len(a) > 0
    assert max(abs(a[k] - b[k]) for k in a) <= 1e-6
