"""Model inputs: Box-Cox, financial status, validity, vectors and scaling."""

import pytest

from clientscore.operators import records as R
from clientscore.operators import scoring as S

NEEDS = (
    "id BIGINT, age INT, gender INT, family_members INT, financial_education FLOAT, risk_propensity FLOAT, "
    "income FLOAT, wealth FLOAT, income_investment INT, accumulation_investment INT, financial_status FLOAT, "
    "client_id BIGINT, created_at TIMESTAMP"
)


def _needs(spark, rows):
    full = [(i, 40, 1, 2, edu, None, inc, w, 1, 0, 9.0, 7, None) for i, inc, w, edu in rows]
    return spark.createDataFrame(full, NEEDS)


def test_feature_table(spark):
    rows = [(1, 1.0, 1.0, 0.5), (2, 50.0, 100.0, 0.5), (3, 200.0, 1000.0, 0.0), (4, 0.0, 100.0, 0.5),
            (5, None, 100.0, 0.5), (6, 50.0, 0.0, 0.5), (7, 50.0, None, 0.5), (8, -1.0, -1.0, 0.5),
            (9, -1.0, 100.0, 0.5), (10, float("nan"), 100.0, 0.5)]
    needs = _needs(spark, rows)
    feats = {r["id"]: r for r in R.prepare_features(needs).collect()}
    assert sorted(feats) == [1, 2, 3, 4, 5]
    assert feats[1]["income_bc"] == 0 and feats[1]["wealth_bc"] == 0 and feats[1]["financial_status"] == 0
    assert feats[2]["income_bc"] == pytest.approx(7.491456, abs=1e-5)
    assert feats[2]["wealth_bc"] == pytest.approx(6.364364, abs=1e-5)
    assert feats[2]["financial_status"] == pytest.approx(2.302585, abs=1e-5)
    assert feats[3]["income_bc"] == pytest.approx(13.119011, abs=1e-5)
    assert feats[3]["wealth_bc"] == pytest.approx(11.354501, abs=1e-5)
    assert feats[4]["income_bc"] == pytest.approx(-1 / 0.3026418664067109, rel=1e-6)
    assert feats[5]["income_bc"] == feats[4]["income_bc"]
    rejects = {r["id"]: r["reason"] for r in R.reject_invalid_records(needs).collect()}
    assert rejects == {6: "bad_wealth", 7: "bad_wealth", 8: "bad_wealth", 9: "negative_income", 10: "negative_income"}


def test_boxcox_and_status_of_every_row(spark):
    needs = _needs(spark, [(1, None, None, None), (2, -1.0, -2.0, 0.5), (3, 50.0, 100.0, 0.0)])
    bc = {r["id"]: (r["income_bc"], r["wealth_bc"]) for r in R.boxcox_features(needs).collect()}
    assert bc[1][0] == pytest.approx(-1 / 0.3026418664067109, rel=1e-6)
    assert bc[2] == (None, None)
    fs = {r["id"]: r["financial_status"] for r in R.financial_status_feature(needs).collect()}
    assert fs == {1: None, 2: None, 3: 0.0}


def test_scan_reads_null_as_zero(spark):
    needs = spark.createDataFrame([(1,) + (None,) * 12], NEEDS)
    row = R.scan_needs(needs).first()
    assert all(v == 0 for v in row[1:])


def test_scaling(spark):
    needs = _needs(spark, [(1, 50.0, 100.0, 0.5)])
    feats = R.prepare_features(needs)
    vec = R.feature_vectors(feats).first()["features"]
    means = [1.0] * 9
    scales = [2.0] * 9
    scaled = S.scale_features(feats, means, scales).first()["scaled"]
    assert scaled == pytest.approx([(v - 1.0) / 2.0 for v in vec])


def test_scaler_validation(spark):
    rows = [(0, "a", 1.0, 1.0), (1, "b", 1.0, 0.0), (2, "c", float("nan"), 1.0), (3, "d", 1.0, 1.0),
            (3, "d", 1.0, 1.0), (11, "x", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "feature_index INT, feature STRING, mean DOUBLE, scale DOUBLE")
    got = {r["feature_index"]: (r["ok"], r["problem"]) for r in S.validate_scaler(df).collect()}
    assert got[0] == (True, None)
    assert got[1] == (False, "bad_scale")
    assert got[2] == (False, "bad_mean")
    assert got[3] == (False, "duplicate")
    assert got[4] == (False, "missing")
    assert got[11] == (False, "unexpected_index")
    with pytest.raises(S.ScalerError):
        S.load_scaler(df)
