"""Write-back log compaction and merge laws."""

import datetime as dt

from clientscore.operators import writeback as WB

NEEDS = (
    "id BIGINT, age INT, gender INT, family_members INT, financial_education FLOAT, risk_propensity FLOAT, "
    "income FLOAT, wealth FLOAT, income_investment INT, accumulation_investment INT, financial_status FLOAT, "
    "client_id BIGINT, created_at TIMESTAMP"
)
LOG = "id BIGINT, risk_propensity FLOAT, financial_status FLOAT, batch_id BIGINT, scored_at TIMESTAMP"
T0 = dt.datetime(2026, 3, 1)


def _needs(spark):
    return spark.createDataFrame(
        [(5001, 30, 1, 2, 0.5, None, 10.0, None, 1, 1, None, 7, T0), (5002, None, 0, 1, 0.1, 0.2, 3.0, 4.0, 0, 0, 1.0, None, T0)],
        NEEDS,
    )


def test_only_score_and_status_change(spark):
    log = spark.createDataFrame([(5001, 0.342, 0.342, 0, T0), (9999, 0.5, 0.5, 0, T0)], LOG)
    out = {r["id"]: r for r in WB.write_back_scores(_needs(spark), log).collect()}
    assert len(out) == 2
    assert abs(out[5001]["risk_propensity"] - 0.342) < 1e-6 and abs(out[5001]["financial_status"] - 0.342) < 1e-6
    assert out[5001]["wealth"] is None and out[5001]["income"] == 10.0
    assert out[5002]["risk_propensity"] == 0.2 or abs(out[5002]["risk_propensity"] - 0.2) < 1e-6


def test_latest_order_and_idempotence(spark):
    log = spark.createDataFrame(
        [(1, 0.1, 1.0, 1, T0), (1, 0.3, None, 2, T0), (1, 0.2, 5.0, 2, T0), (1, None, 9.0, 3, T0),
         (1, float("nan"), 9.0, 4, T0), (2, 0.5, None, 1, T0), (2, 0.5, 1.0, 1, T0)],
        LOG,
    )
    latest = {r["id"]: (round(r["risk_propensity"], 4), r["financial_status"], r["batch_id"]) for r in WB.latest_scores(log).collect()}
    assert latest == {1: (0.3, None, 2), 2: (0.5, 1.0, 1)}
    needs = _needs(spark)
    once = WB.write_back_scores(needs, log)
    twice = WB.write_back_scores(once, log)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
