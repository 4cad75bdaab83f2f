"""Approximate reports against exact answers, and the progress-log reports on hand-made rows."""

import datetime as dt

import numpy as np

from clientscore.jobs import batch as B
from clientscore.operators import runs as RUN
from compare import duckdb_connection
from conftest import data_dir
from clientscore.jobs.expected_sql import MESSAGES_CTE, _with


def test_distinct_clients_within_five_percent(spark):
    base = data_dir("sf0.01")
    got = {r["day"]: r["n_clients"] for r in B.distinct_clients_approx(spark, base).collect()}
    exact = duckdb_connection(base).execute(_with(MESSAGES_CTE) + """
        SELECT (published_at AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT client_id) AS n FROM requests GROUP BY 1
    """).fetchall()
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters(spark):
    base = data_dir("sf0.01")
    got = {r["client_id"]: r["share"] for r in B.heavy_hitter_clients_approx(spark, base).collect()}
    exact = duckdb_connection(base).execute(_with(MESSAGES_CTE) + """
        SELECT client_id, count(*) / (SELECT count(*) FROM requests) AS share FROM requests GROUP BY client_id
    """).fetchall()
    for client, share in exact:
        if share >= 0.01:
            assert client in got and abs(got[client] - share) <= 0.001
        if share < 0.009:
            assert client not in got


def test_quantiles_rank_bound(spark):
    base = data_dir("sf0.01")
    scores = np.array([r[0] for r in B.score_risk(spark, base).select("risk_propensity").collect()])
    n = len(scores)
    for r in B.score_quantiles_approx(spark, base).collect():
        v, p = r["value"], r["p"]
        assert v in set(scores.tolist())
        assert (scores < v).sum() / n <= p + 0.01
        assert (scores <= v).sum() / n >= p - 0.01


T = dt.datetime(2026, 3, 1)


def _runs(spark, rows):
    return spark.createDataFrame(
        rows, "progress_id BIGINT, run_id STRING, batch_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, "
        "input_rows BIGINT, output_rows BIGINT",
    )


def test_progress_reports(spark):
    s = lambda k: T + dt.timedelta(seconds=k)
    rows = [
        (0, "a", 0, s(0), s(1), 0, 0),        # empty batch before the first non-empty one
        (1, "a", 1, s(2), None, 10, None),     # failed attempt, retried
        (2, "a", 1, s(3), s(5), 10, 3000),
        (3, "a", 2, s(6), s(8), 5, 2500),
        (4, "b", 3, s(10), None, 7, None),     # a run that never completes a batch
    ]
    df = _runs(spark, rows)
    counts = {r["batch_id"]: tuple(r[1:]) for r in RUN.batch_row_counts(df).collect()}
    assert counts[1] == (2, True, "a", 10, 3000)
    assert counts[3] == (1, False, "b", 7, None)
    thr = [tuple(r) for r in RUN.batch_throughput(df).orderBy("batch_id").collect()]
    assert [(r[1], r[2], r[3], r[4], r[6]) for r in thr] == [(1, 3000, 3000, 2.0, False), (2, 2500, 5500, 5.0, True)]
    summary = {r["run_id"]: r for r in RUN.run_summary(df).collect()}
    assert (summary["a"]["batches"], summary["a"]["attempts"], summary["a"]["failed"], summary["a"]["empty"]) == (3, 4, 1, 1)
    assert summary["b"]["ended_at"] is None


def test_nearest_rank_quantiles_match_brute_force(spark):
    from clientscore.operators.reports import nearest_rank_quantiles

    rng = np.random.default_rng(11)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 3000), rng.integers(0, 200, 3000))]  # many ties
    df = spark.createDataFrame(rows, "g INT, v DOUBLE")
    got = {r["g"]: (r["n"], r["q0"], r["q1"], r["q2"]) for r in nearest_rank_quantiles(df, "g", "v", (0.01, 0.5, 0.95), accuracy=100).collect()}
    for g in range(3):
        vals = np.sort([v for gg, v in rows if gg == g])
        n = len(vals)
        expect = tuple(vals[max(int(np.ceil(p * n)), 1) - 1] for p in (0.01, 0.5, 0.95))
        assert got[g] == (n, *expect)
