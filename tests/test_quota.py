"""Lifetime quota: batch ranking, resumed counts, and the stateful stream across restarts."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientscore.operators import quota as Q
from clientscore.streaming import jobs as SJ

REQ = "seq BIGINT, id BIGINT, client_id BIGINT"


def _payloads(spark, rows):
    """Notification rows (seq, value) for (seq, id, client_id) requests."""
    import json

    data = [(s, json.dumps({"id": i, "client_id": c}).encode()) for s, i, c in rows]
    return spark.createDataFrame(data, "seq BIGINT, value BINARY")


def test_quota_of_three_batch(spark):
    rows = [(1, 1, 7), (2, 2, 7), (3, 3, 8), (4, 4, 7), (5, 5, 7), (6, 6, 8), (7, 7, None),
            (8, 8, 7), (9, 9, 9), (10, 9, 9), (11, 999, 9), (12, 10, 9)]
    df = spark.createDataFrame(rows, REQ)
    got = sorted(r["seq"] for r in Q.quota_admit(df, cap=3).collect())
    assert got == [1, 2, 3, 4, 6, 7, 9, 10, 11]


def test_copies_count_once(spark):
    rows = [(1, 1, 7), (1, 1, 7), (2, 2, 7), (3, 3, 7)]
    got = sorted(r["seq"] for r in Q.quota_admit(spark.createDataFrame(rows, REQ), cap=2).collect())
    assert got == [1, 2]


def test_rank_goes_on_from_block_to_block(spark):
    rows = [(s, s, c) for s in range(40) for c in ([0, None][s % 2],)] + [(4, 4, 0), (41, 41, 5)]
    df = spark.createDataFrame(rows, REQ)
    for block_seqs in (1, 4, 7, 100):
        got = sorted((r["client_id"] is None, r["rank"], r["seq"]) for r in Q.ranked_within_cap(df, 9, block_seqs).where("seq < 40").collect())
        assert got == [(unnamed, k + 1, 2 * k + unnamed) for unnamed in (False, True) for k in range(9)]


def test_resume_from_saved_state(spark):
    rows = [(1, 1, 7), (2, 2, 7), (3, 3, None), (4, 4, None), (5, 5, 8)]
    state = spark.createDataFrame([(7, 2), (None, 1), (7, 2)], "client_id BIGINT, admitted INT")
    got = sorted(r["seq"] for r in Q.quota_admit(spark.createDataFrame(rows, REQ), 3, state).collect())
    assert got == [1, 3, 4, 5]
    upd = {r["client_id"]: tuple(r[1:]) for r in Q.quota_state_update(spark.createDataFrame(rows, REQ), state, 3).collect()}
    assert upd == {7: (2, 2, 1, 3), None: (1, 2, 2, 3), 8: (0, 1, 1, 1)}


def test_exhausted_clients(spark):
    rows = [(1, 1, 7), (2, 2, 7), (3, 3, 7), (4, 4, 8)]
    state = spark.createDataFrame([(7, 1), (9, 5)], "client_id BIGINT, admitted INT")
    got = {r["client_id"]: tuple(r[1:]) for r in Q.quota_exhausted_clients(spark.createDataFrame(rows, REQ), state, 3).collect()}
    assert got == {7: (1, 2, 3), 9: (0, None, None)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=40), st.integers(1, 5))
def test_admitted_is_min_of_received_and_cap(spark, reqs, cap):
    rows = [(seq, i, c) for seq, (c, i) in enumerate(reqs)]
    admitted = Q.quota_admit(spark.createDataFrame(rows, REQ), cap).groupBy("client_id").count().collect()
    got = {r["client_id"]: r["count"] for r in admitted}
    received = {}
    for _, _, c in rows:
        received[c] = received.get(c, 0) + 1
    assert got == {c: min(n, cap) for c, n in received.items()}


def _write_chunks(spark, folder, chunks, start=0):
    for k, rows in enumerate(chunks, start=start):
        _payloads(spark, rows).withColumn("msg_key", F.lit(None).cast("binary")).withColumn(
            "topic", F.lit("t")).withColumn("partition_id", F.lit(0)).withColumn(
            "log_offset", F.col("seq")).withColumn("published_at", F.current_timestamp()).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{k:03d}"))


def test_stream_equals_batch_across_restart(spark, scratch_dir):
    batches = [
        [(1, 1, 7), (2, 2, 7), (3, 3, 8)],
        [(4, 4, 7), (5, 5, 7), (6, 6, 8), (7, 7, None)],
        [(8, 8, 7), (9, 9, 9), (10, 9, 9), (11, 999, 9), (12, 10, 9), (12, 10, 9)],
    ]
    src = os.path.join(scratch_dir, "topic")
    paths = SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
    _write_chunks(spark, src, batches[:1])
    stream = lambda: SJ.file_stream(spark, src + "/*", "notifications", max_files_per_trigger=1)
    SJ.run_quota_stream(spark, stream(), paths, cap=3)
    # a restart: a new query on the same checkpoint continues the counts
    _write_chunks(spark, src, batches[1:], start=1)
    got = sorted(r["seq"] for r in SJ.run_quota_stream(spark, stream(), paths, cap=3).collect())
    assert got == [1, 2, 3, 4, 6, 7, 9, 10, 11]


def test_quota_limits_each_client_before_the_shuffle(spark):
    rows = [(i, i, i % 3) for i in range(50)]
    plan = Q.quota_admit(spark.createDataFrame(rows, REQ), cap=4)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
