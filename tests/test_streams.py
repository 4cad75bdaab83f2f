"""Streaming companions: per-minute load with late rows, insert capture, write-back, across micro-batches."""

import datetime as dt
import json
import os

from clientscore.operators import messages as M
from clientscore.operators import writeback as WB
from clientscore.runtime import write_table
from clientscore.sources.tables import SCHEMAS, Tables
from clientscore.streaming import jobs as SJ
from clientscore.streaming.state import batch_dir

T = dt.datetime(2026, 3, 1, 10, 0, 0)


def _dump(spark, folder, k, rows):
    data = [(seq, None, json.dumps({"id": i, "client_id": c}).encode(), "t", 0, seq, T + dt.timedelta(seconds=sec))
            for seq, i, c, sec in rows]
    spark.createDataFrame(data, SCHEMAS["notifications"]).coalesce(1).write.parquet(os.path.join(folder, f"part-{k:03d}"))


def test_per_minute_counts_include_late_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "topic")
    chunks = [
        [(1, 1, 7, 5), (2, 2, 8, 70)],
        [(3, 3, 7, 130), (3, 3, 7, 130), (4, 4, None, 10)],   # a copy and a message late by two minutes
        [(5, 5, 9, 15)],
    ]
    for k, rows in enumerate(chunks):
        _dump(spark, src, k, rows)
    paths = SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
    stream = SJ.file_stream(spark, src + "/*", "notifications", max_files_per_trigger=1)
    got = {r["minute"]: (r["n_messages"], r["n_clients"]) for r in SJ.run_requests_per_minute_stream(spark, stream, paths).collect()}
    batch = spark.read.schema(SCHEMAS["notifications"]).parquet(src + "/*")
    exact = {r["minute"]: (r["n_messages"], r["n_clients"]) for r in M.requests_per_minute(batch).collect()}
    assert got == exact
    assert exact[T] == (3, 2)


def test_capture_stream_publishes_each_insert_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "needs")
    schema = SCHEMAS["needs"]
    for k, ids in enumerate([[1, 2], [3], [4, 5]]):
        rows = [(i,) + (None,) * 10 + (None if i == 3 else 70 + i, T) for i in ids]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"part-{k:03d}"))
    paths = SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
    stream = lambda: SJ.file_stream(spark, src + "/*", "needs", max_files_per_trigger=1)
    SJ.run_capture_stream(spark, stream(), paths)
    again = SJ.run_capture_stream(spark, stream(), paths)  # a restart reads nothing twice
    got = {r["id"]: (r["msg_key"], json.loads(r["value"])) for r in again.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[3] == (None, {"id": 3, "client_id": None})
    assert got[1] == (b"71", {"id": 1, "client_id": 71})


def test_write_back_stream_equals_batch(spark, scratch_dir):
    needs_rows = [(i, 30, 1, 2, 0.5, None, 10.0, 5.0, 1, 0, None, 7, T) for i in (1, 2, 3)]
    base = os.path.join(scratch_dir, "base")
    spark.createDataFrame(needs_rows, SCHEMAS["needs"]).write.parquet(os.path.join(base, "needs.parquet"))
    log = os.path.join(scratch_dir, "log")
    chunks = [
        [(1, 0.4, 1.0, 2, T), (2, 0.2, 2.0, 1, T)],
        [(1, 0.9, 3.0, 1, T), (2, 0.3, None, 1, T + dt.timedelta(seconds=1)), (9, 0.5, 0.5, 1, T)],
        [(1, float("nan"), 3.0, 5, T), (3, None, 1.0, 4, T), (2, 0.3, None, 1, T + dt.timedelta(seconds=1))],
    ]
    for k, rows in enumerate(chunks):
        spark.createDataFrame(rows, SCHEMAS["score_log"]).coalesce(1).write.parquet(os.path.join(log, f"part-{k:03d}"))
    paths = SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
    stream = SJ.file_stream(spark, log + "/*", "score_log", max_files_per_trigger=1)
    got = sorted(tuple(r) for r in SJ.run_write_back_stream(spark, lambda: Tables(spark, base), stream, paths).collect())
    needs = spark.read.schema(SCHEMAS["needs"]).parquet(os.path.join(base, "needs.parquet"))
    full_log = spark.read.schema(SCHEMAS["score_log"]).parquet(log + "/*")
    exact = sorted(tuple(r) for r in WB.write_back_scores(needs, full_log).collect())
    assert got == exact
    by_id = {r[0]: r for r in got}
    assert abs(by_id[1][5] - 0.4) < 1e-6 and by_id[2][10] is None and by_id[3][5] is None


def _write_pairs(spark, paths, batch_id, products_of):
    pairs = [(i, p) for i, products in products_of.items() for p in products]
    write_table(spark.createDataFrame([(i,) for i in products_of], "id BIGINT"), batch_dir(paths.output, "scored", batch_id))
    write_table(spark.createDataFrame(pairs, "id BIGINT, product_id BIGINT"), batch_dir(paths.output, "pairs", batch_id))


def test_pairs_of_records_scored_once_are_not_shuffled(spark, scratch_dir):
    paths = SJ.StreamPaths.under(scratch_dir)
    _write_pairs(spark, paths, 0, {1: [10, 11], 2: [10]})
    _write_pairs(spark, paths, 1, {3: [10, 12], 4: []})
    pairs = SJ.read_pairs(spark, paths)
    assert sorted(map(tuple, pairs.collect())) == [(1, 10), (1, 11), (2, 10), (3, 10), (3, 12)]
    final_plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Final Plan" in final_plan and "Exchange" not in final_plan


def test_pairs_of_records_scored_again_come_once(spark, scratch_dir, monkeypatch):
    paths = SJ.StreamPaths.under(scratch_dir)
    _write_pairs(spark, paths, 0, {i: [10, 11] for i in range(200)})
    _write_pairs(spark, paths, 1, {i: [11, 12] for i in range(0, 400, 5)})  # a changed record has other products
    _write_pairs(spark, paths, 2, {0: [10], 5: []})
    exact = {(i, p) for i in range(200) for p in (10, 11)} | {(i, p) for i in range(0, 400, 5) for p in (11, 12)}
    for rows in (SJ.MARK_ROWS, 1):  # with one row of marks nearly all ids share one
        monkeypatch.setattr(SJ, "MARK_ROWS", rows)
        assert sorted(map(tuple, SJ.read_pairs(spark, paths).collect())) == sorted(exact)
