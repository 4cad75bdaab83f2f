"""The scoring stream over several micro-batches, with restarts, replays and a quota that binds."""

import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clientscore.operators import quota as Q
from clientscore.operators import records as R
from clientscore.operators import runs
from clientscore.plans import scoring as PLAN
from clientscore.operators import writeback as WB
from clientscore.sources.connectors import topic_messages
from clientscore.sources.models import ModelStore
from clientscore.sources.tables import SCHEMAS, Tables
from clientscore.streaming import jobs as SJ
from clientscore.streaming import state as STATE
from conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _parts(spark, base, folder):
    """The topic dump in three files that follow each other in seq, the second with copies of the first."""
    dump = spark.read.schema(SCHEMAS["notifications"]).parquet(os.path.join(base, "notifications.parquet"))
    third = dump.agg(F.max("seq")).first()[0] // 3
    bounds = [(-1, third), (third - 50, 2 * third), (2 * third, 4 * third)]
    for k, (low, high) in enumerate(bounds):
        dump.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.parquet(os.path.join(folder, f"part-{k}"))
        yield


def test_scores_reach_the_records_across_restarts_and_replays(spark, scratch_dir, monkeypatch):
    base, cap = data_dir("sf0.001"), 20
    topic, paths = os.path.join(scratch_dir, "topic"), SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
    tables = lambda: Tables(spark, base)
    monkeypatch.setattr(STATE, "FOLDED_EVERY", 2)
    for _ in _parts(spark, base, topic):  # each file meets a newly started stream
        stream = SJ.file_stream(spark, topic + "/*", "notifications", max_files_per_trigger=1)
        scored = SJ.run_scoring_stream(spark, tables, stream, paths, cap)
    t = tables()
    admitted = PLAN.admitted_requests(t.notifications, cap)
    assert admitted.groupBy("client_id").count().agg(F.max("count")).first()[0] == cap
    model = PLAN.RiskModel.load(t.scaler_stats, t.model_weights)
    expected = PLAN.score_and_count(t.needs.join(admitted.select("id").distinct(), "id", "left_semi"), model, t.products)
    assert _rows(scored.select("id", "n_products")) == _rows(expected.select("id", "n_products"))
    records = _rows(SJ.read_records(spark, tables, paths))
    assert records == _rows(WB.write_back(t.needs, scored))
    metrics = SJ.read_metrics(spark, paths).collect()
    assert len(metrics) == 3 and all(m.written_back == m.scored > 0 for m in metrics)
    assert runs.batch_throughput(SJ.read_progress(spark, paths)).count() == 3

    # Without the note that the last micro-batch ended, the next start processes it again.
    for name in (os.path.join(paths.checkpoint, "scoring", "commits", n) for n in ("2", ".2.crc")):
        os.remove(name)
    again = SJ.run_scoring_stream(spark, tables, stream, paths, cap)
    assert _rows(again.select("id", "n_products")) == _rows(expected.select("id", "n_products"))
    assert _rows(SJ.read_records(spark, tables, paths)) == records
    summary = runs.run_summary(SJ.read_progress(spark, paths)).collect()
    assert len(summary) == 4 and sum(r.failed for r in summary) == 1


def test_unusable_versions_are_passed_over_and_replays_keep_theirs(spark, scratch_dir):
    base = data_dir("sf0.001")
    topic, paths = os.path.join(scratch_dir, "topic"), SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
    store, weights = ModelStore(spark, os.path.join(scratch_dir, "models")), Tables(spark, base).model_weights
    versions = [weights, weights.where("layer != 2"), weights.withColumn("weight", -F.col("weight"))]
    run = lambda: SJ.run_scoring_stream(spark, lambda: Tables(spark, base), SJ.file_stream(spark, topic + "/*", "notifications"), paths, models=store)
    used = lambda: {(r.batch_id, r.version) for r in spark.read.parquet(os.path.join(paths.output, "model_versions")).collect()}
    for k, _ in enumerate(_parts(spark, base, topic)):  # the second version lacks a layer
        store.promote(store.save(versions[k]))
        run()
    assert used() == {(0, 1), (1, 1), (2, 3)}
    before = _rows(SJ.read_scored_requests(spark, paths))
    store.promote(1)
    for name in (os.path.join(paths.checkpoint, "scoring", "commits", n) for n in ("2", ".2.crc")):
        os.remove(name)
    run()
    assert used() == {(0, 1), (1, 1), (2, 3)} and _rows(SJ.read_scored_requests(spark, paths)) == before


def test_offsets_that_repeat_across_partitions_lose_nothing(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    # (seq, partition, offset, id); the third file repeats a message of the first.
    parts = [[(1, 0, 5, 1), (2, 0, 6, 2)], [(3, 1, 5, 3), (4, 1, 2, 4)], [(1, 0, 5, 1), (5, 0, 7, 5)]]
    for k, rows in enumerate(parts):
        data = [(s, None, json.dumps({"id": i, "client_id": 7}).encode(), "t", p, o, None) for s, p, o, i in rows]
        spark.createDataFrame(data, SCHEMAS["notifications"]).coalesce(1).write.parquet(os.path.join(topic, f"part-{k}"))
    stream = lambda: SJ.file_stream(spark, topic + "/*", "notifications", max_files_per_trigger=1)
    admitted = SJ.run_quota_stream(spark, stream(), SJ.StreamPaths.under(os.path.join(scratch_dir, "quota")))
    assert sorted(r.id for r in admitted.collect()) == [1, 2, 3, 4, 5]
    minutes = SJ.run_requests_per_minute_stream(spark, stream(), SJ.StreamPaths.under(os.path.join(scratch_dir, "minutes")))
    assert [(r.n_messages, r.n_clients) for r in minutes.collect()] == [(5, 1)]


def test_attempts_that_fail_stay_in_the_log(spark, scratch_dir):
    base, topic = data_dir("sf0.001"), os.path.join(scratch_dir, "topic")
    next(_parts(spark, base, topic))
    paths = SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
    source = lambda: SJ.file_stream(spark, topic + "/*", "notifications")
    broken = SimpleNamespace(**{t: getattr(Tables(spark, base), t) for t in ("needs", "scaler_stats", "model_weights")}, products=spark.range(1))
    with pytest.raises(Exception):
        SJ.run_scoring_stream(spark, lambda: broken, source(), paths)
    SJ.run_scoring_stream(spark, lambda: Tables(spark, base), source(), paths)
    progress = SJ.read_progress(spark, paths)
    failed, done = sorted(progress.collect(), key=lambda r: r.progress_id)
    assert failed.ended_at is None and failed.output_rows is None and failed.input_rows == done.input_rows > 0
    assert done.ended_at >= done.started_at and failed.batch_id == done.batch_id == 0
    counted = runs.batch_row_counts(progress).first()
    assert (counted.attempts, counted.completed, counted.output_rows) == (2, True, done.output_rows)


def test_outcomes_over_restarts(spark, scratch_dir):
    base, cap = data_dir("sf0.001"), 20
    topic, paths = os.path.join(scratch_dir, "topic"), SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
    tables = lambda: Tables(spark, base)
    for _ in _parts(spark, base, topic):
        outcomes = SJ.run_outcomes_stream(spark, tables, SJ.file_stream(spark, topic + "/*", "notifications"), paths, cap)
    whole = SJ.StreamPaths.under(os.path.join(scratch_dir, "whole"))
    SJ.run_scoring_stream(spark, tables, SJ.file_stream(spark, topic + "/part-[02]", "notifications"), whole, cap, with_outcomes=True)
    rows = _rows(outcomes)
    assert len(rows) == tables().notifications.select("seq").distinct().count() == len({r[0] for r in rows})
    in_both = {r[0] for r in _rows(SJ.read_outcomes(spark, whole))}
    assert in_both < {r[0] for r in rows}
    assert {"over_quota", "scored", "unknown_id", "not_json"} <= {r[3] for r in rows}
    scored = PLAN.admitted_requests(tables().notifications, cap).join(R.prepare_features(tables().needs), "id", "left_semi")
    assert {r[0] for r in rows if r[3] == "scored"} == {r.seq for r in scored.collect()}


def test_topic_known_by_partition_and_offset(spark, scratch_dir):
    topic, cap = os.path.join(scratch_dir, "topic"), 3
    # (partition, offset, id, client); clients keep to a partition, and the last file repeats an offset.
    parts = [[(0, 0, 1, 7), (0, 1, 2, 7), (1, 0, 9, 8)], [(1, 1, 9, 8), (0, 2, 1, 7), (0, 3, 4, 7)], [(0, 3, 4, 7), (0, 4, 5, 7), (1, 2, 3, 8), (1, 3, 1, 8)]]
    schema = "partition INT, offset BIGINT, key BINARY, value BINARY"
    for k, rows in enumerate(parts):
        data = [(p, o, str(c).encode(), json.dumps({"id": i, "client_id": c}).encode()) for p, o, i, c in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(topic, f"part-{k}"))
    for per_batch in (1, 3):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch).parquet(topic + "/*")
        admitted = SJ.run_quota_stream(spark, topic_messages(stream), SJ.StreamPaths.under(os.path.join(scratch_dir, f"job{per_batch}")), cap)
        assert sorted(r.id for r in admitted.collect()) == [1, 1, 2, 3, 9, 9]
    seqs = topic_messages(spark.read.schema(schema).parquet(topic + "/*")).select((F.col("seq") / Q.BLOCK_SEQS).cast("bigint")).distinct().count()
    assert seqs == 2


def test_counts_are_added_up_now_and_then(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(STATE, "ADDED_UP_EVERY", 2)
    one = spark.sql("SELECT 7L AS client_id UNION ALL SELECT NULL")
    for k in range(5):
        assert all(r.admitted == k for r in STATE.admitted_before(spark, scratch_dir, k).collect())
        STATE.save_admitted(one, scratch_dir, k)
    assert STATE.admitted_before(spark, scratch_dir, 5).count() == 2
