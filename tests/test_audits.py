"""Events joined by time, erasure and outdated recommendations over several runs."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from clientscore.jobs import audits
from clientscore.jobs import batch
from clientscore.operators import history as H
from clientscore.operators import quota as Q
from clientscore.sources.tables import Tables, table_path
from conftest import data_dir

T = dt.datetime(2026, 3, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_best_event_before_and_after(spark):
    rng = random.Random(3)
    # Times in half hours over ten days, so blocks without events and equal times occur; id 1 has most of the rows.
    draw = lambda n: [(k, rng.choice([1, 1, 1, 2, 3]), rng.randrange(480)) for k in range(n)]
    rows, events = draw(300), [e for e in draw(60) if e[1] != 3]
    when = lambda h: T + dt.timedelta(minutes=30 * h)
    left = spark.createDataFrame([(k, i, when(h)) for k, i, h in rows], "k INT, id BIGINT, at TIMESTAMP")
    right = spark.createDataFrame([(k, i, when(h)) for k, i, h in events + events[:9]], "number INT, id BIGINT, time TIMESTAMP")
    before = H.with_best_event(left, "at", right, "time", F.col("number"), "found")
    want = {k: max((n for n, j, g in events if j == i and g <= h), default=None) for k, i, h in rows}
    assert {r.k: r.found for r in before.collect()} == want and before.count() == len(rows)
    after = H.with_best_event(left, "at", right, "time", F.col("time"), "found", after=True)
    want = {k: min((when(g) for n, j, g in events if j == i and g >= h), default=None) for k, i, h in rows}
    assert {r.k: r.found for r in after.collect()} == want


def test_erasure_is_complete_and_leaves_the_quota(spark, scratch_dir):
    base, cap = data_dir("sf0.001"), 20
    clean = os.path.join(scratch_dir, "clean")
    report = audits.erase_deleted_records(spark, base, cap, output=clean)
    lost = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    before, after = Tables(spark, base), Tables(spark, clean)
    for name in ("needs", "score_log", "needs_changes", "notifications"):
        old, new = getattr(before, name), getattr(after, name)
        assert lost[name] > 0 and new.exceptAll(old).isEmpty() and old.count() - new.count() == lost[name]
    state = spark.read.parquet(table_path(clean, "quota_state"))
    again = audits.erase_deleted_records(spark, clean, cap, state, os.path.join(scratch_dir, "again"))
    assert again.isEmpty()
    assert _rows(spark.read.parquet(table_path(os.path.join(scratch_dir, "again"), "quota_state"))) == _rows(state)
    # The remaining messages are admitted or refused as they were before.
    admitted = Q.quota_admit(batch.parse_notifications(spark, clean), cap, state)
    remaining = after.notifications.select("seq").distinct()
    expected = batch.quota_admit(spark, base, cap).join(remaining, "seq", "left_semi")
    assert _rows(admitted) == _rows(expected)


def test_the_same_changes_withdraw_and_add_once(spark, monkeypatch, scratch_dir):
    base = data_dir("sf0.001")
    folder = os.path.join(scratch_dir, "run")
    monkeypatch.setattr(audits, "new_run_dir", lambda spark, job: folder)
    first = audits.recommendation_changes(spark, base)
    assert {r.action for r in first.select("action").distinct().collect()} == {"add", "withdraw"}
    pairs = spark.read.parquet(os.path.join(folder, "pairs"))
    assert pairs.count() == pairs.distinct().count()
    old, before = os.path.join(folder, "pairs"), _rows(pairs)
    folder = os.path.join(scratch_dir, "next")
    assert audits.recommendation_changes(spark, base, old).isEmpty()
    assert _rows(spark.read.parquet(os.path.join(folder, "pairs"))) == before
