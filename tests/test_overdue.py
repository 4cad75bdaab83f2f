"""Alerts over several micro-batches whose scores and messages arrive in any order."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from clientscore.sources.tables import SCHEMAS
from clientscore.streaming import jobs as SJ
from clientscore.streaming import overdue

T = dt.datetime(2026, 3, 1)
hours = lambda h: T + dt.timedelta(hours=h)


def test_alerts_are_raised_and_corrected(spark, scratch_dir):
    topic, log = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "log")
    paths = SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))

    def step(k, clock, messages, scores):
        """Adds messages (seq, id, hour) and scores (id, hour, score), and starts the stream again at hour `clock`."""
        dump = [(s, None, json.dumps({"id": i, "client_id": 7}).encode(), "t", 0, s, hours(h)) for s, i, h in messages]
        spark.createDataFrame(dump, SCHEMAS["notifications"]).coalesce(1).write.parquet(os.path.join(topic, f"part-{k}"))
        spark.createDataFrame([(i, r, None, k, hours(h)) for i, h, r in scores], SCHEMAS["score_log"]).coalesce(1).write.parquet(os.path.join(log, f"part-{k}"))
        out = overdue.run_overdue_stream(
            spark, SJ.file_stream(spark, topic + "/*", "notifications"), SJ.file_stream(spark, log + "/*", "score_log"), paths, now=lambda: F.lit(hours(clock))
        )
        alerts = overdue.read_alerts(spark, paths).where(F.col("batch_id") == k).collect()
        return {r.seq: r.answered_at for r in out.collect()}, {(r.seq, r.alert) for r in alerts}

    # Message 4 is answered exactly at its limit; the score of record 9 comes before its message.
    found = step(0, 20, [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0)], [(4, 24, 0.5), (9, 30, 0.5), (1, -1, 0.5), (2, 3, None)])
    assert found == ({1: None, 2: None, 3: None}, set())
    found = step(1, 30, [(4, 4, 0), (5, 9, 10), (6, 1, 29)], [])
    assert found == ({1: None, 2: None, 3: None, 6: None}, {(1, "overdue"), (2, "overdue"), (3, "overdue")})
    # One score for both messages of record 1: late for the first, in time for the second.
    found = step(2, 31, [(7, 8, 30)], [(1, 30, 0.5), (2, 5, 0.5), (1, 40, 0.5)])
    assert found == ({1: hours(30), 3: None, 7: None}, {(1, "answered_late"), (2, "withdrawn")})
    found = step(3, 32, [(8, 8, 31)], [(1, 2, 0.5)])
    assert found == ({3: None, 7: None, 8: None}, {(1, "withdrawn")})
