"""Alerts for admitted requests that get no score in time, from the topic and the score log side by side.

Both streams feed one query, so they share a checkpoint. Times decide, not the order of arrival: a message
can come after its score, and a score that comes late can still have been given in time. A micro-batch
writes the requests that it brings or changes and nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.config import DEFAULT_CAP
from clientscore.operators.history import with_best_event
from clientscore.plans import job as JOB
from clientscore.runtime import write_table
from clientscore.streaming import state as STATE
from clientscore.streaming.jobs import StreamPaths, _read_batches, _run
from clientscore.streaming.state import batch_dir

#: How long a request may wait for its score.
LIMIT = dt.timedelta(hours=24)
#: A request as it is stored: `id` is the position of its message, by which the store tells rows apart.
REQUEST = "id BIGINT, record_id BIGINT, client_id BIGINT, published_at TIMESTAMP, answered_at TIMESTAMP, alerted BOOLEAN, alert STRING"
ANSWER = "id BIGINT, scored_at TIMESTAMP"


def _requests(paths: StreamPaths) -> STATE.NewestRows:
    return STATE.NewestRows(paths.output, "requests", REQUEST, ("batch_id",))


def _by_seq(stored: DataFrame) -> DataFrame:
    return stored.withColumnsRenamed({"id": "seq"}).withColumnsRenamed({"record_id": "id"}).drop("batch_id")


def _in_time(limit: dt.timedelta) -> Column:
    return F.coalesce(F.col("answered_at") <= F.col("published_at") + F.lit(limit), F.lit(False))


def _answered(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """`requests` plus `found`, the first of the `answers` at or after the request."""
    named = answers.join(requests.select("id"), "id", "left_semi")
    return with_best_event(requests, "published_at", named, "scored_at", F.col("scored_at"), "found", after=True)


def run_overdue_stream(
    spark: SparkSession,
    topic: DataFrame,
    score_log: DataFrame,
    paths: StreamPaths,
    cap: int = DEFAULT_CAP,
    limit: dt.timedelta = LIMIT,
    now: Callable[[], Column] = F.current_timestamp,
    available_now: bool = True,
) -> DataFrame:
    """Follow the topic and the score log; returns `read_overdue`.

    A request is reported as `overdue` by the first micro-batch after its limit has passed. If a score
    turns up later, `read_alerts` has a further row: `answered_late`, or `withdrawn` if it was in time.
    """
    usable = score_log.where(F.col("risk_propensity").isNotNull() & ~F.isnan("risk_propensity"))
    both = topic.unionByName(usable.select("id", "scored_at"), allowMissingColumns=True)
    store = _requests(paths)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        place = lambda name: batch_dir(paths.output, name, batch_id)
        new_answers = write_table(batch.where("scored_at IS NOT NULL").select("id", "scored_at").distinct(), place("answers"))
        messages = STATE.new_messages(batch.where("scored_at IS NULL").select(*topic.columns), paths.state, batch_id)
        before = STATE.admitted_before(session, paths.state, batch_id)
        classified, admitted = JOB.admit_messages(messages, place, cap, before)
        published = messages.select("seq", "published_at").dropDuplicates(["seq"])
        new = admitted.join(published, "seq").selectExpr("seq", "id", "client_id", "published_at", "timestamp(NULL) AS answered_at", "false AS alerted")
        waiting = _by_seq(store.read_before(session, batch_id)).where(~_in_time(limit)).drop("alert")
        # New requests look through all scores, the waiting ones only through those that are new.
        found = _answered(new, _read_batches(session, paths, "answers", ANSWER)).withColumn("is_new", F.lit(True))
        found = found.unionByName(_answered(waiting, new_answers).withColumn("is_new", F.lit(False)))
        earlier = F.coalesce(F.col("found") < F.col("answered_at"), F.col("found").isNotNull())
        rows = found.withColumn("changed", earlier).withColumn("answered_at", F.least("answered_at", "found"))
        is_due = ~_in_time(limit) & (F.col("published_at") + F.lit(limit) < now())
        alert = (
            F.when(F.col("alerted") & F.col("changed"), F.when(_in_time(limit), "withdrawn").otherwise("answered_late"))
            .when(~F.col("alerted") & is_due, "overdue")
        )
        rows = rows.withColumn("alert", alert).where("is_new OR changed OR alert IS NOT NULL")
        rows = rows.withColumn("alerted", F.col("alerted") | F.col("alert").isNotNull())
        store.write(rows.selectExpr("seq AS id", "id AS record_id", "client_id", "published_at", "answered_at", "alerted", "alert"), batch_id)
        STATE.save_admitted(admitted, paths.state, batch_id)
        STATE.save_positions(classified, paths.state, batch_id)

    _run(both, sink, paths, "overdue", available_now)
    return read_overdue(spark, paths, limit)


def read_overdue(spark: SparkSession, paths: StreamPaths, limit: dt.timedelta = LIMIT) -> DataFrame:
    """The requests without a score in time, those whose limit is still to pass included; `answered_at` is the late score's time."""
    rows = _by_seq(_requests(paths).read(spark)).where(~_in_time(limit))
    return rows.select("seq", "id", "client_id", "published_at", "answered_at")


def read_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All alerts and their corrections: batch_id, seq, alert and answered_at."""
    rows = _read_batches(spark, paths, "requests", "id BIGINT, alert STRING, answered_at TIMESTAMP, batch_id BIGINT")
    return rows.where("alert IS NOT NULL").select("batch_id", F.col("id").alias("seq"), "alert", "answered_at")
