"""Metrics of the scoring stream from its progress log (`batch_runs`, one row per batch attempt).

A failed attempt has no end time and is retried under the same batch id; a restart starts a new
run id. The log has one row per attempt, so windows over a run stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientscore.config import REPORT_AFTER_ROWS


def _seconds(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def batch_row_counts(batch_runs: DataFrame) -> DataFrame:
    """One row per batch id, counted once despite retries.

    The chosen attempt is the completed one with the latest end (then greatest progress_id), or
    the latest attempt when none completed; a max over a struct that ranks completion first.
    """
    done = F.col("ended_at").isNotNull()
    pick = F.struct(
        done.alias("done"),
        F.col("ended_at"),
        F.col("progress_id"),
        F.col("run_id"),
        F.col("input_rows"),
        F.col("output_rows"),
    )
    agg = batch_runs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(pick).alias("_p"),
    )
    return agg.select(
        "batch_id",
        "attempts",
        F.col("_p.done").alias("completed"),
        F.col("_p.run_id").alias("run_id"),
        F.col("_p.input_rows").alias("input_rows"),
        F.when(F.col("_p.done"), F.col("_p.output_rows")).alias("output_rows"),
    )


def completed_batches(batch_runs: DataFrame) -> DataFrame:
    """Per (run_id, batch_id) the completed attempt with the latest end, then greatest progress_id."""
    done = batch_runs.where(F.col("ended_at").isNotNull())
    best = done.groupBy("run_id", "batch_id").agg(
        F.max(F.struct("ended_at", "progress_id", "started_at", "input_rows", "output_rows")).alias("_b")
    )
    return best.select("run_id", "batch_id", "_b.*")


def batch_throughput(batch_runs: DataFrame, report_after: int = REPORT_AFTER_ROWS) -> DataFrame:
    """Cumulative rows and rows per second per completed batch, from the first non-empty batch of a run."""
    b = completed_batches(batch_runs)
    run = Window.partitionBy("run_id")
    start = F.min_by(F.col("started_at"), F.when(F.col("output_rows") > 0, F.col("batch_id"))).over(run)
    first_batch = F.min(F.when(F.col("output_rows") > 0, F.col("batch_id"))).over(run)
    staged = b.withColumn("_start", start).withColumn("_first", first_batch).where(
        F.col("_first").isNotNull() & (F.col("batch_id") >= F.col("_first"))
    )
    upto = Window.partitionBy("run_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.coalesce(F.col("output_rows"), F.lit(0))).over(upto)
    elapsed = _seconds(F.col("ended_at"), F.col("_start"))
    return staged.select(
        "run_id",
        "batch_id",
        F.col("output_rows").alias("rows"),
        total.cast("bigint").alias("total_rows"),
        elapsed.alias("elapsed_s"),
    ).select(
        "*",
        F.when(F.col("elapsed_s") > 0, F.col("total_rows") / F.col("elapsed_s")).alias("rows_per_s"),
        (F.col("total_rows") >= F.lit(report_after)).alias("reported"),
    )


def run_summary(batch_runs: DataFrame) -> DataFrame:
    """Per run: batch range, batches, attempts, failures, empty batches and time span."""
    empty_batch = F.when(F.col("ended_at").isNotNull() & (F.col("input_rows") == 0), F.col("batch_id"))
    return batch_runs.groupBy("run_id").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ended_at").isNull()).alias("failed"),
        F.count_distinct(empty_batch).alias("empty"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
