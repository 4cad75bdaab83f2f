"""Streaming jobs over a folder of tables: each takes (spark, base_dir), runs its stream until the
source is drained, and returns the job's final output.

The topic dump and the record table are read as file streams; a run keeps its checkpoint and
outputs in a fresh folder under `spark.checkpoint.dir`. To resume a stopped job, call the
`clientscore.streaming.jobs` runners with the same `StreamPaths`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientscore.config import DEFAULT_CAP
from clientscore.runtime import new_run_dir
from clientscore.sources.tables import Tables, table_path
from clientscore.streaming import jobs as SJ
from clientscore.streaming import overdue as OVERDUE


def _paths(spark: SparkSession, job: str) -> SJ.StreamPaths:
    return SJ.StreamPaths.under(new_run_dir(spark, job))


def stream_path(base_dir: str, table: str) -> str:
    """A file-stream path for a table stored as one Parquet file or as a folder of files.

    The file source needs a folder or a glob; a one-character class turns the table's own path
    into a glob that matches exactly that file or folder.
    """
    path = table_path(base_dir, table)
    return path[:-1] + "[" + path[-1] + "]"


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return SJ.file_stream(spark, stream_path(base_dir, "notifications"), "notifications")


def _tables(spark: SparkSession, base_dir: str):
    """Opens the folder's tables anew, with whatever was added to them."""
    return lambda: Tables(spark, base_dir)


def quota_admit_stream(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    return SJ.run_quota_stream(spark, _topic(spark, base_dir), _paths(spark, "quota_stream"), cap)


def score_requests_stream(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    return SJ.run_scoring_stream(spark, _tables(spark, base_dir), _topic(spark, base_dir), _paths(spark, "scoring_stream"), cap)


def recommend_products_stream(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    paths = _paths(spark, "recommend_stream")
    SJ.run_scoring_stream(spark, _tables(spark, base_dir), _topic(spark, base_dir), paths, cap)
    return SJ.read_pairs(spark, paths)


def micro_batch_outputs(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    paths = _paths(spark, "scoring_stream")
    SJ.run_scoring_stream(spark, _tables(spark, base_dir), _topic(spark, base_dir), paths, cap)
    return SJ.read_metrics(spark, paths)


def requests_per_minute_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return SJ.run_requests_per_minute_stream(spark, _topic(spark, base_dir), _paths(spark, "per_minute_stream"))


def capture_new_records_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    inserts = SJ.file_stream(spark, stream_path(base_dir, "needs"), "needs")
    return SJ.run_capture_stream(spark, inserts, _paths(spark, "capture_stream"))


def write_back_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    log = SJ.file_stream(spark, stream_path(base_dir, "score_log"), "score_log")
    return SJ.run_write_back_stream(spark, _tables(spark, base_dir), log, _paths(spark, "write_back_stream"))


def score_into_needs_stream(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """The client records after the scoring stream has written its scores to them."""
    paths = _paths(spark, "scoring_stream")
    SJ.run_scoring_stream(spark, _tables(spark, base_dir), _topic(spark, base_dir), paths, cap)
    return SJ.read_records(spark, _tables(spark, base_dir), paths)


def request_outcomes_stream(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    return SJ.run_outcomes_stream(spark, _tables(spark, base_dir), _topic(spark, base_dir), _paths(spark, "outcomes_stream"), cap)


def sync_needs_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = SJ.file_stream(spark, stream_path(base_dir, "needs_changes"), "needs_changes")
    return SJ.run_sync_stream(spark, _tables(spark, base_dir), changes, _paths(spark, "sync_stream"))


def overdue_requests_stream(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    log = SJ.file_stream(spark, stream_path(base_dir, "score_log"), "score_log")
    return OVERDUE.run_overdue_stream(spark, _topic(spark, base_dir), log, _paths(spark, "overdue_stream"), cap)
