"""Finding the rows that still hold data of deleted client records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.operators.changes import newest_changes
from clientscore.operators.quota import prior_counts, quota_admit


def deleted_records(changes: DataFrame) -> DataFrame:
    """id and last_change of the records whose last change is a deletion."""
    return newest_changes(changes).where("deleted").select("id", F.col("change_id").alias("last_change"))


def split_changes(changes: DataFrame, deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The change log without the earlier changes of deleted records, and these changes.

    The deletion itself stays: whoever follows the log needs it to drop the record.
    """
    marked = changes.join(deleted, "id", "left")
    old = F.coalesce(F.col("change_id") != F.col("last_change"), F.lit(False))
    return marked.where(~old).select(*changes.columns), marked.where(old).select(*changes.columns)


def quota_without(requests: DataFrame, erased: DataFrame, cap: int, quota_state: DataFrame | None = None) -> DataFrame:
    """Counts per client to start the quota from once the messages `erased` (seq) are gone: client_id, admitted.

    Each client keeps its earlier count plus its admitted requests that are erased. The quota then admits
    exactly those of the remaining requests that it admitted before.
    """
    admitted = quota_admit(requests, cap, quota_state).join(erased.select("seq"), "seq", "left_semi")
    counts = admitted.groupBy("client_id").agg(F.count("*").alias("admitted"))
    if quota_state is not None:
        counts = counts.unionByName(prior_counts(quota_state).withColumnRenamed("prior", "admitted"))
    return counts.groupBy("client_id").agg(F.sum("admitted").cast("int").alias("admitted"))
