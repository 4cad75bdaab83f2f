"""Insert capture: turn newly inserted client records into notification messages.

A capture run publishes every record above the last high-water mark (the greatest id published
so far). The filter on `id` is pushed into the Parquet scan or the JDBC query, so a run reads
only new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.functions import payload as P


def to_messages(records: DataFrame) -> DataFrame:
    """id, msg_key (client id as text) and the canonical JSON value of each record."""
    return records.select(
        "id",
        P.client_key(F.col("client_id")).alias("msg_key"),
        P.canonical_payload(F.col("id"), F.col("client_id")).alias("value"),
    )


def capture_new_records(needs: DataFrame, high_water: int | None = None) -> DataFrame:
    """Messages for records with id > high_water (all records when it is None)."""
    rows = needs.select("id", "client_id")
    if high_water is not None:
        rows = rows.where(F.col("id") > F.lit(int(high_water)))
    return to_messages(rows)


def announce_missed_records(needs: DataFrame, requests: DataFrame) -> DataFrame:
    """Records whose id no accepted message announced: id, client_id, created_at."""
    return needs.select("id", "client_id", "created_at").join(requests.select("id"), "id", "left_anti")
