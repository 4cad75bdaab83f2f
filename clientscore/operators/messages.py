"""Operators over the raw topic dump: decode, de-duplicate, parse, quarantine, republish, inspect.

The dump is delivered at least once, so a message position (`seq`) can appear in several
identical rows. Every operator here counts a `seq` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientscore.functions import payload as P
from clientscore.runtime import spread_for_cpu

# Offsets are grouped into blocks of this many positions for gap and lateness scans, so that no
# task has to sort a whole topic partition.
OFFSET_BLOCK = 1 << 16


def dedupe_notifications(notifications: DataFrame) -> DataFrame:
    """One row per distinct seq, all columns unchanged (copies are identical)."""
    return notifications.dropDuplicates(["seq"])


def decode_messages(notifications: DataFrame) -> DataFrame:
    """seq and the payload decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return dedupe_notifications(notifications.select("seq", "value")).select(
        "seq", P.decoded_text(F.col("value")).alias("text")
    )


def classify_messages(notifications: DataFrame) -> DataFrame:
    """Per row (copies not removed): seq, id, client_id and reason (NULL when accepted).

    A narrow projection: rows can be classified before any shuffle, and each message's
    outcome depends on that message alone. Small inputs are first spread over all cores, since
    parsing is the costly step.
    """
    rows = spread_for_cpu(notifications.select("seq", "value"))
    return P.with_classification(rows).select(
        "seq", F.col("_id").alias("id"), F.col("_client_id").alias("client_id"), F.col("_reason").alias("reason")
    )


def classified_messages(notifications: DataFrame) -> DataFrame:
    """One row per distinct seq: seq, id, client_id, reason, and the raw value of rejected rows.

    Copies are removed on these narrow rows (the payload travels only for rejected messages).
    Filtering on `reason` only after this step also keeps the optimizer from pushing the
    filter below the parse, which would parse every message twice.
    """
    rows = spread_for_cpu(notifications.select("seq", "value"))
    return (
        P.with_classification(rows)
        .select(
            "seq",
            F.col("_id").alias("id"),
            F.col("_client_id").alias("client_id"),
            F.col("_reason").alias("reason"),
            F.when(F.col("_reason").isNotNull(), F.col("value")).alias("value"),
        )
        .dropDuplicates(["seq"])
    )


def accepted_requests(notifications: DataFrame, *carried: str) -> DataFrame:
    """Scoring requests: one row per accepted seq with id, client_id and the columns `carried`.

    Copies are removed on rows of numbers alone, which Spark does by hashing instead of sorting.
    """
    rows = spread_for_cpu(notifications.select("seq", "value", *carried))
    parsed = P.with_classification(rows).select(
        "seq", F.col("_id").alias("id"), F.col("_client_id").alias("client_id"), F.col("_reason").isNull().alias("accepted"), *carried
    )
    return parsed.dropDuplicates(["seq"]).where("accepted").drop("accepted")


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Scoring requests: one row per accepted seq with id and client_id."""
    return accepted_requests(notifications)


def quarantine_bad_messages(notifications: DataFrame) -> DataFrame:
    """One row per rejected seq: seq, reason and the raw value."""
    return classified_messages(notifications).where(F.col("reason").isNotNull()).select("seq", "reason", "value")


def rekey_notifications(requests: DataFrame) -> DataFrame:
    """Accepted requests republished keyed by client with a canonical JSON payload."""
    return requests.select(
        "seq",
        P.client_key(F.col("client_id")).alias("msg_key"),
        P.canonical_payload(F.col("id"), F.col("client_id")).alias("value"),
    )


def payload_field_counts(notifications: DataFrame) -> DataFrame:
    """How many distinct messages carry each top-level JSON field (valid JSON objects only)."""
    fields = dedupe_notifications(notifications.select("seq", "value")).select(
        F.explode(P.top_level_fields(F.col("value"))).alias("field")
    )
    return fields.groupBy("field").agg(F.count(F.lit(1)).alias("n_messages"))


def requests_per_minute(notifications: DataFrame) -> DataFrame:
    """Accepted messages and distinct non-NULL clients per UTC minute of published_at."""
    return per_minute_counts(accepted_requests(notifications, "published_at"))


def minute_of(ts):
    """Start of the UTC minute of a timestamp, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60_000_000))


def day_of(ts):
    """UTC date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def per_minute_counts(timed: DataFrame) -> DataFrame:
    return (
        timed.groupBy(minute_of(F.col("published_at")).alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_distinct("client_id").alias("n_clients"),
        )
    )


def distinct_clients_approx(notifications: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL clients per UTC day of published_at."""
    timed = accepted_requests(notifications, "published_at")
    return timed.groupBy(day_of(F.col("published_at")).alias("day")).agg(
        F.approx_count_distinct("client_id", rsd).alias("n_clients")
    )


def heavy_hitter_clients(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients (NULL included) holding at least `min_share` of all requests.

    Counts are exact: a grouped count combines map-side, so its shuffle is one row per client
    and map task, whatever the skew. The total is a single scalar fetched first.
    """
    total = requests.count()
    counts = requests.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "client_id", (F.col("n") / F.lit(float(max(total, 1)))).alias("share")
    ).where(F.col("share") >= F.lit(min_share))


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Ids announced by two or more accepted messages."""
    return (
        requests.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            (
                F.count_distinct("client_id")
                + F.max(F.when(F.col("client_id").isNull(), 1).otherwise(0))
            ).cast("bigint").alias("n_clients"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("n_messages") >= 2)
    )


def offset_gaps(notifications: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets strictly inside each partition's present range.

    Offsets are cut into fixed blocks: gaps inside a block come from a window over that block
    only; gaps between blocks from a window over per-block (min, max), which has one row per
    block. No task ever sorts a whole topic partition.
    """
    present = notifications.select("partition_id", "log_offset").distinct().withColumn(
        "block", F.floor(F.col("log_offset") / F.lit(block))
    )
    w_in = Window.partitionBy("partition_id", "block").orderBy("log_offset")
    inner = (
        present.withColumn("next", F.lead("log_offset").over(w_in))
        .where(F.col("next") > F.col("log_offset") + 1)
        .select("partition_id", (F.col("log_offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"))
    )
    bounds = present.groupBy("partition_id", "block").agg(
        F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi")
    )
    w_blocks = Window.partitionBy("partition_id").orderBy("block")
    across = (
        bounds.withColumn("next_lo", F.lead("lo").over(w_blocks))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select("partition_id", (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1
    )


def late_messages(notifications: DataFrame, lateness_s: float = 60.0, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages published more than `lateness_s` before the latest earlier message of their partition.

    The running maximum of published_at over smaller offsets is a blocked prefix scan: the
    maximum of all earlier blocks (a window over one row per block) combined with the running
    maximum inside the block.
    """
    msgs = (
        notifications.select("seq", "partition_id", "log_offset", "published_at")
        .dropDuplicates(["seq"])
        .withColumn("block", F.floor(F.col("log_offset") / F.lit(block)))
        .withColumn("t", F.unix_micros("published_at"))
    )
    w_in = (
        Window.partitionBy("partition_id", "block")
        .orderBy("log_offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    block_max = msgs.groupBy("partition_id", "block").agg(F.max("t").alias("bmax"))
    w_blocks = (
        Window.partitionBy("partition_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    before = block_max.withColumn("prior_max", F.max("bmax").over(w_blocks)).select(
        "partition_id", "block", "prior_max"
    )
    scanned = msgs.withColumn("in_block_max", F.max("t").over(w_in)).join(
        before, ["partition_id", "block"], "left"
    )
    m = F.greatest(F.col("in_block_max"), F.col("prior_max"))
    lag_us = m - F.col("t")
    return scanned.where(lag_us > F.lit(int(lateness_s * 1_000_000))).select(
        "seq", "partition_id", "log_offset", (lag_us / F.lit(1_000_000.0)).alias("lag_s")
    )
