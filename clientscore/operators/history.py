"""What was known at a given time: rows joined with the events before or after them.

A join on `id` and time would pair all rows of an id with all its events. Instead both are put in order
of time, in blocks of an hour, and each row takes the best event so far of its block or of an earlier one.
So an id with very many rows is dealt out over its hours, and no pairs are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientscore.operators.records import features_with_reason
from clientscore.sources.tables import NEEDS_COLUMNS

#: Microseconds in a block.
BLOCK = 3600 * 1_000_000


def with_best_event(rows: DataFrame, at: str, events: DataFrame, event_at: str, value: Column, out: str, after: bool = False) -> DataFrame:
    """`rows` plus `out`, the greatest `value` among the events of the same id at or before the row's time `at`.

    With `after` it is the smallest value among those at or after that time. NULL if there is no such event.
    """
    best = F.min if after else F.max
    direction = -1 if after else 1
    row = rows.select("id", F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    event = events.select("id", F.col(event_at).alias("_at"), value.alias("_event"))
    both = row.unionByName(event, allowMissingColumns=True)
    # Times count backwards where later events are wanted, so "earlier" below always means nearer to the start of the order.
    both = both.withColumn("_order", F.unix_micros("_at") * direction).withColumn("_block", F.floor(F.col("_order") / BLOCK))
    within = Window.partitionBy("id", "_block").orderBy("_order")  # takes in events of the same time
    earlier = Window.partitionBy("id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy("id", "_block").agg(best("_event").alias("_best"))
    blocks = blocks.select("id", "_block", best("_best").over(earlier).alias("_before")).where("_before IS NOT NULL")
    found = both.withColumn("_within", best("_event").over(within)).where("_row IS NOT NULL").join(blocks, ["id", "_block"], "left")
    nearest = (F.least if after else F.greatest)("_within", "_before")
    return found.select("_row.*", nearest.alias(out))


def records_when_scored(score_log: DataFrame, needs: DataFrame, changes: DataFrame) -> DataFrame:
    """Each logged score with the model inputs of its record as it stood when it was scored.

    The last committed change whose time had come decides; without one it is the stored record. `outcome`
    is `unknown_id`, `deleted`, the reason why the record can't be scored, or `rebuilt`.
    """
    log = score_log.dropDuplicates(["id", "batch_id", "scored_at"])
    change = F.struct("change_id", "deleted", *[c for c in NEEDS_COLUMNS if c != "id"])
    dated = with_best_event(log, "scored_at", changes, "updated_at", change, "_change")
    stored = needs.select("id", F.struct(*NEEDS_COLUMNS).alias("_stored"))
    joined = dated.join(stored, "id", "left")
    gone = F.when(F.col("_change").isNull() & F.col("_stored").isNull(), "unknown_id").when(F.col("_change.deleted"), "deleted")
    record = [F.when(F.col("_change").isNotNull(), F.col(f"_change.{c}")).otherwise(F.col(f"_stored.{c}")).alias(c) for c in NEEDS_COLUMNS if c != "id"]
    entry = F.struct(
        "batch_id", "scored_at", F.col("_change.change_id").alias("change_id"), gone.alias("gone"),
        F.col("risk_propensity").alias("logged_risk"), F.col("financial_status").alias("logged_status"),
    )
    features = features_with_reason(joined.select("id", entry.alias("_entry"), *record), extra=("_entry",))
    outcome = F.coalesce("_entry.gone", "reason", F.lit("rebuilt"))
    return features.select("*", "_entry.*", outcome.alias("outcome")).drop("_entry", "gone", "reason")
