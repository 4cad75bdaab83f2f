"""The write-back log: compaction to current scores, merge into the records, and lookups on it.

`score_log` holds every score a scoring batch wrote, replays included. The current score of a
record is its log row with the greatest (batch_id, scored_at, risk_propensity, financial_status),
NULL lowest. Taking the maximum of that struct per id is an aggregate, combined map-side, so a
record scored many times never gathers its whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.operators.recommend import with_product_counts
from clientscore.sources.tables import NEEDS_COLUMNS

ORDER_FIELDS = ("batch_id", "scored_at", "risk_propensity", "financial_status")


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Current score per id: id, risk_propensity, financial_status, batch_id, scored_at."""
    valid = score_log.where(F.col("risk_propensity").isNotNull() & ~F.isnan("risk_propensity"))
    best = valid.groupBy("id").agg(F.max(F.struct(*ORDER_FIELDS)).alias("_best"))
    return best.select(
        "id",
        F.col("_best.risk_propensity").alias("risk_propensity"),
        F.col("_best.financial_status").alias("financial_status"),
        F.col("_best.batch_id").alias("batch_id"),
        F.col("_best.scored_at").alias("scored_at"),
    )


def write_back(needs: DataFrame, updates: DataFrame) -> DataFrame:
    """All of `needs` with risk_propensity and financial_status replaced where `updates` has the id.

    Update only: ids absent from `needs` add nothing, and applying the same updates twice gives
    the same table.
    """
    upd = updates.select(
        "id",
        F.col("risk_propensity").alias("_new_risk"),
        F.col("financial_status").alias("_new_status"),
        F.lit(True).alias("_hit"),
    )
    merged = needs.join(upd, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in NEEDS_COLUMNS:
        if c == "risk_propensity":
            cols.append(F.when(hit, F.col("_new_risk")).otherwise(F.col(c)).cast("float").alias(c))
        elif c == "financial_status":
            cols.append(F.when(hit, F.col("_new_status")).otherwise(F.col(c)).cast("float").alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def write_back_scores(needs: DataFrame, score_log: DataFrame) -> DataFrame:
    """The records after merging the compacted log into them."""
    return write_back(needs, latest_scores(score_log))


def client_latest_score(score_log: DataFrame, needs: DataFrame) -> DataFrame:
    """Most recent current score per client over the client's records."""
    latest = latest_scores(score_log)
    owned = latest.join(needs.select("id", "client_id"), "id").where(F.col("client_id").isNotNull())
    best = owned.groupBy("client_id").agg(
        F.max(F.struct("batch_id", "scored_at", "id", "risk_propensity")).alias("_b")
    )
    return best.select(
        "client_id",
        F.col("_b.id").alias("id"),
        F.col("_b.risk_propensity").alias("risk_propensity"),
        F.col("_b.scored_at").alias("scored_at"),
    )


def unscored_records(needs: DataFrame, score_log: DataFrame) -> DataFrame:
    """Records with no stored score and no current logged score."""
    latest = latest_scores(score_log).select("id")
    return (
        needs.where(F.col("risk_propensity").isNull())
        .select("id", "client_id", "created_at")
        .join(latest, "id", "left_anti")
    )


def recommend_from_stored_scores(score_log: DataFrame, needs: DataFrame, products: DataFrame) -> DataFrame:
    """Product counts from the logged scores of existing records, without rescoring."""
    latest = latest_scores(score_log).select("id", "risk_propensity")
    records = needs.select("id", "income_investment", "accumulation_investment")
    requests = latest.join(records, "id")
    return with_product_counts(requests, products).select("id", "n_products")


def scoring_latency_daily(score_log: DataFrame, needs: DataFrame) -> DataFrame:
    """Seconds from record creation to its first logged score, per UTC day of creation.

    p50 and p95 are exact nearest-rank percentiles from a two-pass selection that never gathers
    a whole day in one task.
    """
    from clientscore.operators.messages import day_of
    from clientscore.operators.reports import nearest_rank_quantiles

    first = score_log.groupBy("id").agg(F.min("scored_at").alias("first_scored"))
    lat = first.join(needs.select("id", "created_at"), "id").select(
        day_of(F.col("created_at")).alias("day"),
        ((F.unix_micros("first_scored") - F.unix_micros("created_at")) / F.lit(1_000_000.0)).alias("latency_s"),
    )
    q = nearest_rank_quantiles(lat, "day", "latency_s", (0.5, 0.95))
    mx = lat.groupBy("day").agg(F.max("latency_s").alias("max_s"))
    return q.join(mx, "day").select("day", "n", F.col("q0").alias("p50_s"), F.col("q1").alias("p95_s"), "max_s")
