"""The lifetime request quota per client, for tables and for micro-batches of a stream.

A client admits its first `cap` requests in log (`seq`) order, for life; all requests without a
client form one client. Repeated ids use quota each time.

Scale: requests are ranked within (client, block of seqs) groups, so a client holding a third of
all messages is dealt out over many tasks, and no group exceeds a block. One row per group then
tells how many requests of the client came before the block; adding that to the rank within the
block gives the rank within the client. Spark limits every group to `cap` seqs before the shuffle
(`WindowGroupLimit`). Copies of a message share its seq, so they get one rank and are then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientscore.config import DEFAULT_CAP

_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def enable_group_limit(spark: SparkSession, cap: int) -> None:
    """Let the optimizer push a per-client limit of `cap` below the shuffle."""
    current = int(spark.conf.get(_LIMIT_CONF, "1000"))
    if current < cap + 1:
        spark.conf.set(_LIMIT_CONF, str(cap + 1))


# Consecutive seqs that are ranked together.
BLOCK_SEQS = 1 << 20


def ranked_within_cap(requests: DataFrame, cap: int, block_seqs: int = BLOCK_SEQS) -> DataFrame:
    """Requests of each client ranked by seq (1 = oldest), keeping ranks <= cap, one row per seq.

    `requests` may still contain copies of a seq (they get one rank). It is read twice.
    """
    enable_group_limit(requests.sparkSession, cap)
    client = ["_client", "_unnamed"]
    block = [*client, "_block"]
    rows = requests.select(
        "seq", "id", "client_id", F.coalesce("client_id", F.lit(0)).alias("_client"), F.col("client_id").isNull().alias("_unnamed"),
        F.expr(f"seq div {block_seqs}").alias("_block"),
    )
    within = rows.withColumn("_rank", F.dense_rank().over(Window.partitionBy(*block).orderBy("seq"))).where(F.col("_rank") <= cap)
    earlier = Window.partitionBy(*client).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = within.groupBy(*block).agg(F.max("_rank").alias("n"))
    blocks = blocks.select(*block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")).where(F.col("_before") < cap)
    ranked = within.join(blocks, block).withColumn("rank", F.col("_before") + F.col("_rank")).where(F.col("rank") <= cap)
    return ranked.dropDuplicates([*block, "seq"]).select("seq", "id", "client_id", "rank")


def prior_counts(quota_state: DataFrame) -> DataFrame:
    """Saved admitted count per client (copies of a client's row are identical)."""
    return quota_state.groupBy("client_id").agg(F.max("admitted").cast("bigint").alias("prior"))


def quota_admit(requests: DataFrame, cap: int = DEFAULT_CAP, quota_state: DataFrame | None = None) -> DataFrame:
    """Admitted requests: seq, id, client_id.

    With `quota_state`, each client continues from its saved count and admits its first
    max(0, cap - prior) requests of this data.
    """
    ranked = ranked_within_cap(requests, cap)
    if quota_state is None:
        return ranked.select("seq", "id", "client_id")
    prior = prior_counts(quota_state)
    joined = ranked.join(prior, ranked["client_id"].eqNullSafe(prior["client_id"]), "left").select(
        ranked["seq"], ranked["id"], ranked["client_id"], ranked["rank"], F.coalesce(prior["prior"], F.lit(0)).alias("prior")
    )
    return joined.where(F.col("rank") <= F.lit(cap) - F.col("prior")).select("seq", "id", "client_id")


def client_request_counts(requests: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """received and admitted = min(received, cap) per client; `requests` one row per seq."""
    return requests.groupBy("client_id").agg(F.count(F.lit(1)).alias("received")).select(
        "client_id", "received", F.least(F.col("received"), F.lit(cap).cast("bigint")).alias("admitted")
    )


def quota_state_update(requests: DataFrame, quota_state: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """New per-client state: prior, received, admitted_now and admitted, for every known client."""
    received = requests.groupBy("client_id").agg(F.count(F.lit(1)).alias("received"))
    prior = prior_counts(quota_state)
    joined = received.join(prior, received["client_id"].eqNullSafe(prior["client_id"]), "full_outer")
    p = F.coalesce(prior["prior"], F.lit(0).cast("bigint"))
    r = F.coalesce(received["received"], F.lit(0).cast("bigint"))
    admitted_now = F.least(r, F.greatest(F.lit(0).cast("bigint"), F.lit(cap) - p))
    return joined.select(
        F.coalesce(received["client_id"], prior["client_id"]).alias("client_id"),
        p.alias("prior"),
        r.alias("received"),
        admitted_now.cast("bigint").alias("admitted_now"),
        (p + admitted_now).cast("bigint").alias("admitted"),
    )


def quota_exhausted_clients(requests: DataFrame, quota_state: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Clients whose lifetime quota is used up after this data, with refusals and boundary seqs.

    The last admitted and first refused seq are the ranks `remaining` and `remaining + 1` of
    the client's requests, both within cap + 1, so the same bounded ranking serves.
    """
    state = quota_state_update(requests, quota_state, cap)
    exhausted = state.where(F.col("prior") + F.col("admitted_now") >= F.lit(cap))
    ranked = ranked_within_cap(requests, cap + 1)
    remaining = F.greatest(F.lit(0).cast("bigint"), F.lit(cap) - F.col("prior"))
    with_state = ranked.join(
        exhausted.select("client_id", "prior", "received", "admitted_now"),
        ranked["client_id"].eqNullSafe(exhausted["client_id"]),
        "inner",
    ).select(ranked["client_id"], "seq", "rank", "prior", "received", "admitted_now")
    bounds = with_state.groupBy("client_id").agg(
        F.max(F.when(F.col("rank") <= remaining, F.col("seq"))).alias("last_admitted_seq"),
        F.min(F.when(F.col("rank") == remaining + 1, F.col("seq"))).alias("first_refused_seq"),
    )
    return exhausted.join(bounds, exhausted["client_id"].eqNullSafe(bounds["client_id"]), "left").select(
        exhausted["client_id"],
        (F.col("received") - F.col("admitted_now")).alias("refused"),
        "last_admitted_seq",
        "first_refused_seq",
    )
