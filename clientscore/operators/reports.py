"""Monitoring reports over scores and model inputs. All are aggregations that combine map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientscore.config import FEATURES
from clientscore.operators.messages import day_of

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def score_histogram(scores: DataFrame, bands: int = 10) -> DataFrame:
    """Scores in `bands` equal bands of [0, 1]; the top edge joins the last band, negatives the first.

    Every band is listed, also when empty: the band list is generated, then joined with the
    (at most `bands` rows of) counts.
    """
    spark = scores.sparkSession
    b = F.floor(F.col("risk_propensity").cast("double") * F.lit(bands)).cast("int")
    banded = F.least(F.greatest(b, F.lit(0)), F.lit(bands - 1))
    counts = scores.where(F.col("risk_propensity").isNotNull()).groupBy(banded.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    all_bands = spark.range(bands).select(F.col("id").cast("int").alias("band"))
    return all_bands.join(F.broadcast(counts), "band", "left").select(
        "band", (F.col("band") / F.lit(float(bands))).alias("lower"), F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )


def score_quantiles_approx(scores: DataFrame, probabilities: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of risk_propensity (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    spark = scores.sparkSession
    probs = [float(p) for p in probabilities]
    q = scores.agg(F.percentile_approx(F.col("risk_propensity"), probs, accuracy).alias("q"))
    ps = spark.createDataFrame([(i, p) for i, p in enumerate(probs)], "i INT, p DOUBLE")
    return q.select(F.posexplode("q").alias("i", "value")).join(F.broadcast(ps), "i").select(
        "p", F.col("value").cast("float").alias("value")
    )


def category_pair_summary(scores: DataFrame) -> DataFrame:
    """Score statistics per (income_investment, accumulation_investment)."""
    return scores.groupBy("income_investment", "accumulation_investment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("risk_propensity").cast("double")).alias("mean_risk"),
        F.min("risk_propensity").alias("min_risk"),
        F.max("risk_propensity").alias("max_risk"),
    )


def daily_score_summary(rescored: DataFrame) -> DataFrame:
    """Mean score and product count per UTC day of record creation, from scored rows with their created_at."""
    return rescored.groupBy(day_of(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("risk_propensity").cast("double")).alias("mean_risk"),
        F.avg(F.col("n_products").cast("double")).alias("mean_products"),
    )


def score_changes(rescored: DataFrame) -> DataFrame:
    """Fresh against stored score, from scored rows that also have the stored one."""
    delta = F.col("risk_propensity").cast("double") - F.col("stored").cast("double")
    return rescored.select("id", "stored", F.col("risk_propensity").alias("fresh"), delta.alias("delta"))


def feature_moments(features: DataFrame) -> DataFrame:
    """Per input index: n, mean and population stddev, from one aggregation pass over the rows."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(FEATURES):
        x = F.col(c).cast("float").cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = features.agg(*aggs)
    stacked = ", ".join(f"{i}, m{i}, s{i}" for i in range(len(FEATURES)))
    return wide.selectExpr(f"stack({len(FEATURES)}, {stacked}) as (feature_index, mean, stddev)", "n").select(
        F.col("feature_index").cast("int").alias("feature_index"), "n", "mean", "stddev"
    )


def feature_drift(features: DataFrame, scaler_stats: DataFrame) -> DataFrame:
    """Today's input moments against the stored scaler: mean shift in scales, stddev / scale."""
    m = feature_moments(features)
    s = scaler_stats.select("feature_index", "feature", F.col("mean").alias("s_mean"), F.col("scale").alias("s_scale"))
    # Nine rows of moments meet the scaler; the planner broadcasts whichever side is small.
    return m.join(s, "feature_index", "left").select(
        "feature_index",
        "feature",
        "n",
        "mean",
        "stddev",
        F.try_divide(F.col("mean") - F.col("s_mean"), F.col("s_scale")).alias("mean_shift"),
        F.try_divide(F.col("stddev"), F.col("s_scale")).alias("scale_ratio"),
    )


def nearest_rank_quantiles(
    df: DataFrame, group: str, value: str, probabilities: Sequence[float], accuracy: int = 100_000
) -> DataFrame:
    """Exact nearest-rank quantiles per group (the smallest value with at least p * n values at
    or below it), without gathering a whole group in one task.

    Pass 1 counts each group and brackets every quantile between two sketch estimates whose
    ranks surely straddle the target rank. Pass 2 counts how often each value occurs, so a value that
    fills a group takes one row. It adds up the counts below the lower bracket and keeps only the values
    inside the bracket, from which the exact one is picked. Output: group, n, and one column q0, q1, ...
    per probability.
    """
    eps = 2.0 / accuracy
    probs = [float(p) for p in probabilities]
    lows = [max(0.0, p - eps) for p in probs]
    highs = [min(1.0, p + eps) for p in probs]
    values = df.select(group, F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL")
    stats = values.groupBy(group).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"),
    )
    joined = values.groupBy(group, "_v").agg(F.count("*").alias("_times")).join(stats, group)
    v, aggs = F.col("_v"), [F.first("_n").alias("n")]
    for i in range(len(probs)):
        lo, hi = F.col("_lo")[i], F.col("_hi")[i]
        aggs += [
            F.coalesce(F.sum(F.when(v < lo, F.col("_times"))), F.lit(0)).alias(f"_below{i}"),
            F.collect_list(F.when((v >= lo) & (v <= hi), F.struct("_v", "_times"))).alias(f"_cand{i}"),
        ]
    picked = joined.groupBy(group).agg(*aggs)
    return picked.select(group, "n", *[_at_rank(f"_cand{i}", f"_below{i}", F.greatest(F.ceil(F.lit(p) * F.col("n")), F.lit(1))).alias(f"q{i}") for i, p in enumerate(probs)])


def _at_rank(counted: str, below: str, rank: Column) -> Column:
    """The value of that rank among `counted` (value, times), where `below` values are smaller than all of these."""
    start = F.struct(F.col(below).cast("bigint").alias("seen"), F.lit(None).cast("double").alias("value"))

    def step(so_far: Column, entry: Column) -> Column:
        seen = so_far["seen"] + entry["_times"]
        value = F.when(so_far["value"].isNull() & (seen >= rank), entry["_v"]).otherwise(so_far["value"])
        return F.struct(seen.alias("seen"), value.alias("value"))

    return F.aggregate(F.array_sort(counted), start, step, lambda last: last["value"])
