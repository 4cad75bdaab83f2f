"""Validation of the scaler and network, standardisation and network scoring.

The scaler (9 rows) and the network (a few hundred weights) are small, fixed-size parameters.
Their tables are validated with Spark, then fetched once, with a size bound checked first, and
turned into plan literals, so scoring is a pure JVM projection with no shuffle and no Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientscore.config import ACTIVATIONS, FEATURES, MAX_MODEL_WEIGHTS
from clientscore.functions import features as FX
from clientscore.functions.network import (
    DenseNetwork,
    ModelError,
    activate_sql,
    apply_network,
    apply_network_udf,
    sql_double,
    unit_sql,
)
from clientscore.runtime import use_jit_sized_methods


class ScalerError(ValueError):
    """The stored scaler cannot standardise the model inputs."""


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def validate_scaler(scaler_stats: DataFrame, n_inputs: int = len(FEATURES)) -> DataFrame:
    """One row per expected index 0..n-1 and per other index present: feature_index, ok, problem."""
    spark = scaler_stats.sparkSession
    expected = spark.range(n_inputs).select(F.col("id").cast("int").alias("feature_index"))
    stats = scaler_stats.groupBy("feature_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("mean").alias("mean"),
        F.first("scale").alias("scale"),
    )
    rows = expected.join(stats, "feature_index", "full_outer")
    problem = (
        F.when(F.col("n").isNull(), F.lit("missing"))
        .when(F.col("n") > 1, F.lit("duplicate"))
        .when((F.col("feature_index") < 0) | (F.col("feature_index") >= n_inputs) | F.col("feature_index").isNull(), F.lit("unexpected_index"))
        .when(~_finite(F.col("mean")), F.lit("bad_mean"))
        .when(~_finite(F.col("scale")) | (F.col("scale") <= 0), F.lit("bad_scale"))
    )
    return rows.select("feature_index", problem.isNull().alias("ok"), problem.alias("problem"))


def check_scaler_rows(rows, n_inputs: int = len(FEATURES)) -> tuple[list[float], list[float]]:
    """(means, scales) from fetched scaler rows, with the checks of `validate_scaler`."""
    by_index: dict[int, list] = {}
    for r in rows:
        by_index.setdefault(r["feature_index"], []).append(r)
    problems = []
    for i in sorted(set(range(n_inputs)) | {k for k in by_index if k is not None}, key=lambda k: (k is None, k)):
        got = by_index.get(i, [])
        if not got:
            problems.append(f"{i}: missing")
        elif len(got) > 1:
            problems.append(f"{i}: duplicate")
        elif i is None or not 0 <= i < n_inputs:
            problems.append(f"{i}: unexpected_index")
        elif got[0]["mean"] is None or not math.isfinite(got[0]["mean"]):
            problems.append(f"{i}: bad_mean")
        elif got[0]["scale"] is None or not math.isfinite(got[0]["scale"]) or got[0]["scale"] <= 0:
            problems.append(f"{i}: bad_scale")
    if None in by_index:
        problems.append("None: unexpected_index")
    if problems:
        raise ScalerError("scaler rejected: " + ", ".join(problems))
    return (
        [float(by_index[i][0]["mean"]) for i in range(n_inputs)],
        [float(by_index[i][0]["scale"]) for i in range(n_inputs)],
    )


def load_scaler(scaler_stats: DataFrame, n_inputs: int = len(FEATURES)) -> tuple[list[float], list[float]]:
    """(means, scales) in input order; raises ScalerError unless every check passes.

    A usable scaler has one row per input. One row more is fetched: with it, an index is there twice
    or is not expected, whatever the other rows hold.
    """
    rows = scaler_stats.select("feature_index", "mean", "scale").limit(n_inputs + 1).collect()
    if len(rows) > n_inputs:
        raise ScalerError(f"scaler has more than one row for each of the {n_inputs} inputs; validate_scaler lists them")
    return check_scaler_rows(rows, n_inputs)


def validate_model(model_weights: DataFrame, n_inputs: int = len(FEATURES)) -> DataFrame:
    """One row per layer present: layer, fan_in, units, activation and whether the layer is ok."""
    w = model_weights
    per_unit = w.groupBy("layer", "unit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source").alias("n_sources"),
        F.min("source").alias("min_source"),
        F.max("source").alias("max_source"),
    )
    layers = w.groupBy("layer").agg(
        F.count_distinct("unit").alias("units"),
        F.min("unit").alias("min_unit"),
        F.max("unit").alias("max_unit"),
        F.count_distinct("activation").alias("n_act"),
        F.first("activation").alias("any_act"),
        F.count_if(F.col("activation").isNull()).alias("null_act"),
        F.count_if(~_finite(F.col("weight"))).alias("bad_weights"),
    )
    shape = per_unit.join(layers.select("layer", "units"), "layer")
    # fan_in of a layer: the inputs for layer 1, else the previous layer's unit count.
    chain = Window.orderBy("layer")
    with_fan = layers.withColumn(
        "fan_in",
        F.when(F.col("layer") == 1, F.lit(n_inputs)).otherwise(F.lag("units").over(chain)).cast("int"),
    ).withColumn("expected_layer", F.row_number().over(chain)).withColumn("n_layers", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    unit_ok = shape.join(with_fan.select("layer", "fan_in"), "layer").groupBy("layer").agg(
        F.bool_and(
            (F.col("n_rows") == F.col("fan_in") + 1)
            & (F.col("n_sources") == F.col("fan_in") + 1)
            & (F.col("min_source") == -1)
            & (F.col("max_source") == F.col("fan_in") - 1)
        ).alias("units_ok")
    )
    activation = F.when((F.col("n_act") == 1) & (F.col("null_act") == 0), F.col("any_act"))
    # One gap in the numbering makes every layer wrong.
    numbered = F.min((F.col("layer") == F.col("expected_layer")).cast("int")).over(Window.partitionBy(F.lit(1))) == 1
    ok = (
        numbered
        & (F.col("min_unit") == 0)
        & (F.col("max_unit") == F.col("units") - 1)
        & F.coalesce(F.col("units_ok"), F.lit(False))
        & activation.isin(*ACTIVATIONS)
        & (F.col("bad_weights") == 0)
        & ((F.col("layer") != F.col("n_layers")) | (F.col("units") == 1))
    )
    return with_fan.join(unit_ok, "layer", "left").select(
        F.col("layer").cast("int").alias("layer"),
        F.col("fan_in").cast("int").alias("fan_in"),
        F.col("units").cast("int").alias("units"),
        activation.alias("activation"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def load_network(model_weights: DataFrame, n_inputs: int = len(FEATURES), max_weights: int = MAX_MODEL_WEIGHTS) -> DenseNetwork:
    """The stored network; raises ModelError when it is malformed or has more than `max_weights`.

    Every executor holds the weights, so their number must have a bound.
    """
    rows = model_weights.select("layer", "unit", "source", "weight", "activation").limit(max_weights + 1).collect()
    if len(rows) > max_weights:
        raise ModelError(f"network has more than {max_weights} weights; raise max_weights if the executors can hold them")
    return DenseNetwork.from_rows(rows, n_inputs)


SCALED_COLS = [f"_x{i}" for i in range(len(FEATURES))]


def scale_columns(features: DataFrame, means: Sequence[float], scales: Sequence[float], keep: Sequence[str] = ("id",)) -> DataFrame:
    """Keep columns plus the scaled inputs as DOUBLE columns _x0.._x8."""
    exprs = FX.scaled_sql(FEATURES, means, scales)
    return features.selectExpr(*[f"`{k}`" for k in keep], *[f"{e} AS {n}" for e, n in zip(exprs, SCALED_COLS)])


def scale_features(features: DataFrame, means: Sequence[float], scales: Sequence[float]) -> DataFrame:
    """id and the standardised inputs as ARRAY<DOUBLE>."""
    return scale_columns(features, means, scales).select("id", F.array(*SCALED_COLS).alias("scaled"))


# How to score: the network compiled into the plan, or Arrow batches multiplied by its matrices.
EXPRESSIONS = "expressions"
UDF = "udf"

SCORE_KEEP = ("id", "income_investment", "accumulation_investment", "financial_status")


def score_risk(
    features: DataFrame,
    means: Sequence[float],
    scales: Sequence[float],
    net: DenseNetwork,
    keep: Sequence[str] = (),
    method: str = EXPRESSIONS,
) -> DataFrame:
    """id, risk_propensity (FLOAT), income_investment, accumulation_investment, financial_status.

    `keep` adds further columns of `features` to the output. `method` is EXPRESSIONS, the fastest for
    networks of up to some thousand weights, or UDF, for larger ones; both give the same scores.
    """
    if method not in (EXPRESSIONS, UDF):
        raise ValueError(f"unknown scoring method {method!r}")
    use_jit_sized_methods(features.sparkSession)
    carry = list(dict.fromkeys([*SCORE_KEEP, *keep]))
    scaled = scale_columns(features, means, scales, keep=carry)
    apply = apply_network if method == EXPRESSIONS else apply_network_udf
    scored = apply(scaled, net, SCALED_COLS, "_score", keep=carry)
    return scored.select(
        "id",
        F.col("_score").cast("float").alias("risk_propensity"),
        "income_investment",
        "accumulation_investment",
        "financial_status",
        *[c for c in carry if c not in SCORE_KEEP],
    )


def explain_scores(features: DataFrame, means: Sequence[float], scales: Sequence[float], net: DenseNetwork) -> DataFrame:
    """How much each input moved a score away from an average client's: id, feature_index, contribution.

    A contribution is the score less the score with that scaled input at 0, its mean. The sums of the
    first layer are worked out once; leaving out one input takes one product away from each of them.
    """
    use_jit_sized_methods(features.sparkSession)
    first, rest = net.layers[0], DenseNetwork(net.layers[0].units, net.layers[1:])
    inputs, sums, hidden = SCALED_COLS, [f"_z{u}" for u in range(first.units)], [f"_h{u}" for u in range(first.units)]
    activated = lambda values: [f"{activate_sql(v, first.activation)} AS {h}" for v, h in zip(values, hidden)]
    scaled = scale_columns(features, means, scales)
    summed = scaled.selectExpr("id", *inputs, *[f"{unit_sql(inputs, w, b, 'linear')} AS {z}" for w, b, z in zip(first.weights, first.biases, sums)])
    carried = ["id", *inputs, *sums]
    whole = apply_network(summed.selectExpr(*carried, *activated(sums)), rest, hidden, "_score", keep=carried)
    each = whole.select("id", "_score", *sums, F.posexplode(F.array(*inputs)).alias("feature_index", "_x"))
    weights = [f"element_at(array({', '.join(map(sql_double, w))}), feature_index + 1)" for w in first.weights]
    without = each.selectExpr("id", "_score", "feature_index", *activated([f"({z} - {w} * _x)" for z, w in zip(sums, weights)]))
    changed = apply_network(without, rest, hidden, "_without", keep=["id", "_score", "feature_index"])
    return changed.select("id", "feature_index", (F.col("_score") - F.col("_without")).alias("contribution"))
