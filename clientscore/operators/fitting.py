"""Refitting the scoring parameters from the current records: scaler and Box-Cox exponents.

Both are distributed aggregations: the scaler is one pass of means and population standard
deviations; each Box-Cox search step is one pass that evaluates the profile likelihood at a
whole grid of exponents at once, then the grid is narrowed around the best point.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.config import SCALER_FEATURE_NAMES
from clientscore.operators.reports import feature_moments
from clientscore.runtime import spread_for_cpu, use_jit_sized_methods


def fit_scaler_stats(features: DataFrame) -> DataFrame:
    """feature_index, feature, mean and scale (population stddev, 1 when it is 0) per input."""
    spark = features.sparkSession
    names = spark.createDataFrame(list(enumerate(SCALER_FEATURE_NAMES)), "feature_index INT, feature STRING")
    m = feature_moments(features)
    return m.join(F.broadcast(names), "feature_index").select(
        "feature_index",
        "feature",
        "mean",
        F.when(F.col("stddev") == 0, F.lit(1.0)).otherwise(F.col("stddev")).alias("scale"),
    )


def _boxcox_expr(x, lam: float):
    if abs(lam) < 1e-12:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - F.lit(1.0)) / F.lit(lam)


def _grid_pass(needs: DataFrame, columns: tuple[str, ...], grids: dict[str, list[float]]):
    """One pass: n, sum(ln x), and sum(y), sum(y^2) of the transform y at each grid point."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        pos = F.when((x > 0) & ~F.isnan(x), x)
        aggs += [F.count(pos).alias(f"{c}__n"), F.sum(F.log(pos)).alias(f"{c}__slog")]
        for k, lam in enumerate(grids[c]):
            y = _boxcox_expr(pos, lam)
            aggs += [F.sum(y).alias(f"{c}__s{k}"), F.sum(y * y).alias(f"{c}__q{k}")]
    return needs.agg(*aggs).first()


def _variance(n: int, total: float | None, squares: float | None) -> float | None:
    if not n or total is None or squares is None:
        return None
    return max(squares / n - (total / n) ** 2, 0.0)


def _loglik(lam: float, n: int, slog: float, var: float | None) -> float:
    if var is None or var <= 0 or n == 0:
        return -math.inf
    return (lam - 1.0) * slog - n / 2.0 * math.log(var)


def fit_boxcox_lambdas(
    needs: DataFrame,
    columns: tuple[str, ...] = ("income", "wealth"),
    low: float = -2.0,
    high: float = 2.0,
    points: int = 17,
    passes: int = 7,
) -> DataFrame:
    """Maximum-likelihood Box-Cox exponent per column over its positive values.

    Each pass evaluates `points` exponents for every column in a single aggregation, then
    narrows each column's interval to the two neighbours of its best point.
    """
    spark = needs.sparkSession
    use_jit_sized_methods(spark)
    needs = spread_for_cpu(needs.select(*columns))
    bounds = {c: (low, high) for c in columns}
    best: dict[str, float] = {}
    counts: dict[str, int] = {}
    for _ in range(passes):
        grids = {
            c: [lo + (hi - lo) * k / (points - 1) for k in range(points)] for c, (lo, hi) in bounds.items()
        }
        row = _grid_pass(needs, columns, grids)
        for c in columns:
            n = int(row[f"{c}__n"])
            slog = row[f"{c}__slog"] or 0.0
            lls = [
                _loglik(lam, n, slog, _variance(n, row[f"{c}__s{k}"], row[f"{c}__q{k}"]))
                for k, lam in enumerate(grids[c])
            ]
            k = max(range(points), key=lambda i: lls[i])
            best[c], counts[c] = grids[c][k], n
            step = grids[c][1] - grids[c][0]
            bounds[c] = (max(low, grids[c][k] - step), min(high, grids[c][k] + step))
    return spark.createDataFrame(
        [(c, counts[c], float(best[c])) for c in columns], "feature STRING, n BIGINT, lambda DOUBLE"
    )


def fit_least_squares(scaled: DataFrame, inputs: list[str], label: str, ridge: float = 1e-9):
    """Least-squares weights and bias of `label` on `inputs`, from one distributed pass.

    The normal equations need only the sums of pairwise products (a (k+1)^2 matrix for k
    inputs), which one aggregation computes; the small system is solved on the driver.
    """
    import numpy as np

    cols = [F.col(c).cast("double") for c in inputs] + [F.lit(1.0)]
    y = F.col(label).cast("double")
    k = len(cols)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    row = scaled.where(y.isNotNull() & ~F.isnan(y)).agg(*aggs).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    coef = np.linalg.solve(xtx + ridge * np.eye(k), xty)
    return [float(c) for c in coef[:-1]], float(coef[-1])


def clipped_linear_network(weights: list[float], bias: float):
    """A dense network computing min(max(w.x + b, 0), 1): two ReLU units, then their difference."""
    from clientscore.functions.network import DenseNetwork, Layer

    hidden = Layer("relu", (tuple(weights), tuple(weights)), (bias, bias - 1.0))
    out = Layer("linear", ((1.0, -1.0),), (0.0,))
    return DenseNetwork(len(weights), (hidden, out))


def network_rows(net) -> list[tuple[int, int, int, float, str]]:
    """The network as (layer, unit, source, weight, activation) rows; source -1 is the bias."""
    rows = []
    for li, layer in enumerate(net.layers, start=1):
        for u in range(layer.units):
            rows.append((li, u, -1, float(layer.biases[u]), layer.activation))
            for s, w in enumerate(layer.weights[u]):
                rows.append((li, u, s, float(w), layer.activation))
    return rows
