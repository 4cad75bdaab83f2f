"""A dense feed-forward network evaluated as Spark column expressions.

The network is small and fixed (a few hundred weights), so its weights become plan literals:
one projection per layer keeps every unit inside whole-stage code generation, with no Python
worker and no per-row serialisation. `DenseNetwork.from_rows` takes the rows of a weights table
in (layer, unit, source, weight, activation) form; source -1 is the bias.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.config import ACTIVATIONS

# The vectorised scorer below runs on Python workers; ship its functions by value so that the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Layer:
    activation: str
    # weights[unit][source] for source 0..fan_in-1
    weights: tuple[tuple[float, ...], ...]
    biases: tuple[float, ...]

    @property
    def units(self) -> int:
        return len(self.biases)


class ModelError(ValueError):
    """The stored network is not a valid dense network."""


@dataclass(frozen=True)
class DenseNetwork:
    n_inputs: int
    layers: tuple[Layer, ...]

    @classmethod
    def from_rows(cls, rows: Iterable, n_inputs: int) -> "DenseNetwork":
        """Build from (layer, unit, source, weight, activation) rows; raise ModelError if malformed."""
        by_layer: dict[int, dict[int, dict[int, float]]] = {}
        acts: dict[int, set[str]] = {}
        for r in rows:
            layer, unit, source, weight, act = (
                int(r["layer"]), int(r["unit"]), int(r["source"]), float(r["weight"]), r["activation"]
            )
            slot = by_layer.setdefault(layer, {}).setdefault(unit, {})
            if source in slot:
                raise ModelError(f"layer {layer} unit {unit} has source {source} twice")
            slot[source] = weight
            acts.setdefault(layer, set()).add(act)
        if not by_layer:
            raise ModelError("no weights")
        if sorted(by_layer) != list(range(1, len(by_layer) + 1)):
            raise ModelError(f"layers must be numbered 1..L, got {sorted(by_layer)}")
        layers = []
        fan_in = n_inputs
        for li in range(1, len(by_layer) + 1):
            units = by_layer[li]
            if sorted(units) != list(range(len(units))):
                raise ModelError(f"layer {li}: units must be numbered 0..n-1")
            if len(acts[li]) != 1 or next(iter(acts[li])) not in ACTIVATIONS:
                raise ModelError(f"layer {li}: one activation of {ACTIVATIONS} required, got {acts[li]}")
            ws, bs = [], []
            for u in range(len(units)):
                src = units[u]
                if sorted(src) != list(range(-1, fan_in)):
                    raise ModelError(f"layer {li} unit {u}: needs sources -1..{fan_in - 1}")
                vals = [src[s] for s in range(fan_in)]
                if not all(math.isfinite(v) for v in vals + [src[-1]]):
                    raise ModelError(f"layer {li} unit {u}: weights must be finite")
                ws.append(tuple(vals))
                bs.append(src[-1])
            layers.append(Layer(next(iter(acts[li])), tuple(ws), tuple(bs)))
            fan_in = len(units)
        if layers[-1].units != 1:
            raise ModelError("the last layer must have one unit")
        return cls(n_inputs, tuple(layers))


def sql_double(x: float) -> str:
    """A DOUBLE literal in Spark SQL that reads back as exactly `x`."""
    return f"CAST('{float(x)!r}' AS DOUBLE)" if not math.isfinite(x) else f"{float(x)!r}D"


def activate_sql(v: str, activation: str) -> str:
    """The activation of a unit's sum `v` as SQL text."""
    if activation == "relu":
        # max(0, v) naming v once; the scorer's inputs are never NULL (they are read
        # with NULL as 0 and validated first), so greatest's NULL handling never applies
        return f"greatest({v}, 0.0D)"
    if activation == "sigmoid":
        return f"(1.0D / (1.0D + exp(-({v}))))"
    if activation == "tanh":
        return f"tanh({v})"
    if activation == "linear":
        return v
    raise ModelError(f"unsupported activation {activation}")


def unit_sql(inputs: Sequence[str], weights: Sequence[float], bias: float, activation: str) -> str:
    """act(bias + sum_i w_i * x_i) as SQL text, the terms added in input order."""
    terms = " + ".join(f"({x} * {sql_double(w)})" for x, w in zip(inputs, weights))
    return activate_sql(f"({sql_double(bias)} + ({terms}))", activation)


def apply_network(
    df: DataFrame, net: DenseNetwork, input_cols: Sequence[str], output_col: str, keep: Sequence[str]
) -> DataFrame:
    """Append the network's output (unit 0 of the last layer, DOUBLE) to `keep` columns.

    Each layer is its own projection so that a unit used by many units of the next layer is
    computed once per row instead of being inlined into each of them. Units are written as SQL
    text so that a layer is built with one call rather than one per arithmetic node.
    """
    if len(input_cols) != net.n_inputs:
        raise ModelError(f"network expects {net.n_inputs} inputs, got {len(input_cols)}")
    keep = [f"`{c}`" for c in keep]
    current = [f"CAST(`{c}` AS DOUBLE)" for c in input_cols]
    out = df
    for li, layer in enumerate(net.layers, start=1):
        names = [f"_l{li}_u{u}" for u in range(layer.units)]
        exprs = [
            f"{unit_sql(current, layer.weights[u], layer.biases[u], layer.activation)} AS {n}"
            for u, n in enumerate(names)
        ]
        out = out.selectExpr(*keep, *exprs)
        current = names
    # The output is declared non-NULL (valid inputs never give NULL; NaN would show a fault).
    # Otherwise the optimizer infers `IS NOT NULL` filters on the score from later joins and
    # pushes them below the layer projections, copying the whole network into the filter.
    return out.selectExpr(*keep, f"coalesce({current[0]}, CAST('NaN' AS DOUBLE)) AS `{output_col}`")


def _arrays(net: DenseNetwork):
    import numpy as np

    return [
        (np.asarray(l.weights, dtype=np.float64), np.asarray(l.biases, dtype=np.float64), l.activation)
        for l in net.layers
    ]


def _forward(layers, x):
    import numpy as np

    h = np.asarray(x, dtype=np.float64)
    for w, b, activation in layers:
        v = h @ w.T + b
        if activation == "relu":
            v = np.maximum(v, 0.0)
        elif activation == "sigmoid":
            v = 1.0 / (1.0 + np.exp(-v))
        elif activation == "tanh":
            v = np.tanh(v)
        h = v
    return h[:, 0]


def forward_numpy(net: DenseNetwork, x):
    """Forward pass over a (rows, inputs) NumPy array; returns the output unit."""
    return _forward(_arrays(net), x)


def network_udf(spark, net: DenseNetwork):
    """A vectorised scorer: Arrow batches of rows through one matrix product per layer.

    For networks too large to compile into expressions. The weights travel once per executor
    as a broadcast variable; the UDF takes one struct column of the inputs.
    """
    weights = spark.sparkContext.broadcast(_arrays(net))

    @F.pandas_udf("double")
    def score(inputs: pd.DataFrame) -> pd.Series:
        return pd.Series(_forward(weights.value, inputs.to_numpy(dtype="float64")))

    return score


def apply_network_udf(
    df: DataFrame, net: DenseNetwork, input_cols: Sequence[str], output_col: str, keep: Sequence[str]
) -> DataFrame:
    """Like `apply_network`, evaluated by the vectorised UDF."""
    if len(input_cols) != net.n_inputs:
        raise ModelError(f"network expects {net.n_inputs} inputs, got {len(input_cols)}")
    udf = network_udf(df.sparkSession, net)
    inputs = F.struct(*[F.col(c).cast("double") for c in input_cols])
    return df.select(*keep, udf(inputs).alias(output_col))
