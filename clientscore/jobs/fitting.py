"""Retraining the risk model from earlier assessments stored on the client records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.functions.network import DenseNetwork, apply_network
from clientscore.operators import fitting as FIT
from clientscore.operators import records as R
from clientscore.operators import scoring as S
from clientscore.runtime import new_run_dir, write_table
from clientscore.sources.models import ModelStore
from clientscore.sources.tables import SCHEMAS, Tables


def _fitted_network(labelled: DataFrame) -> DenseNetwork:
    """A clipped linear model of `_label` on the nine scaled inputs."""
    weights, bias = FIT.fit_least_squares(labelled, list(S.SCALED_COLS), "_label")
    return FIT.clipped_linear_network(weights, bias)


def _weights_table(spark: SparkSession, net: DenseNetwork) -> DataFrame:
    return spark.createDataFrame(FIT.network_rows(net), SCHEMAS["model_weights"])


def train_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit a clipped linear model of the stored scores on the nine scaled inputs and predict.

    Labels are the stored risk_propensity of valid records; only the scaled inputs are used.
    The model is saved in the (layer, unit, source, weight, activation) form of the stored
    network, and predictions come from evaluating that saved network, so both agree.
    """
    t = Tables(spark, base_dir)
    means, scales = S.load_scaler(t.scaler_stats)
    scaled = S.scale_columns(R.prepare_features(t.needs), means, scales, keep=("id",))
    labels = t.needs.select("id", F.col("risk_propensity").alias("_label")).where(F.col("_label").isNotNull())
    net = _fitted_network(scaled.join(labels, "id"))
    write_table(_weights_table(spark, net), os.path.join(new_run_dir(spark, "train_risk_model"), "model_weights"))
    predicted = apply_network(scaled, net, S.SCALED_COLS, "_p", keep=["id"])
    return predicted.select("id", F.col("_p").cast("float").alias("predicted"))


def promote_risk_model(spark: SparkSession, base_dir: str, models: str | None = None, test_days: int = 7) -> DataFrame:
    """Retrain the risk network and put it in use if it beats the current one on newer assessments.

    Records with a stored score train the new network, but for those of the last `test_days` days, on
    which both networks are tested by their mean absolute error. `models` is the folder of the
    network versions (see `sources.models`); its current version, else the stored network, is the one
    to beat. Returns one row: n_train, n_test, current_mae, retrained_mae and promoted.
    """
    t = Tables(spark, base_dir)
    store = ModelStore(spark, models or new_run_dir(spark, "models"))
    means, scales = S.load_scaler(t.scaler_stats)
    current = S.load_network(store.current_weights(t.model_weights))
    features = R.prepare_features(t.needs.where(F.col("risk_propensity").isNotNull()), extra=("risk_propensity", "created_at"))
    carried = ["_label", "created_at"]
    renamed = features.withColumnRenamed("risk_propensity", "_label")
    labelled = write_table(S.scale_columns(renamed, means, scales, keep=carried), new_run_dir(spark, "assessments"))
    last = labelled.agg(F.max(F.unix_micros("created_at"))).first()[0] or 0
    is_test = F.unix_micros("created_at") > last - test_days * 86_400_000_000
    n_train, n_test = labelled.agg(F.count_if(~is_test), F.count_if(is_test)).first()
    errors = (None, None)
    if n_train and n_test:
        retrained = _fitted_network(labelled.where(~is_test))
        tested = apply_network(labelled.where(is_test), current, S.SCALED_COLS, "_current", keep=["_label", *S.SCALED_COLS])
        tested = apply_network(tested, retrained, S.SCALED_COLS, "_retrained", keep=["_label", "_current"])
        error = lambda c: F.avg(F.abs(F.col(c).cast("float").cast("double") - F.col("_label").cast("double")))
        errors = tuple(tested.agg(error("_current"), error("_retrained")).first())
    better = None not in errors and errors[1] < errors[0]
    if better:
        store.promote(store.save(_weights_table(spark, retrained)))
    result = "n_train BIGINT, n_test BIGINT, current_mae DOUBLE, retrained_mae DOUBLE, promoted BOOLEAN"
    return spark.createDataFrame([(n_train, n_test, *errors, better)], result)
