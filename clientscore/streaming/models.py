"""The network that each micro-batch of a stream scores with, while new versions are promoted."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from clientscore.functions.network import ModelError
from clientscore.plans.scoring import RiskModel
from clientscore.runtime import path_exists, write_table
from clientscore.sources.models import ModelStore
from clientscore.streaming.state import batch_dir

VERSIONS = "version INT"
NAME = "model_versions"


class ModelsOfBatches:
    """Takes the version in use at the start of each micro-batch and notes it in the folder `root`.

    A replayed micro-batch finds its note and scores with the same version again. A version that isn't a
    usable network is passed over: the stream goes on with the one of the micro-batch before.
    """

    def __init__(self, store: ModelStore, root: str):
        self.store, self.root = store, root
        self._loaded: tuple[int, RiskModel] | None = None

    def _noted(self, spark: SparkSession, batch_id: int) -> int | None:
        path = batch_dir(self.root, NAME, batch_id)
        if not path_exists(spark, os.path.join(path, "_SUCCESS")):
            return None
        return spark.read.schema(VERSIONS).parquet(path).first()[0]

    def _load(self, scaler_stats: DataFrame, version: int) -> RiskModel:
        if self._loaded is None or self._loaded[0] != version:
            self._loaded = version, RiskModel.load(scaler_stats, self.store.weights(version))
        return self._loaded[1]

    def take(self, scaler_stats: DataFrame, batch_id: int) -> RiskModel:
        """The model for a micro-batch."""
        spark = scaler_stats.sparkSession
        version = self._noted(spark, batch_id)
        if version is not None:
            return self._load(scaler_stats, version)
        version = self.store.current_version()
        if version is None:
            raise ModelError("no version of the network has been promoted")
        try:
            model = self._load(scaler_stats, version)
        except ModelError as error:
            before = self._noted(spark, batch_id - 1)
            if before is None:
                raise
            logging.getLogger(__name__).warning("network version %s is passed over: %s", version, error)
            version, model = before, self._load(scaler_stats, before)
        write_table(spark.createDataFrame([(version,)], VERSIONS).coalesce(1), batch_dir(self.root, NAME, batch_id))
        return model
