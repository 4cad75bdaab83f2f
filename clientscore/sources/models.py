"""Versions of the risk network, and which of them is in use.

A store is a folder. Each version is a table of weights in the form of `model_weights`; the current one
is named by the last row of the list of promotions. A version is written before it is promoted, so
whoever reads the current network finds it whole.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.runtime import numbered_folders, path_exists, write_table
from clientscore.sources.tables import SCHEMAS

PROMOTIONS = "version BIGINT, promoted_at TIMESTAMP"


class ModelStore:
    """The network versions in the folder `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _version(self, version: int) -> str:
        return os.path.join(self.path, f"version={version}")

    def save(self, weights: DataFrame) -> int:
        """Write a new version, which isn't in use yet, and return its number."""
        version = max(numbered_folders(self.spark, self.path, "version"), default=0) + 1
        write_table(weights, self._version(version), mode="error")
        return version

    def promote(self, version: int) -> None:
        """Make a version the current one."""
        row = self.spark.createDataFrame([(version, dt.datetime.now())], PROMOTIONS)
        write_table(row.coalesce(1), os.path.join(self.path, "promotions"), mode="append")

    def current_version(self) -> int | None:
        """The number of the version in use, None if none was promoted."""
        path = os.path.join(self.path, "promotions")
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(PROMOTIONS).parquet(path).agg(F.max_by("version", "promoted_at")).first()[0]

    def weights(self, version: int) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["model_weights"]).parquet(self._version(version))

    def current_weights(self, default: DataFrame) -> DataFrame:
        """The weights of the version in use, `default` if there is none."""
        version = self.current_version()
        return default if version is None else self.weights(version)
