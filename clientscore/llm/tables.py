"""Reading the corpus tables (`documents`, `pages`, `benchmark`, `conversations`) of a folder, and
keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clientscore.runtime import new_run_dir, write_table

FREE_SHUFFLE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table `name` of the folder `base_dir`, which may be any path that Spark reads."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    A lost executor then costs no more than the step at hand. The step's shuffle files are freed
    at once, so that the disk holds those of one step at a time.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLE)
    spark.conf.set(FREE_SHUFFLE, "true")
    try:
        return write_table(df, new_run_dir(spark, name))
    finally:
        spark.conf.set(FREE_SHUFFLE, before)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once in each application."""
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        target = os.path.join(tempfile.mkdtemp(prefix="run-"), os.path.basename(package))
        root = os.path.dirname(package)
        spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", root, os.path.basename(package)))
        _shipped.add(app)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """`df.mapInArrow`, with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
