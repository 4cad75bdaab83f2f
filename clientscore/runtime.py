"""Where jobs keep durable state: checkpoints, written tables and stream positions.

Everything lives under the shared folder named by `spark.checkpoint.dir`, so a lost executor or
a restarted driver finds it again. Each run takes a fresh sub-folder; nothing is deleted.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session on one machine that names none gets a temporary folder. On a cluster that is an error,
    since the other machines could not read it.
    """
    context = spark.sparkContext
    root = context.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if context._jsc.sc().getCheckpointDir().isEmpty() and re.match(r"local(\[|$)", context.master):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        current = context._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (e.g. an HDFS or object-store path) for durable job state"
        )
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the checkpoint root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(checkpoint_root(spark), "clientscore", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as Parquet and return the written table, which has no lineage to recompute."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def numbered_folders(spark: SparkSession, path: str, name: str, after: int = -1) -> list[int]:
    """The numbers n > `after` of the completely written tables `name`=n in the folder `path`, in order."""
    if not path_exists(spark, path):
        return []
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(location)
    names = [status.getPath().getName() for status in found]
    numbers = sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{name}="))
    return [n for n in numbers if n > after and path_exists(spark, os.path.join(path, f"{name}={n}", "_SUCCESS"))]


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before CPU-heavy per-row work.

    Large inputs are read as many splits and are returned unchanged; an input read as fewer
    partitions than the session's parallelism (a few small files) is dealt out round-robin.
    Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def use_jit_sized_methods(spark: SparkSession) -> None:
    """Keep generated methods small enough for the JVM's JIT compiler.

    HotSpot does not compile methods above 8000 bytes of bytecode; a whole-stage method that
    large (such as one holding a network's layers) would run interpreted, many times slower.
    With this limit Spark falls back to per-operator generated code split into small methods.
    """
    if int(spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535")) > 8000:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
