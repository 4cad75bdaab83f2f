"""What streaming jobs remember from one micro-batch to the next.

Every micro-batch writes its state to a folder of its own and reads only those of earlier ones. A
replayed micro-batch therefore starts from the same state and replaces what it wrote before.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.operators.changes import newest_rows
from clientscore.runtime import numbered_folders, write_table

POSITIONS = "partition_id INT, last_offset BIGINT"
COUNTS = "client_id BIGINT, admitted BIGINT"
#: Counts are added up after this many micro-batches, so that none reads more tables than that.
ADDED_UP_EVERY = 50
#: The newest rows are gathered after this many micro-batches.
FOLDED_EVERY = 50


def batch_dir(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def _positions(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The greatest offset of each topic partition that earlier micro-batches have read."""
    if batch_id == 0:
        return spark.createDataFrame([], POSITIONS)
    return spark.read.schema(POSITIONS).parquet(batch_dir(root, "positions", batch_id - 1))


def new_messages(messages: DataFrame, root: str, batch_id: int) -> DataFrame:
    """`messages` without copies of those in earlier micro-batches.

    A message is known by its partition and offset. Micro-batches follow the order of each partition,
    so one with an offset that was passed already is a copy. There is one position for each partition.
    """
    passed = _positions(messages.sparkSession, root, batch_id).withColumnRenamed("partition_id", "_partition")
    joined = messages.join(F.broadcast(passed), F.col("partition_id") == F.col("_partition"), "left")
    return joined.where("last_offset IS NULL OR log_offset > last_offset").select(*messages.columns)


def save_positions(read: DataFrame, root: str, batch_id: int) -> None:
    """Remember the offsets of the messages `read` (partition_id, log_offset)."""
    now = read.select("partition_id", F.col("log_offset").alias("last_offset"))
    both = now.unionByName(_positions(read.sparkSession, root, batch_id))
    latest = both.groupBy("partition_id").agg(F.max("last_offset").alias("last_offset"))
    write_table(latest.coalesce(1), batch_dir(root, "positions", batch_id))


def admitted_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """How many requests of each client earlier micro-batches admitted."""
    start = batch_id - batch_id % ADDED_UP_EVERY
    paths = [batch_dir(root, "client_counts", k) for k in range(start, batch_id)]
    if start:
        paths.append(batch_dir(root, "client_totals", start - 1))
    if not paths:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(*paths).groupBy("client_id").agg(F.sum("admitted").alias("admitted"))


def save_admitted(admitted: DataFrame, root: str, batch_id: int) -> None:
    """Remember how many requests of each client this micro-batch admitted."""
    counts = admitted.groupBy("client_id").agg(F.count("*").alias("admitted"))
    counts = write_table(counts, batch_dir(root, "client_counts", batch_id))
    if (batch_id + 1) % ADDED_UP_EVERY == 0:
        both = counts.unionByName(admitted_before(counts.sparkSession, root, batch_id))
        totals = both.groupBy("client_id").agg(F.sum("admitted").alias("admitted"))
        write_table(totals, batch_dir(root, "client_totals", batch_id))


class NewestRows:
    """The newest row of each id that a stream has written, kept beside the table that these rows change.

    A micro-batch writes its own rows and nothing else, so its cost doesn't grow with the table. After
    every `FOLDED_EVERY` micro-batches the newest rows so far are gathered in one table; reading takes
    that and the few micro-batches after it. `order` names the columns that tell which row is newer;
    `batch_id`, the number of the micro-batch, can be one of them.
    """

    def __init__(self, root: str, name: str, schema: str, order: tuple[str, ...]):
        self.root, self.name, self.schema, self.order = root, name, f"{schema}, batch_id BIGINT", order
        self.folded = os.path.join(root, f"{name}_folded")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a micro-batch in place of those of an earlier try at it."""
        write_table(rows, batch_dir(self.root, self.name, batch_id))
        self.fold(rows.sparkSession, batch_id)

    def fold(self, spark: SparkSession, batch_id: int) -> None:
        """Gather the newest rows if it is time to, after `batch_id` has been written."""
        if (batch_id + 1) % FOLDED_EVERY == 0:
            write_table(self._read(spark, batch_id - 1, batch_id), os.path.join(self.folded, f"upto={batch_id}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest row of each id."""
        return self._read(spark)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The newest row of each id as the micro-batch `batch_id` found it."""
        return self._read(spark, batch_id - 1, batch_id - 1)

    def _read(self, spark: SparkSession, last_fold: float = math.inf, last_batch: float = math.inf) -> DataFrame:
        folds = [n for n in numbered_folders(spark, self.folded, "upto") if n <= last_fold]
        start = folds[-1] if folds else -1
        path = os.path.join(self.root, self.name)
        batches = [n for n in numbered_folders(spark, path, "batch_id", after=start) if n <= last_batch]
        rows = spark.createDataFrame([], self.schema)
        if folds:
            rows = rows.union(spark.read.schema(self.schema).parquet(os.path.join(self.folded, f"upto={start}")))
        if batches:
            tables = spark.read.schema(self.schema).option("basePath", path).parquet(*[batch_dir(self.root, self.name, n) for n in batches])
            rows = rows.unionByName(tables)
        return newest_rows(rows, *self.order)


SCORES = "id BIGINT, risk_propensity FLOAT, financial_status FLOAT"


def newest_scores(root: str, name: str = "scored") -> NewestRows:
    """The scores that a stream writes to its output `name`; a later micro-batch has the newer ones."""
    return NewestRows(root, name, SCORES, ("batch_id",))
