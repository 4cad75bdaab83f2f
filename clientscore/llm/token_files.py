"""Counting tokens per document in flat token files, which hold ids and nothing else.

Documents follow each other, each closed by an end id. Files are searched block by block; a prefix
scan over the blocks of a file then tells where the document began that a block's first end closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientscore.llm.tables import map_batches

BLOCK_TOKENS = 1 << 18


def count_document_tokens(
    spark: SparkSession, path: str, end_id: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """The documents in all token files of the folder `path`, with little-endian ids of `token_bytes`.

    Returns file, document (its number in the file from 0), start (its first token's place) and n_tokens,
    the end id not counted. Tokens after the last end are a document too; an empty file has none, and
    bytes that don't fill a token at the end of a file are ignored. Spark reads files of up to 2 GB.
    """
    size = block_tokens * token_bytes
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content", "length")
    last = F.floor((F.col("length") - 1) / size)
    blocks = files.where(F.col("length") >= token_bytes).select("file", "content", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    cut = F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size))
    blocks = blocks.select("file", "block", cut.alias("data"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, counts = [], []
            for data in batch["data"]:
                data = data.as_buffer()
                tokens = np.frombuffer(data, f"<u{token_bytes}", len(data) // token_bytes)
                ends.append(np.flatnonzero(tokens == end_id))
                counts.append(len(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["block"], pa.array(ends, pa.list_(pa.int64())), pa.array(counts, pa.int64())],
                ["file", "block", "ends", "n"],
            )

    found = map_batches(blocks, search, "file string, block bigint, ends array<bigint>, n bigint")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = F.col("block") * block_tokens
    following = F.lead("block").over(Window.partitionBy("file").orderBy("block"))
    found = found.select(
        "file", "ends", (base + F.col("n")).alias("stop"), base.alias("base"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(base + F.try_element_at("ends", F.lit(-1))).over(before) + 1, F.lit(0)).alias("opened"),
        following.isNull().alias("is_last"),
    )
    ends = F.transform("ends", lambda e: e + F.col("base"))
    # The last block closes what its file left open.
    open_end = F.coalesce(F.get(ends, F.size("ends") - 1) + 1, F.col("opened")) < F.col("stop")
    ends = F.when(F.col("is_last") & open_end, F.concat(ends, F.array("stop"))).otherwise(ends)
    found = found.withColumn("ends", ends)
    start = F.when(F.col("k") == 0, F.col("opened")).otherwise(F.get("ends", F.col("k") - 1) + 1)
    rows = found.select("file", "documents", "opened", "ends", F.posexplode("ends").alias("k", "end"))
    return rows.select(
        "file", (F.col("documents") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )
