"""Connected components of link tables that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.llm.tables import keep

MAX_ROUNDS = 60


def components(links: DataFrame) -> DataFrame:
    """The component of each number that occurs in `links` (a, b): columns id and root.

    The root is the component's smallest number. Each round ties the neighbours of every node to the
    smallest of them, first the larger ones and then the smaller ones, until every component is a star
    around its root.
    """
    edges = keep(_tidy(links), "links")
    before = None
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _tidy(large)
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b")
        small = small.select("a", F.col("m").alias("b")).union(small.select("b", F.col("m").alias("b")))
        edges = keep(_tidy(small), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"no stable components after {MAX_ROUNDS} rounds")
    roots = edges.select(F.col("a").alias("root"), F.col("a").alias("id")).distinct()
    return edges.select(F.col("b").alias("id"), F.col("a").alias("root")).unionByName(roots)


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its smaller to its larger end."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
