"""Finding benchmark items in documents, also with a few characters changed.

With at most k edits, an item cut into k + 1 pieces has one piece left unchanged. All pieces are
searched for at once; where one is found, the item is compared with the text around by Myers'
bit-parallel edit distance. Case and the width of white space don't count.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.tables import keep, read_corpus, ship_package
from clientscore.runtime import new_run_dir, write_table

#: Edits allowed, as a share of the item's length.
ERROR_SHARE = 0.05
#: Shorter items must be found unchanged and as whole words.
MIN_CHARS = 25
#: Characters of items that one pass over the documents searches for.
BLOCK_CHARS = 5_000_000


def normal_form(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def least_distance(pattern: str, text: str) -> int:
    """The edit distance between `pattern` and the part of `text` nearest to it."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, score = full, 0, len(pattern)
    best = score
    for c in text:
        same = masks.get(c, 0)
        across = (((same & plus) + plus) ^ plus) | same
        down = same | minus
        up, low = minus | ~(across | plus) & full, plus & across
        if up & top:
            score += 1
        elif low & top:
            score -= 1
            best = min(best, score)
        up, low = up << 1 & full, low << 1 & full
        plus, minus = low | ~(down | up) & full, up & down
    return best


class LeakFinder:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        import ahocorasick

        self.items = [(i, text, math.floor(error_share * len(text)) if len(text) >= MIN_CHARS else 0) for i, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int]]:
        """(item_id, distance) of each item found in the text, in order of item_id."""
        starts: dict[int, set[int]] = {}
        short: set[int] = set()
        for end, uses in self.automaton.iter(text):
            for n, place in uses:
                if len(self.items[n][1]) >= MIN_CHARS:
                    starts.setdefault(n, set()).add(end + 1 - place)
                elif n not in short and not (text[end - place : end + 1 - place].isalnum() or text[end + 1 : end + 2].isalnum()):
                    short.add(n)
        found = [(self.items[n][0], 0) for n in short]
        for n, places in starts.items():
            item, pattern, errors = self.items[n]
            best, done = errors + 1, -1
            for start in sorted(places):
                # What earlier comparisons covered isn't compared again.
                if start + len(pattern) + errors <= done:
                    continue
                done = start + len(pattern) + 3 * errors
                best = min(best, least_distance(pattern, text[max(0, start - errors) : done]))
                if best == 0:
                    break
            if best <= errors:
                found.append((item, best))
        return sorted(found)


@functools.lru_cache(maxsize=1)
def _finder(items: tuple[tuple[int, str], ...], error_share: float) -> LeakFinder:
    return LeakFinder(list(items), error_share)


def _search(block: tuple[tuple[int, str], ...], error_share: float):
    """A function from texts to what each holds of the items of `block`."""

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = _finder(block, error_share) if block else None
        for texts in batches:
            yield pd.Series([finder.search(normal_form(t)) if t and finder else [] for t in texts], dtype=object)

    return find


def item_blocks(benchmark: DataFrame, min_chars: int = 1) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items of `benchmark` (item_id, text) in blocks of bounded size, each fetched when it is needed.

    Items without id or text, and those with fewer than `min_chars` characters, are left out.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().collect()
        yield tuple(sorted((i, n) for i, t in rows if len(n := normal_form(t)) >= min_chars))


def leaks(text: Column, block: tuple[tuple[int, str], ...], error_share: float = ERROR_SHARE) -> Column:
    """The items of a block that a text holds: an array of item_id and distance. NULL and empty texts hold none."""
    return F.pandas_udf(_search(block, error_share), "array<struct<item_id: bigint, distance: int>>")(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Each pair of a document and a benchmark item in it: doc_id, item_id and distance (edits).

    Items of fewer than `MIN_CHARS` characters count only where they stand unchanged, as whole words.
    Each block of items is searched for in a pass of its own, which is written before the next begins.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    path = new_run_dir(spark, "leaks")
    result = write_table(spark.createDataFrame([], "doc_id bigint, item_id bigint, distance int"), path)
    for block in item_blocks(benchmark):
        found = rows.select("doc_id", F.explode(leaks(F.col("text"), block, error_share)).alias("leak"))
        result = write_table(found.select("doc_id", "leak.item_id", "leak.distance"), path, mode="append")
    return result


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents that hold no item of `benchmark`.

    Items shorter than `min_chars` stand in ordinary texts by chance and reject none.
    """
    ship_package(documents.sparkSession)
    for k, block in enumerate(item_blocks(benchmark, min_chars)):
        documents = (keep(documents, "without_leaks") if k else documents).where(F.size(leaks(F.col("text"), block)) == 0)
    return documents


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
