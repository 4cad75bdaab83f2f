"""Ranked lexical search: the documents that match each item of a benchmark best.

The score is a sum over an item's terms, weighted by how rare a term is and damped by how often it
occurs and how long the document is. All of it is whole-number arithmetic, so the order is exact.

Items and documents form two hierarchies: items lie in nodes of eight and groups of eight nodes,
documents in nodes and chunks. Every node holds the greatest value of each term below it. The sum of
the products of two nodes' values is a bound for all pairs below them, and where it stays under the
weakest k-th best score of the node's items, none of these pairs is looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientscore.llm.tables import keep, map_batches, read_corpus
from clientscore.llm.words import BYTE_VALUE, places, text_slices, word_hashes
from clientscore.runtime import new_run_dir, write_table

BEST = 50
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 2_000_000
#: Share of the documents whose best scores give the first bounds.
FIRST_SHARE = 0.02

ITEM_NODE, GROUP = 8, 64
DOCUMENT_NODE, CHUNK = 32, 1024
#: Terms up to which an item's score stays a whole number in a double.
EXACT_TERMS = 200_000
LAST = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM_VALUE = BYTE_VALUE.copy()
TERM_VALUE[:128][[not chr(c).isalnum() for c in range(128)]] = 0
TERM_VALUE[65:91] = TERM_VALUE[97:123]


def text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all terms, first term of each text with a final end) for runs of rows."""
    for row, offsets, data in text_slices(texts):
        yield row, *word_hashes(offsets, data, TERM_VALUE)


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, how many terms a document has, and those of the sorted `vocabulary` with their counts."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, terms, bounds in text_terms(batch["text"]):
                rows = len(bounds) - 1
                place = np.minimum(np.searchsorted(vocabulary, terms), size - 1)
                known = vocabulary[place] == terms
                found, counts = np.unique(places(bounds)[0][known] * size + place[known], return_counts=True)
                ends = np.searchsorted(found, np.arange(rows + 1) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in ((found % size, pa.int32()), (counts, pa.int64()))]
                columns = [batch["doc_id"].slice(row, rows), pa.array(np.diff(bounds), pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(rows, count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


@dataclass
class Group:
    """Up to 64 items: their numbers and terms, and the weight of each term in each item and node."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    nodes: np.ndarray


def item_groups(items: list[np.ndarray], weights: np.ndarray) -> list[Group]:
    """The hierarchy over items, given as arrays of term numbers; items with the same rarest term lie together."""
    named = [i for i, terms in enumerate(items) if len(terms)]
    named.sort(key=lambda i: int(items[i][np.argmax(weights[items[i]])]))
    exact = all(len(terms) < EXACT_TERMS for terms in items)
    groups = []
    for at in range(0, len(named), GROUP):
        own = named[at : at + GROUP]
        terms = np.unique(np.concatenate([items[i] for i in own]))
        table = np.zeros((len(own), len(terms)), np.float64 if exact else np.int64)
        for k, i in enumerate(own):
            table[k, np.searchsorted(terms, items[i])] = weights[items[i]]
        groups.append(Group(np.array(own), terms, table, np.maximum.reduceat(table, np.arange(0, len(own), ITEM_NODE))))
    return groups


class Best:
    """The best documents found so far for each item, and the score that a further one must reach."""

    def __init__(self, least: np.ndarray, k: int):
        self.least, self.k = np.maximum(least, 1), k
        self.rows = np.zeros((3, 0), np.int64)  # item, score, doc_id

    def add(self, rows: np.ndarray) -> None:
        rows = np.concatenate([self.rows, rows], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - first
        self.rows = rows[:, rank < self.k]
        item, score, _ = rows[:, rank == self.k - 1]
        self.least[item] = np.maximum(self.least[item], score)


def search_chunk(groups: list[Group], best: Best, doc_ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
    """Adds the documents of a chunk to the best of each item; `rows` tells which document a value belongs to."""
    top = np.zeros(int(terms.max()) + 1, np.int64)
    np.maximum.at(top, terms, values)
    found = []
    for group in groups:
        least = best.least[group.items]
        shared = group.terms[group.terms < len(top)]
        if group.nodes[:, : len(shared)].max(axis=0) @ top[shared] < least.min():
            continue
        place = np.minimum(np.searchsorted(group.terms, terms), len(group.terms) - 1)
        own = group.terms[place] == terms
        table = np.zeros((len(doc_ids), len(group.terms)), group.weights.dtype)
        table[rows[own], place[own]] = values[own]
        nodes = np.maximum.reduceat(table, np.arange(0, len(table), DOCUMENT_NODE))
        weakest = np.minimum.reduceat(least, np.arange(0, len(least), ITEM_NODE))
        open_pairs = group.nodes @ nodes.T >= weakest[:, None]
        for node in np.flatnonzero(open_pairs.any(axis=1)):
            documents = np.flatnonzero(np.repeat(open_pairs[node], DOCUMENT_NODE)[: len(table)])
            items = slice(node * ITEM_NODE, (node + 1) * ITEM_NODE)
            scores = group.weights[items] @ table[documents].T
            item, document = np.nonzero(scores >= least[items, None])
            found.append([group.items[items][item], scores[item, document].astype(np.int64), doc_ids[documents[document]]])
    if found:
        best.add(np.concatenate(found, axis=1))


def best_documents(
    counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, least: np.ndarray, k: int
) -> DataFrame:
    """The `k` best documents of `counted` for each item: item (its number), doc_id and score.

    Scores below `least` are left out.
    """
    groups = item_groups(items, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(least, k)
        for batch in batches:
            batch = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch["terms"]), 0))
            if not len(batch):
                continue
            sizes = batch["terms"].value_lengths().to_numpy()
            terms = batch["terms"].flatten().to_numpy()
            counts = batch["counts"].flatten().to_numpy()
            length = 100 - 50 + 50 * batch["n"].to_numpy() * n_documents // n_terms
            values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, sizes))
            rows = np.repeat(np.arange(len(batch)), sizes)
            # Documents with the same strongest term lie together.
            order = np.lexsort((weights[terms] * values, rows))
            strongest = terms[order][np.cumsum(sizes) - 1]
            place = np.empty(len(batch), np.int64)
            place[np.argsort(strongest, kind="stable")] = np.arange(len(batch))
            doc_ids = np.empty(len(batch), np.int64)
            doc_ids[place] = batch["doc_id"].fill_null(LAST).to_numpy()
            order = np.argsort(place[rows], kind="stable")
            rows, terms, values = place[rows][order], terms[order], values[order]
            for at in range(0, len(batch), CHUNK):
                a, b = np.searchsorted(rows, [at, at + CHUNK])
                search_chunk(groups, best, doc_ids[at : at + CHUNK], rows[a:b] - at, terms[a:b], values[a:b])
        item, score, doc_id = best.rows
        columns = [pa.array(item), pa.array(doc_id, mask=doc_id == LAST), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    found = map_batches(counted, search, "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(documents: DataFrame, texts: list[str], k: int) -> DataFrame | None:
    """The best documents for each of `texts` by its number; None if these or the documents have no terms."""
    items = [np.zeros(0, np.uint64)] * len(texts)
    for row, terms, bounds in text_terms(pa.array(texts, pa.string())):
        for i in range(len(bounds) - 1):
            items[row + i] = np.unique(terms[bounds[i] : bounds[i + 1]])
    vocabulary = np.unique(np.concatenate(items))
    if not len(vocabulary):
        return None
    items = [np.searchsorted(vocabulary, terms) for terms in items]
    counted = keep(count_terms(documents, vocabulary), "search_terms")
    n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_terms:
        return None
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_documents + 2)), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
    least = np.zeros(len(texts), np.int64)
    first = best_documents(counted.sample(FIRST_SHARE, seed=1), items, weights, n_documents, n_terms, least, k)
    for row in first.where(F.col("rank") == k).select("item", "score").collect():
        least[row.item] = row.score
    return best_documents(counted, items, weights, n_documents, n_terms, least, k)


def ranked_search(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The `k` best documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Only documents with a score above 0 count; equal scores go by doc_id, NULL last. Repeated rows of
    `documents` are documents of their own. Equal rows of `items` are one item, and rows that share
    only their item_id are ranked each on its own. NULL and empty texts match nothing. Items are
    searched for in blocks of about `BLOCK_CHARS` characters, each in a pass over all documents.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    path = new_run_dir(spark, "ranked_search")
    schema = "item_id bigint, rank int, doc_id bigint, score bigint"
    result = write_table(spark.createDataFrame([], schema), path)
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        found = search_block(documents, [row.text for row in own], k) if own else None
        if found is not None:
            names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(own)], "item bigint, item_id bigint")
            result = write_table(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), path, mode="append")
    return result


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best documents for each item of `benchmark`."""
    return ranked_search(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
