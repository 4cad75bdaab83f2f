"""Finding texts with similar sets of word n-grams, by a chosen-path join.

Each set of shingles (five words in a row) has a sketch of minimum hashes; two sketches agree in a
place as often as the sets overlap. A run starts with all texts together and splits them again and
again by a shared token: the minimum hash in a place that the path so far chooses. Texts that share
all tokens of a path meet in one bucket. Buckets split until they are small enough to compare
everything in them; one that stays large is proposed as a whole. One run finds a similar pair only if
it agrees in all chosen places, so runs repeat until the target recall is met at the greatest depth.

Sketches only propose groups. Within a group the full sets are compared, block by block, so links
and their numbers are exact for every pair that a group holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.links import components
from clientscore.llm.tables import keep, map_batches, read_corpus
from clientscore.llm.words import mix, text_slices, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995
PLACES = 96
#: Splits before buckets are first counted, and at most.
FIRST_DEPTH = 2
LAST_DEPTH = 5
BUCKET = 128
BLOCK = 256
SEEDS = mix(np.arange(1, PLACES + 1, dtype=np.uint64))


def _shingles(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingles) of each text; a shorter text is one shingle, an empty one none."""
    for row, offsets, data in text_slices(batch["text"]):
        words, bounds = word_hashes(offsets, data)
        windows = window_hashes(words, SHINGLE)
        for k in range(len(bounds) - 1):
            a, b = bounds[k], bounds[k + 1]
            if b - a >= SHINGLE:
                yield row + k, np.unique(windows[a : b - SHINGLE + 1])
            elif b > a:
                yield row + k, window_hashes(words[a:b], b - a)
            else:
                yield row + k, windows[:0]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each text's set, and its sketch; both NULL for a text without words."""
    for batch in batches:
        wholes, sketches = [], []
        for _, shingles in _shingles(batch):
            if not len(shingles):
                wholes.append(None)
                sketches.append(None)
                continue
            wholes.append(int(mix(shingles).sum().view(np.int64)))
            least = np.full(PLACES, 2**32 - 1, np.uint32)
            for k in range(0, len(shingles), 4096):
                values = (shingles[k : k + 4096, None] * (SEEDS | np.uint64(1))) >> np.uint64(32)
                least = np.minimum(least, values.min(0).astype(np.uint32))
            sketches.append(least.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(wholes, pa.int64()), pa.array(sketches, pa.binary())], ["doc_id", "whole", "sketch"]
        )


def search_plan(recall: float, similarity: float, depth: int = LAST_DEPTH) -> tuple[int, int]:
    """(runs, least): what finds a pair of this similarity with the chance `recall`.

    So many runs are needed if buckets are split `depth` times, and pairs whose sketches agree in at
    least so many places are proposed. How often two sketches agree varies around the similarity: a
    fourth of the pairs that may be missed is left to `least`, the rest to the runs.
    """
    chance = [math.comb(PLACES, k) * similarity**k * (1 - similarity) ** (PLACES - k) for k in range(PLACES + 1)]
    least = 0
    while sum(chance[: least + 1]) <= (1 - recall) / 4:
        least += 1
    runs = 1
    while sum(c * (1 - (k / PLACES) ** depth) ** (runs if k >= least else 0) for k, c in enumerate(chance)) > 1 - recall:
        runs += 1
    return runs, least


def _paths(runs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each run, the text's path at each depth from FIRST_DEPTH on."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = len(batch)
            if not count:
                continue
            sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint32).reshape(count, PLACES)
            path = np.tile(mix(np.arange(1, runs + 1, dtype=np.uint64) << np.uint64(32)), (count, 1))
            rows, kept = np.arange(count)[:, None], []
            for depth in range(1, LAST_DEPTH + 1):
                place = (path % np.uint64(PLACES)).astype(np.int64)
                path = mix(path ^ (sketch[rows, place].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))))
                if depth >= FIRST_DEPTH:
                    kept.append(path.view(np.int64))
            ids = np.repeat(batch["id"].to_numpy(), runs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), *[pa.array(p.ravel()) for p in kept]], ["id", *PATHS]
            )

    return emit


PATHS = [f"path_{d}" for d in range(FIRST_DEPTH, LAST_DEPTH + 1)]


def _buckets(texts: DataFrame, runs: int) -> tuple[DataFrame, DataFrame]:
    """Buckets of at most BUCKET texts (bucket, id), and links (a, b) that tie together each larger one.

    Texts that stay together at the last depth are mostly copies with small changes, or share a long
    passage. Each is linked to the first of them, so that all of them are compared in full.
    """
    paths = keep(map_batches(texts.select("id", "sketch"), _paths(runs), f"id bigint, {' bigint, '.join(PATHS)} bigint"), "paths")
    out, rest = None, paths
    for path in PATHS:
        sizes = rest.groupBy(path).agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
        found = rest.join(sizes, path)
        small = found.where(f"n <= {BUCKET}").select(F.col(path).alias("bucket"), "id")
        out = small if out is None else out.unionByName(small)
        large = found.where(f"n > {BUCKET}")
        if path == PATHS[-1]:
            return out, large.select(F.col("first").alias("a"), F.col("id").alias("b")).where("a < b").distinct()
        rest = keep(large.select("id", *PATHS[PATHS.index(path) + 1 :]), "paths")


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Rows in tables that hold only whole groups of `key`, given batches sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (rest and rest[-1][key][0].as_py() != keys[0]):
            done = pa.Table.from_batches([*rest, batch.slice(0, cut)])
            if len(done):
                yield done[key].to_numpy(), done
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        done = pa.Table.from_batches(rest)
        yield done[key].to_numpy(), done


def _forest(pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Only the pairs needed to connect what all `pairs` connect."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for a, b in pairs:
        x, y = top(a), top(b)
        if x != y:
            parent[y] = x
            yield a, b


def _propose(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between texts of a bucket whose sketches agree in `least` places, as many as connect them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, rows in _grouped(batches, "bucket"):
            ids = rows["id"].to_numpy()
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint32).reshape(len(keys), PLACES)
            left, right = [], []
            apart = 1
            while len(at := np.flatnonzero(keys[apart:] == keys[:-apart])):
                for k in range(0, len(at), 8192):
                    part = at[k : k + 8192]
                    good = part[(sketch[part] == sketch[part + apart]).sum(1) >= least]
                    left.append(ids[good])
                    right.append(ids[good + apart])
                apart += 1
                if apart >= len(keys):
                    break
            if left:
                links = list(_forest(zip(np.concatenate(left).tolist(), np.concatenate(right).tolist())))
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return emit


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for _, s in _shingles(batch)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["root"], sets], ["id", "root", "shingles"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[place] > 1
    owner, place = owner[common], (np.cumsum(counts > 1) - 1)[place[common]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    for k in range(0, int((counts > 1).sum()), width):
        a, b = np.searchsorted(place, [k, k + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], place[a:b] - k] = 1
        out += table @ table.T
    return out


def _compare(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Within each pair of blocks: how many links each text has, and links that connect them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, rows in _grouped(batches, "task"):
            bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
            for start, end in zip(bounds, bounds[1:]):
                group = rows.slice(start, end - start)
                ids, side = group["id"].to_numpy(), group["side"].to_numpy()
                sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
                sizes = np.array([len(s) for s in sets])
                common = overlaps(sets)
                linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
                np.fill_diagonal(linked, False)
                if side[0]:  # two blocks: what lies within one of them is another task's work
                    linked &= side[:, None] != side
                a, b = np.nonzero(np.triu(linked))
                links = list(_forest(zip(ids[a].tolist(), ids[b].tolist())))
                counts = linked.sum(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*ids.tolist(), *[x[0] for x in links]], pa.int64()),
                        pa.array([*[None] * len(ids), *[x[1] for x in links]], pa.int64()),
                        pa.array([*counts.tolist(), *[0] * len(links)], pa.int64()),
                    ],
                    ["a", "b", "n"],
                )

    return emit


def similar_texts(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Groups of documents whose word 5-gram sets have a Jaccard similarity of at least `similarity`.

    Returns for each row of `documents` its doc_id, class_id (the smallest doc_id among all documents
    that links connect to it), n_links (to how many other texts it is similar; copies count as one) and
    n_copies (documents with the same shingles, itself included). Texts without words, NULL ones too,
    are each alone. Texts of one to four words are similar only to copies. A NULL doc_id keeps a NULL
    class. At least the share `recall` of all pairs at the very threshold is found, and more above it.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = keep(map_batches(texts, _sketch, "doc_id bigint, whole bigint, sketch binary"), "sketches")
    known = sketched.where("whole IS NOT NULL AND doc_id IS NOT NULL")
    copies = known.groupBy("whole").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies"))
    copies = keep(copies, "copies")
    firsts = known.join(copies, "whole").where("doc_id = id").select("id", "sketch").dropDuplicates(["id"])
    firsts = keep(firsts, "first_copies")

    runs, least = search_plan(recall, similarity)
    buckets, large = _buckets(firsts, runs)
    dealt = buckets.join(firsts, "id").select("bucket", "id", "sketch")
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket")
    groups = components(map_batches(dealt, _propose(least), "a bigint, b bigint").unionByName(large))
    groups = keep(groups, "proposed_groups")

    # A group of several blocks is compared block by block, each text with each block.
    members = texts.join(groups, texts["doc_id"] == groups["id"]).select("id", "root", "text").dropDuplicates(["id"])
    sets = map_batches(members, _sets, "id bigint, root bigint, shingles binary")
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    sets = sets.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    tasks = sets.select("id", "root", "shingles", "block", other).select(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        "id", F.when(F.expr("block = other"), 0).when(F.expr("block < other"), 1).otherwise(2).alias("side"), "shingles",
    )
    tasks = tasks.repartition("task").sortWithinPartitions("task")
    compared = keep(map_batches(tasks, _compare(similarity), "a bigint, b bigint, n bigint"), "compared")
    counts = compared.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    classes = components(compared.where("b IS NOT NULL").select("a", "b"))

    copies = copies.join(counts, "id", "left").join(classes, "id", "left")
    return sketched.select("doc_id", "whole").join(copies, "whole", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "id", "doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("bigint").alias("n_copies"),
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return similar_texts(read_corpus(spark, base_dir, "documents"))
