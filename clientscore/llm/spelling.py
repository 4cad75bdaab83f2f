"""Groups of spelling variants: words that differ by one letter from a far more frequent word.

Words are dealt into blocks by their length and by how many letters of a few classes they have. One
edit changes these numbers by one at most, so near words lie in the same or in adjacent blocks. For
each such pair of blocks a matrix product of the letter counts (the Gram matrix) gives all squared
distances at once; pairs at a distance of at most two are then compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.tables import keep, map_batches, read_corpus, ship_package

MIN_LETTERS = 7
MIN_COUNT = 2
#: A word is a variant of a near word that occurs so many times as often.
RATIO = 10
#: One in so many words of a document loses a letter, so that the groups have variants to find.
DAMAGED = 31
#: Different words that a task counts before it passes their counts on.
HELD_WORDS = 500_000

WORD = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
#: Letter classes of about equal weight; all other letters are the last class.
CLASSES = ("e", "an", "it", "or", "hs")
#: Words of one block that meet in a task, from either side.
PART = 4096
#: Cells of a Gram matrix, or letters of candidate pairs, held at once.
CELLS = 4_000_000


def damaged(doc_id: int | None, counts: Counter) -> Iterator[tuple[str, int]]:
    """The words of a document with their counts, some without one of their letters."""
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in counts.items():
        h = crc32(word.encode(), start)
        if h % DAMAGED == 0:
            k = h % len(word)
            word = word[:k] + word[k + 1 :]
        if len(word) >= MIN_LETTERS:
            yield word, n


def word_counts(documents: DataFrame) -> DataFrame:
    """word and n, how often it occurs in all texts, for words that occur at least twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            columns = [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                # Lower-casing bytes leaves all letters but A-Z as they are.
                found = WORD.findall(text.as_buffer().to_pybytes().lower().decode()) if text.is_valid else ()
                for word, n in damaged(doc_id, Counter(found)):
                    held[word] += n
                if len(held) > HELD_WORDS:
                    yield passed_on()
                    held.clear()
        yield passed_on()

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counted = map_batches(rows, count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _blocks() -> tuple[Column, Column]:
    """The number of a word's own block, and those of all blocks that it must be compared with.

    Of two adjacent blocks only one visits the other: the one of the shorter words, and among equal
    lengths the one with more letters of the later class.
    """
    counts = [F.length("word") - F.length(F.translate("word", c, "")) for c in CLASSES]
    last = len(CLASSES)
    block = lambda longer, more, less: F.xxhash64(
        F.length("word") + longer, *[x + int(k == more) - int(k == less) for k, x in enumerate(counts)]
    )
    own = block(0, None, None)
    swapped = [block(0, i, j) for i in range(last + 1) for j in range(i + 1, last + 1)]
    longer = [block(1, i, None) for i in range(last + 1)]
    return own, F.array(own, *swapped, *longer)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word (a row of Latin-1 letters, 0 after its end) has each letter, folded to 32 kinds."""
    kind = np.where(letters > 0, letters & 31, 32)
    exact = np.float32 if letters.shape[1] < 2000 else np.float64
    return np.stack([(kind == k).sum(axis=1) for k in range(32)], axis=1).astype(exact)


def one_edit(a: np.ndarray, b: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether each row of `a` becomes that of `b` by one replaced letter or, where `shorter`, by one more."""
    replaced = ((a != b).sum(axis=1) == 1) & ~shorter
    same_start = np.logical_and.accumulate(a[:, :-1] == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a[:, :-1] == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return replaced | (shorter & (same_start + same_end >= a.shape[1] - 1))


def near_words(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all near pairs of `left` and `right`, arrays of Latin-1 words.

    The words of `right` have equal length; those of `left` have the same or one letter less.
    """
    width = right.dtype.itemsize
    letters = [x.astype(f"S{width}").view(np.uint8).reshape(len(x), width) for x in (left, right)]
    counts = [letter_counts(x) for x in letters]
    squares = [(x * x).sum(axis=1) for x in counts]
    shorter = letters[0][:, -1] == 0
    pairs = []
    rows = max(1, CELLS // len(right))
    for at in range(0, len(left), rows):
        part = slice(at, at + rows)
        distance = squares[0][part, None] + squares[1] - 2 * (counts[0][part] @ counts[1].T)
        i, j = np.nonzero(distance <= 2)
        for k in range(0, len(i), max(1, CELLS // width)):
            a, b = i[k : k + max(1, CELLS // width)] + at, j[k : k + max(1, CELLS // width)]
            near = one_edit(letters[0][a], letters[1][b], shorter[a])
            pairs.append((a[near], b[near]))
    if not pairs:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def compare_blocks(rows: pa.Table) -> pa.Table:
    """For each word of two blocks its near words in the other: how many, and the most frequent one."""
    visits = rows["visits"].to_numpy()
    words = np.array([w.encode("latin-1") for w in rows["word"].to_pylist()])
    n = rows["n"].to_numpy()
    left, right = np.flatnonzero(visits), np.flatnonzero(~visits)
    if len(left) and len(right):
        members = words[right]
        i, j = near_words(words[left], members.astype(f"S{len(members[0])}"))
        i, j = left[i], right[j]
        # Words visit their own block first, where each pair meets twice.
        once = (rows["visit"].to_numpy()[i] > 0) | (words[i] < words[j])
        i, j = i[once], j[once]
    else:
        i = j = np.zeros(0, int)
    order = np.lexsort((words, -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, i, rank[j])
    np.minimum.at(best, j, rank[i])
    count = np.bincount(i, minlength=len(words)) + np.bincount(j, minlength=len(words))
    found = np.flatnonzero(count)
    form = order[best[found]]
    return pa.table({"word": rows["word"].take(found), "n_near": count[found], "form": rows["word"].take(form), "form_n": n[form]})


def near_counts(words: DataFrame) -> DataFrame:
    """For each of `words` (word, n) with near words: n_near, and form and form_n of the most frequent."""
    ship_package(words.sparkSession)
    own, visited = _blocks()
    visitors = words.select("word", "n", F.posexplode(visited).alias("visit", "block")).withColumn("visits", F.lit(True))
    members = words.select("word", "n", F.lit(0).alias("visit"), own.alias("block"), F.lit(False).alias("visits"))
    # Large blocks are cut into parts, and every part of the members meets every part of the visitors.
    parts = lambda rows, name: rows.groupBy("block").agg(F.ceil(F.count("*") / PART).cast("int").alias(name))
    sizes = parts(members, "m").join(parts(visitors, "v"), "block")
    mine = lambda size: F.array(F.pmod(F.xxhash64("word"), F.col(size)).cast("int"))
    every = lambda size: F.sequence(F.lit(0), F.col(size) - 1)
    dealt = lambda rows, a, b: rows.join(sizes, "block").withColumn("a", F.explode(a)).withColumn("b", F.explode(b)).drop("m", "v")
    both = dealt(members, mine("m"), every("v")).unionByName(dealt(visitors, every("m"), mine("v")))
    schema = "word string, n_near bigint, form string, form_n bigint"
    near = both.groupBy("block", "a", "b").applyInArrow(compare_blocks, schema)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return near.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """word and root, the last word reached from it by `forms` (word, form); `most` is the greatest count.

    Every form occurs ten times as often as the word before, which bounds the way to a root. Each
    join doubles the length of the way that is known.
    """
    known = forms.select("word", F.col("form").alias("root"))
    steps = max(1, math.ceil(math.log(max(most, RATIO), RATIO)))
    for _ in range(math.ceil(math.log2(steps))):
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = keep(known.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return known


def spelling_groups(documents: DataFrame) -> DataFrame:
    """The words of all texts with their spelling groups: word, form, root, n, n_near, form_n.

    `form` is the most frequent word at one edit (of equally frequent ones the first in code-point
    order) if it occurs ten times as often, else NULL; `root` is where following the forms ends.
    Repeated rows count each time. NULL texts have no words, and a NULL doc_id counts as empty.
    """
    words = keep(word_counts(documents), "spelling_words")
    near = keep(words.join(near_counts(words), "word", "left"), "spelling_near")
    frequent = F.col("form_n") >= RATIO * F.col("n")
    linked = near.select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    )
    roots = follow_forms(linked.where("form IS NOT NULL"), words.agg(F.max("n")).first()[0] or 0)
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spelling groups of the words of `documents`."""
    return spelling_groups(read_corpus(spark, base_dir, "documents"))
