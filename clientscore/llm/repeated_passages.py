"""Removing passages that an earlier document has already.

A passage is a window of 50 words. Equal windows lie at any distance from the start of their
documents, but a difference cover finds them from a few anchors: the places modulo 31 that are in
the cover. Whatever the two places are, some shift below 31 moves both onto the cover, so two equal
windows share the hash of the 20 words from there. Only anchors that differing texts share are
extended to windows, which are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.tables import keep, map_batches, read_corpus
from clientscore.llm.words import mix, places, text_slices, window_hashes, word_hashes

WINDOW = 50
#: Every difference modulo PERIOD is the difference of two members of COVER.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1
LAST_ID = 2**63 - 1
#: What tells texts apart: doc_id can be repeated or missing, so the hash of the text is added.
KEY = ["doc_id", "text_hash"]


def _digest_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests = [], []
        for text in batch["text"].cast(pa.large_binary()):
            words = (text.as_py() or b"").split()
            counts.append(len(words))
            digests.append(hashlib.sha256(b" ".join(words)).digest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary())],
            [*KEY, "n_words", "digest"],
        )


def _anchors(with_place: bool):
    """Emits the anchors of each text: with the hash of its words, or with its key and place."""
    on_cover = np.isin(np.arange(PERIOD), COVER)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch[c].to_numpy(zero_copy_only=False) for c in KEY]
            for row, offsets, data in text_slices(batch["text"]):
                words, bounds = word_hashes(offsets, data)
                hashes = window_hashes(words, ANCHOR)
                rows, place = places(bounds)
                count = np.diff(bounds)[rows]
                at = np.flatnonzero(on_cover[place % PERIOD] & (place + ANCHOR <= count) & (count >= WINDOW))
                columns = [hashes[at].view(np.int64)]
                if with_place:
                    columns += [*[k[row + rows[at]] for k in keys], place[at].astype(np.int32)]
                else:
                    full = np.zeros(len(bounds), np.uint64)
                    np.add.at(full, rows, mix(words + place.astype(np.uint64)))
                    columns += [full[rows[at]].view(np.int64)]
                names = ["anchor", *KEY, "place"] if with_place else ["anchor", "whole"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return emit


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emits the windows that hold one of the listed anchors of their text."""
    for batch in batches:
        keys, listed = [batch[c].to_numpy(zero_copy_only=False) for c in KEY], batch["anchors"]
        for row, offsets, data in text_slices(batch["text"]):
            words, bounds = word_hashes(offsets, data)
            hashes = window_hashes(words, WINDOW)
            for k in range(len(bounds) - 1):
                last = bounds[k + 1] - bounds[k] - WINDOW
                if last < 0:
                    continue
                anchors = listed[row + k].values.to_numpy(zero_copy_only=False)
                held = np.zeros(last + 2 + PERIOD, np.int64)
                np.add.at(held, np.clip(anchors - PERIOD + 1, 0, last + 1), 1)
                np.add.at(held, np.clip(anchors + 1, 0, last + 1), -1)
                starts = np.flatnonzero(np.cumsum(held)[: last + 1] > 0)
                own = [np.full(len(starts), x[row + k]) for x in keys]
                columns = [hashes[bounds[k] + starts].view(np.int64), *own, starts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", *KEY, "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the words under the listed windows of each text."""
    for batch in batches:
        removed, texts = [], []
        for text, starts in zip(batch["text"].cast(pa.large_binary()), batch["starts"]):
            words = (text.as_py() or b"").split()
            cover = np.zeros(len(words) + WINDOW + 1, np.int64)
            at = starts.values.to_numpy(zero_copy_only=False)
            at = at[at + WINDOW <= len(words)]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + WINDOW, -1)
            gone = np.cumsum(cover)[: len(words)] > 0
            removed.append(int(gone.sum()))
            texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            [*KEY, "n_removed", "kept_text"],
        )


def find_repeats(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """Windows whose words also start in a document with a smaller doc_id: their text's key and starts.

    Only texts in `firsts` (by key) are compared: no other has words that they lack.
    """
    texts = documents.select(*KEY, "text")
    anchors = map_batches(texts, _anchors(False), "anchor bigint, whole bigint")
    shared = anchors.groupBy("anchor").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b")
    shared = keep(shared.select("anchor"), "shared_anchors")
    placed = map_batches(texts, _anchors(True), "anchor bigint, doc_id bigint, text_hash bigint, place int").join(shared, "anchor")
    placed = placed.join(firsts, KEY, "left_semi")
    listed = keep(placed.groupBy(*KEY).agg(F.collect_set("place").alias("anchors")), "anchor_places")
    windows = map_batches(texts.join(listed, KEY), _windows, "window bigint, doc_id bigint, text_hash bigint, start int")
    windows = keep(windows, "candidate_windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(first.drop("last"), "window").where("doc_id > first")
    return keep(later.groupBy(*KEY).agg(F.collect_set("start").alias("starts")), "repeated_windows")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove each word under a 50-word window that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept_sha256, the digest of the kept words joined by single
    spaces. NULL texts have no words. A NULL doc_id counts as larger than all others. Repeated rows of
    one doc_id have equal results; differing texts under one doc_id don't take words from each other.
    """
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID))
    text = F.col("text").cast("string")
    texts = documents.select(number.alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    digests = map_batches(texts, _digest_words, "doc_id bigint, text_hash bigint, n_words bigint, digest binary")
    digests = keep(digests, "word_digests")
    # Of texts with the same words only the first can keep any: the others needn't be searched.
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    known = keep(digests.join(firsts, "digest"), "first_copies")
    starts = find_repeats(texts, known.where("doc_id = first").select(*KEY).distinct())
    cut = map_batches(texts.join(starts, KEY), _cut, "doc_id bigint, text_hash bigint, n_removed bigint, kept_text string")
    cut = cut.select(*KEY, "n_removed", F.sha2("kept_text", 256).alias("cut_sha256")).dropDuplicates(KEY)
    copy = (F.col("first") < F.col("doc_id")) & (F.col("n_words") >= WINDOW)
    return known.join(cut, KEY, "left").select(
        F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"),
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    return remove_repeats(read_corpus(spark, base_dir, "documents"))
