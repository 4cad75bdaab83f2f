"""The language of texts by rank-order profiles.

A profile lists the most frequent n-grams (one to five letters within words, spaces at word ends
included) by falling frequency. A text has the language whose profile has the smallest sum of
out-of-place distances to the text's own most frequent n-grams.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientscore.llm.tables import read_corpus, ship_package

MAX_N = 5
PROFILE_SIZE = 400
#: About as many labelled texts are learned from; more don't change 400 ranks for a language.
TRAINING_TEXTS = 8000
UNDETERMINED = "und"
SLICE = 1 << 18


@functools.cache
def _letters() -> np.ndarray:
    """For each code point up to U+FFFF its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(1 << 16, np.uint32)
    for i in range(len(out)):
        c = chr(i)
        if c.isalpha():
            out[i] = ord(c.lower()[0])
    return out


def _grams(text: str) -> np.ndarray:
    """Codes of all n-grams of a text; no text without a letter has any."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    known = _letters()[np.minimum(points, 0xFFFF)]
    high = np.flatnonzero(points > 0xFFFF)
    if len(high):
        known = known.copy()
        known[high] = [p if chr(p).isalpha() else 0 for p in points[high].tolist()]
    letters = np.concatenate([[np.uint32(0)], known, [np.uint32(0)]]).astype(np.uint32)
    letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]
    if len(letters) < 3:
        return np.zeros(0, np.uint32)
    letter = letters > 0
    code = letters * np.uint32(0x9E3779B1) + np.uint32(1)
    out = [code[letter]]
    for n in range(2, MAX_N + 1):
        if len(letters) < n:
            break
        code = (code[:-1] ^ (code[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + letters[n - 1 :] * np.uint32(0xC2B2AE35)
        out.append(code[_within_word(letter, n)])
    return np.concatenate(out)


def _within_word(letter: np.ndarray, n: int) -> np.ndarray:
    """Where an n-gram starts that has spaces at its ends at most, and a letter."""
    count = len(letter) - n + 1
    if n == 2:
        return letter[:-1] | letter[1:]
    out = letter[1 : 1 + count].copy()
    for k in range(2, n - 1):
        out &= letter[k : k + count]
    return out


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram codes of a whole text and how often each occurs.

    Long texts are counted slice by slice; a word at a border counts as two.
    """
    parts = []
    for k in range(0, len(text), SLICE):
        parts.append(np.unique(_grams(text[k : k + SLICE]), return_counts=True))
    if not parts:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    if len(parts) == 1:
        return parts[0]
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent codes in order; ties by code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE) -> pd.DataFrame:
    """The profiles of all languages of `labelled` (text, lang): columns lang, code and rank.

    Their size depends on the number of languages alone. Rows with a NULL text or lang are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes, counts = count_grams("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": counts})

    ship_package(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    totals = rows.mapInPandas(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = totals.withColumn("rank", F.row_number().over(by_count) - 1).where(F.col("rank") < profile_size)
    return ranked.select("lang", "code", "rank").toPandas()


def predict_language(texts: DataFrame, profiles: pd.DataFrame, profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Adds lang_pred and score to `texts`, replacing columns of these names.

    The score is 1 for a text that ranks its n-grams as the profile does, and 0 for one that shares
    none. A NULL text, or one without a letter, or any text if nothing was learned, has `und` and 0.
    """
    ship_package(texts.sparkSession)
    languages = sorted(profiles["lang"].unique())
    codes = np.unique(profiles["code"].to_numpy()).astype(np.uint32)
    ranks = np.full((len(codes) + 1, len(languages)), -1)
    at = np.searchsorted(codes, profiles["code"].to_numpy().astype(np.uint32))
    ranks[at, [languages.index(x) for x in profiles["lang"]]] = profiles["rank"]

    def predict(text: str | None) -> tuple[str, float]:
        own = most_frequent(*count_grams(text or ""), profile_size)
        if not len(own) or not languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(codes, own)
        at[at == len(codes)] = 0
        rank = np.where((codes[at] == own)[:, None], ranks[at], -1)
        apart = np.where(rank < 0, profile_size, np.abs(rank - np.arange(len(own))[:, None])).sum(0)
        best = int(apart.argmin())
        return languages[best], float(1 - apart[best] / (profile_size * len(own)))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t) for t in column], columns=["lang_pred", "score"])

    kept = [c for c in texts.columns if c.lower() not in ("lang_pred", "score")]
    return texts.select(*kept, predicted(F.col("text")).alias("_p")).select(*kept, "_p.lang_pred", "_p.score")


def is_held_out(doc_id: Column) -> Column:
    """A fourth of all documents, by their number alone, is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def bounded_sample(rows: DataFrame, size: int, n_rows: int | None = None) -> DataFrame:
    """About `size` of `n_rows` rows (counted if not given), or all if there are fewer; the same ones in every run."""
    share = min(1.0, size / max(1, rows.count() if n_rows is None else n_rows))
    return rows.where(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) <= int(share * (2**63 - 1024)))


def learned_from(documents: DataFrame) -> pd.DataFrame:
    """Profiles from a bounded sample of the labelled documents that are not held out."""
    labelled = documents.where(~is_held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    return learn_profiles(bounded_sample(labelled, TRAINING_TEXTS))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from learning."""
    documents = read_corpus(spark, base_dir, "documents")
    rows = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict_language(rows, learned_from(documents)).select("doc_id", "held_out", "lang_pred", "score")
