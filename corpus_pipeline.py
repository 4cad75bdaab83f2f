"""From raw documents to token ids: the stages that prepare a corpus for training a language model.

Each stage takes (spark, docs, base_dir), where docs has the columns of `documents`, and works on all
that the stage before it kept. All but the last return the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm import benchmark_leaks, language, piece_encoding, similar_texts, surrogates
from clientscore.llm.tables import keep, read_corpus


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: NULL texts and those without a letter."""
    profiles = language.learned_from(docs)
    if profiles.empty:  # no usable label: any text with a letter may be in some language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The whole row goes along as one column, out of the way of those that are added.
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language.predict_language(rows, profiles).where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


#: Documents that share their doc_id get numbers from here on; others keep theirs.
FIRST_NEW_NUMBER = 1 << 62


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the first document, by doc_id, of each group of near duplicates.

    Rows are one document if they agree in doc_id and text. Of a group the one with a doc_id of its own
    comes before those that share theirs or have none.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    shared = keep(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"), "shared_numbers")
    shared = shared.select(F.col("doc_id").alias("shared"), F.lit(True).alias("is_shared"))
    marked = rows.join(shared, F.col("doc_id").eqNullSafe(F.col("shared")), "left")
    new = F.lit(FIRST_NEW_NUMBER) + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    numbered = marked.select("row", "text", "is_shared", F.when(F.col("is_shared"), new).otherwise(F.col("doc_id")).alias("number"))
    groups = similar_texts.similar_texts(numbered.select(F.col("number").alias("doc_id"), "text"))
    later = keep(groups.where("class_id < doc_id").select(F.col("doc_id").alias("number")).distinct(), "near_duplicates")
    kept = numbered.join(later, "number", "left_anti")
    own = kept.where("is_shared IS NULL").select("row.*")
    return own.unionByName(kept.where("is_shared").dropDuplicates(["number"]).select("row.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold an item of `benchmark`."""
    return benchmark_leaks.without_leaks(docs, read_corpus(spark, base_dir, "benchmark"))


def without_private(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data and secrets in the texts."""
    return surrogates.replace_private(docs, surrogates.secret_key(spark))


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encodes the texts: doc_id, ids and the text that they decode to."""
    return piece_encoding.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("private_data", without_private),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages applied to `documents`, each one's result written before the next reads it."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), name)
    return docs
