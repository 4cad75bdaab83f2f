"""Quality rules: base counts of each text, and robust outliers within its language and source.

Word length, punctuation, short words and variety of words, which hold no matter how long a text is, are
compared with the other texts of the same language and source. Location and scatter are minimum-covariance-determinant estimates: starting
from medians, each step fits mean and covariance to the texts nearest to the last fit, so that junk
can't bend them. A text too far from the centre by Mahalanobis distance is rejected. All of it runs
as DataFrame expressions and aggregations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.tables import keep, read_corpus

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: The compared statistics.
STATISTICS = ("word_length", "punctuation", "short_words", "variety")
#: A standard deviation that is added to each, so that a covariance can be inverted where texts don't differ.
LEAST_DEVIATION = 0.003
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SHORT_WORD = 3
#: A text is compared as if so many ordinary words followed it, or short ones would differ by chance.
ORDINARY_WORDS = 100
ORDINARY = {"word_length": 5, "punctuation": 0.03, "short_words": 0.45}
#: Share of a group that a fit uses, and the share of normal texts that is kept.
SUPPORT = 0.75
KEPT_SHARE = 0.9999
STEPS = 4
#: Sources with fewer texts in a language are judged together, and languages with fewer by the fit of all texts.
MIN_GROUP = 100
TOGETHER = "\0"
#: Groups up to which their fits are sent to every executor.
MAX_BROADCAST_GROUPS = 100_000


def base_counts(documents: DataFrame) -> DataFrame:
    """The base counts of each row's `text`, NULL as empty, with doc_id, lang and source.

    Words are runs of characters other than ASCII white space.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", "lang", "source", text.alias("text"))
    solid = F.translate("text", SPACES, "")
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    rows = rows.select(
        "doc_id", "lang", "source",
        F.filter(F.split("text", "[\\x20\\x09-\\x0D]+", -1), lambda w: w != "").alias("words"),
        F.length(solid).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS[1:-1], ""))).cast("bigint").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", PUNCTUATION, ""))).alias("n_punctuation"),
        lines.alias("lines"),
    )
    last = F.size("words") - REPEAT_WORDS
    windows = F.when(
        last > 0,
        F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice("words", i, REPEAT_WORDS))),
    )
    rows = rows.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("windows"), "n_punctuation", F.size(F.array_distinct("words")).alias("n_different"),
        F.size(F.filter("words", lambda w: F.length(w) <= SHORT_WORD)).alias("n_short"),
    )
    # Only texts with a repeated window have theirs sorted; equal ones then lie side by side.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("placed", F.when(repeated, placed)).drop("windows")
    twin = F.filter(
        F.transform(
            "placed",
            lambda x, k: F.when((F.get("placed", k - 1)["h"] == x["h"]) | (F.get("placed", k + 1)["h"] == x["h"]), x["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    rows = rows.withColumn("starts", F.array_sort(twin)).drop("placed")
    covered = F.transform(
        "starts", lambda i, k: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("starts", k + 1) - i, F.lit(REPEAT_WORDS)))
    )
    n_repeat = F.coalesce(F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0))
    rows = rows.withColumn("n_repeat_words", n_repeat.cast("bigint")).drop("starts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def _statistics() -> dict[str, Column]:
    """The compared statistics, transformed to be about normal among ordinary texts."""
    words = F.col("n_words") + ORDINARY_WORDS
    chars = F.col("word_chars") + ORDINARY_WORDS * ORDINARY["word_length"]
    usual = ORDINARY["punctuation"] * ORDINARY_WORDS * ORDINARY["word_length"]
    return {
        "word_length": F.log(chars / words),
        "punctuation": F.sqrt((F.col("n_punctuation") + usual) / chars),
        "short_words": F.sqrt((F.col("n_short") + ORDINARY["short_words"] * ORDINARY_WORDS) / words),
        "variety": F.log(F.col("n_different") + F.lit(1.0)) / F.log(F.col("n_words") + F.lit(2.0)),
    }


def chi_square_bound(p: float, freedom: int) -> float:
    """The value below which a share `p` of a chi-square distribution lies; `freedom` must be even."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < p else (low, middle)
    return low


def chi_square_share(x: float, freedom: int) -> float:
    """The share of a chi-square distribution below x, for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _beside(rows: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    """`rows` with the columns of their group. A few groups travel to the rows, so that a large group stays where it is."""
    return rows.join(F.broadcast(groups) if few else groups, ["lang_key", "source_key"], "left")


def _distance(rows: DataFrame, fits: DataFrame, few: bool) -> DataFrame:
    """Adds `distance`, the squared Mahalanobis distance to the fit of the row's group."""
    joined = _beside(rows, fits, few)
    for i, a in enumerate(STATISTICS):
        rest = reduce(lambda x, j: x - F.col(f"l_{i}_{j}") * F.col(f"y_{j}"), range(i), F.col(a) - F.col(f"m_{i}"))
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    total = reduce(lambda x, y: x + y, [F.pow(F.col(f"y_{i}"), 2) for i in range(len(STATISTICS))])
    return joined.select(*rows.columns, total.alias("distance"))


def _fit(rows: DataFrame, inflate: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's rows."""
    size = len(STATISTICS)
    sums = [F.avg(a).alias(f"m_{i}") for i, a in enumerate(STATISTICS)]
    sums += [F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c_{i}_{j}") for i in range(size) for j in range(i + 1)]
    fits = rows.groupBy("lang_key", "source_key").agg(*sums)
    for i in range(size):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}") * inflate + (LEAST_DEVIATION**2 if i == j else 0)
            value = reduce(lambda x, k: x - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), value)
            # Rounding can leave less than what was added.
            value = F.sqrt(F.greatest(value, F.lit(LEAST_DEVIATION**2 / 4))) if i == j else value / F.col(f"l_{j}_{j}")
            fits = fits.withColumn(f"l_{i}_{j}", value)
    factors = [f"l_{i}_{j}" for i in range(size) for j in range(i + 1)]
    return fits.select("lang_key", "source_key", *[f"m_{i}" for i in range(size)], *factors)


def robust_fits(rows: DataFrame, few: bool = False) -> DataFrame:
    """Minimum-covariance-determinant estimates of each group (lang_key, source_key) of `rows`.

    The first fit takes medians and quartiles, and each further one the nearest rows to the fit before.
    """
    size = len(STATISTICS)
    inflate = SUPPORT / chi_square_share(chi_square_bound(SUPPORT, size), size + 2)
    quartiles = [F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, a in enumerate(STATISTICS)]
    middle = rows.groupBy("lang_key", "source_key").agg(*quartiles)
    deviation = lambda i: F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(LEAST_DEVIATION))
    middle = middle.select(
        "lang_key", "source_key", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(size)],
        *[(deviation(i) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}") for i in range(size) for j in range(i + 1)],
    )
    fits = keep(middle, "quality_fits")
    for _ in range(STEPS):
        far = _distance(rows, fits, few)
        bound = far.groupBy("lang_key", "source_key").agg(F.percentile_approx("distance", SUPPORT, 1000).alias("bound"))
        fits = keep(_fit(_beside(far, keep(bound, "quality_bounds"), few).where("distance <= bound"), inflate), "quality_fits")
    return fits


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Base counts of each document and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    distance (squared, NULL where the base rules fail), a row for each input row. NULL languages and
    sources are groups like any other; small groups are judged by the fit of a wider one.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"{c}_key") for c in ("lang", "source")]
    counted = base_counts(documents).select("*", *named, *[x.alias(a) for a, x in _statistics().items()])
    counted = keep(counted.drop("lang", "source"), "quality_counts")
    judged = counted.where(~F.col("base_failed"))
    sizes = keep(judged.groupBy("lang_key", "source_key").count(), "quality_groups")
    few = sizes.count() <= MAX_BROADCAST_GROUPS
    small = F.col("count") < MIN_GROUP
    languages = sizes.where(small).groupBy("lang_key").agg((F.sum("count") < MIN_GROUP).alias("small_language"))
    wider = sizes.where(small).join(languages, "lang_key").select("lang_key", "source_key", "small_language")
    wider = keep(wider, "quality_small_groups")

    def grouped(rows: DataFrame) -> DataFrame:
        lang = F.when(F.col("small_language"), TOGETHER).otherwise(F.col("lang_key"))
        source = F.when(F.col("small_language").isNotNull(), TOGETHER).otherwise(F.col("source_key"))
        return _beside(rows, wider, few).withColumns({"lang_key": lang, "source_key": source}).drop("small_language")

    fitted = grouped(judged)
    if not wider.where("small_language").isEmpty():
        everyone = judged.withColumns({"lang_key": F.lit(TOGETHER), "source_key": F.lit(TOGETHER)})
        fitted = fitted.where(F.col("lang_key") != TOGETHER).unionByName(everyone)
    bound = chi_square_bound(KEPT_SHARE, len(STATISTICS))
    near = F.coalesce(F.col("distance") <= bound, F.lit(True))
    return _distance(grouped(counted), robust_fits(fitted, few), few).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base counts and verdict of every document."""
    return quality_verdicts(read_corpus(spark, base_dir, "documents"))
