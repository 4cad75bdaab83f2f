"""Replacing personal data and secrets in texts by surrogates of the same kind.

Each character moves within its own alphabet (digits, Latin vowels and consonants by case, the letters
of another script) by a keyed number that depends on the characters before it. So

* the same original has the same surrogate wherever it occurs, and what refers to one person or
  account still does; once a text has named somebody, later mentions of the name are replaced too;
* originals that differ get surrogates that differ. A check over all texts makes sure of that, and
  draws all surrogates anew with another key if two originals ever share one;
* no character stays, but those that carry the kind: separators, country codes, top-level domains,
  key prefixes, forms of address, and the last letter of a name, which shows the gender in many
  languages. Card numbers keep a valid check digit, and IP addresses valid numbers.

All of it is done by SQL functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.tables import keep, read_corpus

EMAIL = r"[\p{L}\d._%+\-]{1,64}+@[\p{L}\d\-]{1,63}(?:\.[\p{L}\d\-]{1,63})+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
PHONE = r"\+\d{1,3}(?:[ .\-]?\(\d{1,4}\))?(?:[ .\-]?\d{2,5}){2,5}(?!\d)|\(\d{3}\) ?\d{3}[ \-.]\d{4}(?!\d)|(?<!\d)\d{3}[\-.]\d{3}[\-.]\d{4}(?!\d)"
SOCIAL = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
CARD = r"(?<![\p{L}\d])\d(?:[ \-]?\d){12,18}(?![\p{L}\d])"
ACCOUNT = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\d])"
ACCESS_KEY = r"(?<![\p{L}\d])(?:AKIA|ASIA|ghp_|gho_|sk-|xox[abp]-)[A-Za-z0-9\-]{16,80}"
HEX_SECRET = r"(?<![\p{L}\d])(?=[a-f]{0,40}\d)(?=\d{0,40}[a-f])[0-9a-f]{32,128}(?![\p{L}\d])"
NAME_WORD = r"\p{Lu}\p{L}+(?:['’\-]\p{L}{2,})*"
# Forms of address, and how people introduce themselves.
LEAD = (
    r"(?:(?:Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Mlle|Monsieur|Madame|Sra?|Señora?|Г-н|Г-жа)\.?|[Mm]y name is|[Ii]ch heiße|"
    r"[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут) "
)
NAME = rf"(?<!\p{{L}}){LEAD}(?:(?:Mrs?|Dr|Prof)\.? )?{NAME_WORD}(?: {NAME_WORD}){{0,2}}"
ENTITY = "|".join((EMAIL, ADDRESS, ACCESS_KEY, HEX_SECRET, ACCOUNT, SOCIAL, CARD, PHONE, NAME))
LEADS = rf"^{LEAD}(?:(?:Mrs?|Dr|Prof)\.? )?"

#: The session's setting that holds the key.
KEY_SETTING = "clientscore.surrogates.key"
#: Keys that are tried until no two originals share a surrogate.
TRIES = 5

DIGITS = "0123456789"
ALPHABETS = (DIGITS, "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ")
# First and last code point of runs of letters: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Devanagari,
# Thai, Georgian, Hiragana, Katakana, Chinese characters and Hangul. Other letters move among eight.
LETTERS = (
    (0xC0, 0xD6), (0xD8, 0xDE), (0xDF, 0xF6), (0xF8, 0xFF), (0x100, 0x17F), (0x1E00, 0x1EFF), (0x391, 0x3A1), (0x3A3, 0x3AB),
    (0x3AC, 0x3CE), (0x400, 0x42F), (0x430, 0x45F), (0x531, 0x556), (0x561, 0x586), (0x5D0, 0x5EA), (0x621, 0x63A), (0x641, 0x64A),
    (0x904, 0x939), (0xE01, 0xE30), (0x10D0, 0x10FA), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3),
)


def _draw(key: str, before: Column, size: int | Column) -> Column:
    """A keyed number from 1 to size - 1 that depends on `before`."""
    digest = F.sha2(F.concat(F.lit(key), before), 256)
    number = F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")
    return number % (F.lit(size) - 1 if isinstance(size, int) else size - 1) + 1


def _moved_letter(key: str, c: Column, before: Column) -> Column:
    """A letter beyond ASCII moved within its run of letters."""
    point = F.ascii(c)
    first, size = point - point % 8, F.lit(8)
    for a, b in LETTERS:
        inside = point.between(a, b)
        first, size = F.when(inside, a).otherwise(first), F.when(inside, b - a + 1).otherwise(size)
    target = first + (point - first + _draw(key, before, size)) % size
    return F.decode(F.unhex(F.lpad(F.hex(target), 8, "0")), "UTF-32")


def _move(key: str, value: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """`value` with every character moved within its alphabet; what isn't a letter or digit stays."""

    def moved(c: Column, i: Column) -> Column:
        before = value.substr(F.lit(1), i)
        out = F.when(F.ascii(c) < 128, c).when(c.rlike(r"\p{L}"), _moved_letter(key, c, before)).otherwise(c)
        for a in alphabets:
            place = F.instr(F.lit(a), c)
            out = F.when(place > 0, F.lit(a).substr((place - 1 + _draw(key, before, len(a))) % len(a) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), moved), "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a number whose check digit is still to come."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x)


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of one entity as found by ENTITY."""
    cut = lambda pattern: F.regexp_extract(value, pattern, 0)
    after = lambda kept: value.substr(F.length(kept) + 1, F.length(value))
    with_kept = lambda kept, alphabets=ALPHABETS: F.concat(kept, _move(key, after(kept), alphabets))
    domain = cut(r"\.[^.]*$")
    email = F.concat(_move(key, value.substr(F.lit(1), F.length(value) - F.length(domain))), domain)
    parts = F.split(value, r"\.")
    octet = lambda x, i: (
        lambda low, size: ((x.cast("int") - low + _draw(key, F.array_join(F.slice(parts, 1, i), "."), size)) % size + low).cast("string")
    )(
        F.when(F.length(x) == 1, 0).when(F.length(x) == 2, 10).otherwise(100),
        F.when(F.length(x) == 1, 10).when(F.length(x) == 2, 90).otherwise(156),
    )
    # The check digit of a card follows its other digits. A wrong one stays wrong, by another difference.
    body = value.substr(F.lit(1), F.length(value) - 1)
    check = lambda text: (10 - _luhn(F.regexp_replace(text, r"\D", "")) % 10) % 10
    moved = _move(key, body)
    wrong = (F.right(value, F.lit(1)).cast("int") - check(body) + 10) % 10
    wrong = F.when(wrong > 0, (wrong - 1 + _draw(key, body, 9)) % 9 + 1).otherwise(0)
    card = F.concat(moved, ((check(moved) + wrong) % 10).cast("string"))
    name_word = lambda w: F.concat(_move(key, w.substr(F.lit(1), F.length(w) - 1)), F.right(w, F.lit(1)))
    lead = cut(LEADS)
    name = F.concat(lead, F.array_join(F.transform(F.split(after(lead), " "), name_word), " "))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), email)
        .when(whole(ADDRESS), F.array_join(F.transform(parts, octet), "."))
        .when(whole(HEX_SECRET), _move(key, value, ("0123456789abcdef",)))
        .when(whole(ACCESS_KEY), with_kept(cut(r"^(?:AKIA|ASIA|ghp_|gho_|sk-|xox[abp]-)")))
        .when(whole(ACCOUNT), with_kept(value.substr(1, 2)))
        .when(whole(CARD), card)
        .when(whole(NAME), name)
        .when(whole(NAME_WORD), name_word(value))
        .otherwise(with_kept(cut(r"^\+\d{1,3}(?=\D)")))
    )


def _entity_pattern(text: Column) -> Column:
    """What to look for in a text: all kinds of entities, and the words of the names that it introduces."""
    names = F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), lambda n: F.split(F.regexp_replace(n, LEADS, ""), " "))
    words = F.array_join(F.array_distinct(F.flatten(names)), "|")
    mentions = F.concat(F.lit(f"{ENTITY}|(?<!\\p{{L}})(?:"), words, F.lit(r")(?!\p{L})"))
    return F.when(words != "", mentions).otherwise(F.lit(ENTITY))


def _replaced(documents: DataFrame, key: str) -> DataFrame:
    """For each row of `documents` its new text, digests of the originals, their surrogates, and the other columns.

    The other columns lie in `row` by their place, so that no name can clash. Originals are not kept.
    """
    others = [F.lit(None).cast("int") if c.lower() == "text" else F.col(f"`{c}`") for c in documents.columns]
    row = F.struct(*[c.alias(f"c{k}") for k, c in enumerate(others)])
    parts = documents.select(row.alias("row"), F.col("text").cast("string").alias("text"))
    parts = parts.withColumn("pattern", _entity_pattern(F.col("text")))
    parts = parts.withColumn("found", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    parts = parts.withColumn("between", F.when(F.size("found") > 0, F.split("text", F.col("pattern"), -1)))
    parts = parts.withColumn("made", F.transform("found", lambda v: surrogate(v, key)))
    woven = F.transform("between", lambda t, i: F.concat(t, F.coalesce(F.get("made", i), F.lit(""))))
    digests = F.transform("found", lambda v: F.xxhash64(v))
    return parts.select("row", digests.alias("found"), "made", F.coalesce(F.array_join(woven, ""), F.col("text")).alias("text"))


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original, in any texts."""
    pairs = replaced.select(F.explode(F.arrays_zip("found", "made")).alias("pair"))
    found = pairs.groupBy("pair.made").agg(F.min("pair.found").alias("least"), F.max("pair.found").alias("greatest"))
    return found.where("least < greatest")


def replace_private(documents: DataFrame, key: str) -> DataFrame:
    """`documents` with all personal data and secrets in `text` replaced; other columns stay.

    A NULL text stays NULL. Surrogates depend on `key`, which must be kept secret: with it, originals
    can be worked out again. The texts are written before they are returned, so that the surrogates of
    all of them can be compared.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    for k in range(TRIES):
        replaced = keep(_replaced(documents, f"{key}/{k}" if k else key), "surrogates")
        if collisions(replaced).isEmpty():
            columns = [F.col("text") if c.lower() == "text" else F.col(f"row.c{k}") for k, c in enumerate(documents.columns)]
            return replaced.select(*[value.alias(c) for value, c in zip(columns, documents.columns)])
    raise RuntimeError(f"different originals share a surrogate under {TRIES} keys")


def count_private(text: Column) -> Column:
    """How many pieces of personal data and secrets a text has."""
    return F.coalesce(F.regexp_count(text, F.lit(ENTITY)), F.lit(0))


def documents_without_private(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id and text of every document, its personal data and secrets replaced."""
    documents = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return replace_private(documents, secret_key(spark))


def secret_key(spark: SparkSession) -> str:
    """The key that the session names, else a new one, whose surrogates no other run will make."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
