"""Finding secrets in texts and code: by their form, and by how badly they compress.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Any
other string that stands close to a word such as "key" or "credential" is a candidate. Zstandard
compresses the text around it with and without the candidate, primed with a dictionary of identifiers
that are common near such words. Names and words are cheap to add then, and random strings are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.tables import keep, map_batches, read_corpus

#: The kinds found by form, in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex")
NOVEL = "novel"
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

#: Candidates have twelve characters or more, among them a digit or letters of both cases.
CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|[a-z+/_=-]*[A-Z]+[a-z]|[A-Z+/_=-]*[a-z]+[A-Z])[A-Za-z0-9+/_=-]{12,}")
SENSITIVE = re.compile(
    rb"passw|passphrase|pwd|secret|token|credential|bearer|private|signature|session|cookie|auth|salt|key", re.IGNORECASE
)
#: Bytes before a candidate in which a sensitive word counts, and bytes around it that it is compared with.
NEAR, AROUND = 40, 200
#: Bytes that a secret adds to the compressed text, for each byte of its own.
NOVELTY = 0.87
IDENTIFIER = r"[A-Za-z]{3,}"
#: Identifiers in the dictionary, the most common ones near sensitive words.
DICTIONARY_WORDS = 5000

SPAN = "struct<kind: string, start: bigint, end: bigint>"


def spans_by_form(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) in bytes of the secrets that the patterns find."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: bytes, found: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, text around) of strings in a sensitive context that overlap none of `found`."""
    taken = sorted((a, b) for _, a, b in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        free = at == len(taken) or taken[at][0] >= b
        if free and SENSITIVE.search(text, max(0, a - NEAR), a):
            around = text[max(0, a - AROUND) : a] + b" " + text[b : b + AROUND]
            yield a, b, CANDIDATE.sub(b"", around)


def in_code_points(text: bytes, places: list[int]) -> list[int]:
    """Byte offsets of `text` as numbers of code points."""
    if text.isascii():
        return places
    before = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return [int(before[p - 1]) if p else 0 for p in places]


def scan_texts(documents: DataFrame) -> DataFrame:
    """doc_id, the spans found by form, and candidates with what stands around them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, others = [], []
            for value in batch["text"]:
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                found = spans_by_form(text)
                open_ones = list(candidates(text, found))
                if found or open_ones:
                    places = in_code_points(text, [p for _, a, b in found for p in (a, b)] + [p for a, b, _ in open_ones for p in (a, b)])
                    pairs = list(zip(places[::2], places[1::2]))
                    spans.append([{"kind": k, "start": a, "end": b} for (k, _, _), (a, b) in zip(found, pairs)])
                    others.append([
                        {"start": p, "end": q, "value": text[a:b], "around": around}
                        for (a, b, around), (p, q) in zip(open_ones, pairs[len(found) :])
                    ])
                else:
                    spans.append([])
                    others.append([])
            span = [("start", pa.int64()), ("end", pa.int64())]
            columns = [
                batch["doc_id"], pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), *span]))),
                pa.array(others, pa.list_(pa.struct([*span, ("value", pa.binary()), ("around", pa.binary())]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "found", "candidates"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = f"doc_id bigint, found array<{SPAN}>, candidates array<struct<start: bigint, end: bigint, value: binary, around: binary>>"
    return map_batches(rows, scan, schema)


def common_identifiers(scanned: DataFrame) -> bytes:
    """The most common identifiers around candidates, the most common one last, where Zstandard finds it cheapest."""
    around = scanned.select(F.explode("candidates.around").alias("text")).select(F.col("text").cast("string"))
    words = around.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)))).alias("word"))
    common = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return " ".join(row.word for row in reversed(common.collect())).encode()


class Novelty:
    """How many bytes a string adds to the compressed text around it, for each byte of its own."""

    def __init__(self, identifiers: bytes):
        known = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(identifiers) >= 8 else None
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)

    def __call__(self, value: bytes, around: bytes) -> float:
        size = lambda text: len(self.compressor.compress(text))
        return (size(around + value) - size(around)) / len(value)


def find_secrets(documents: DataFrame, novelty: float = NOVELTY) -> DataFrame:
    """doc_id and the secrets of each row's text: an array of kind, start and end (in code points, end exclusive).

    Kinds are assign, access and hex, found by form and overlapping at times, and novel, found by
    compression; spans lie in the order of their start, then of their kind. NULL texts have none.
    Repeated rows give repeated results.
    """
    scanned = keep(scan_texts(documents), "secret_candidates")
    identifiers = common_identifiers(scanned)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = Novelty(identifiers)
        order = {kind: i for i, kind in enumerate((*KINDS, NOVEL))}
        for batch in batches:
            spans = []
            for found, others in zip(batch["found"].to_pylist(), batch["candidates"].to_pylist()):
                found += [{"kind": NOVEL, "start": c["start"], "end": c["end"]} for c in others if measure(c["value"], c["around"]) >= novelty]
                spans.append(sorted(found, key=lambda s: (s["start"], order[s["kind"]])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, batch["found"].type)], ["doc_id", "spans"])

    return map_batches(scanned, judge, f"doc_id bigint, spans array<{SPAN}>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind every document has, a digest of those found by form, and all spans as text."""
    found = find_secrets(read_corpus(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    by_form = F.filter("spans", lambda s: s["kind"] != NOVEL)
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
