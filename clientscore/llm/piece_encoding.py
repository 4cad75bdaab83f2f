"""Encoding texts into the pieces of a SentencePiece BPE model, and decoding them again.

Text is cut where no piece of the vocabulary can reach across, mostly at spaces, into chunks.
The distinct chunks of a batch are encoded together: their symbols lie in one flat array, each
round finds the best pair of every chunk, merges it from the left and closes the gaps, until no
pair remains. Results equal the SentencePiece library's, ids and decoded text alike.

Models with the identity normaliser are supported; another one is refused, because its character
map would have to be applied first.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.tables import map_batches, read_corpus

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NO_RANK = np.iinfo(np.int32).max
CACHED_CHUNKS = 200_000


# Matches cut a text before a space that follows another character, and around line feeds.
CHUNKS = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")


class PieceCodec:
    """The vocabulary of one model as flat arrays, and encoding and decoding with them."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("Ａ   ") != f"{SPACE}Ａ{SPACE} {SPACE}":
            raise ValueError("only models with the identity normaliser and a leading space are supported")
        size = model.get_piece_size()
        self.unknown, self.end = model.unk_id(), model.eos_id()
        self.bytes = np.full(256, self.unknown)
        normal, self.text = {}, [b""] * size
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value], self.text[i] = i, bytes([value])
            elif model.is_unknown(i):
                self.text[i] = " ⁇ ".encode()
            elif not model.is_control(i):
                normal[piece] = i
                self.text[i] = piece.replace(SPACE, " ").encode()
        # Symbols are the normal pieces by their id, then the characters that occur only inside pieces.
        symbols = dict(normal)
        for piece in normal:
            for c in piece:
                symbols.setdefault(c, size + len(symbols))
        self.span = max(symbols.values()) + 1
        scores = {i: model.get_score(i) for i in normal.values()}
        rank_of = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = []
        lone = np.ones(self.span, bool)
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left * self.span + right, rank_of[scores[i]], i))
                for part in (piece[:cut], piece[cut:]):
                    if part in normal and scores[normal[part]] <= scores[i]:
                        lone[normal[part]] = False
        pairs.sort()
        self.pair, self.rank, self.merged = (np.array(x) for x in zip(*pairs))
        self.lone = lone
        points = sorted((ord(p), i) for p, i in symbols.items() if len(p) == 1)
        self.point, self.point_symbol = (np.array(x) for x in zip(*points))
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in normal):
            raise ValueError("pieces with a line feed, or a space after other characters, are not supported")
        self.id_text = [str(i) for i in range(size)]

    def symbols_of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The first symbols of all chunks, one a character, and the chunk of each.

        A character that no piece has is -1 - its code point.
        """
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        at = np.minimum(np.searchsorted(self.point, points), len(self.point) - 1)
        return np.where(self.point[at] == points, self.point_symbol[at], -1 - points), owner

    def pairs_at(self, symbol: np.ndarray, owner: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of the pairs that start at the positions `k`."""
        left, right = symbol[k], symbol[k + 1]
        key = np.where((left >= 0) & (right >= 0) & (owner[k] == owner[k + 1]), left * self.span + right, -1)
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.rank[at], NO_RANK), self.merged[at]

    def merge(self, symbol: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs in rounds until none is left: the final symbols and their chunks."""
        rank, piece = np.full(len(symbol), NO_RANK), np.zeros(len(symbol), np.int64)
        rank[:-1], piece[:-1] = self.pairs_at(symbol, owner, np.arange(len(symbol) - 1))
        done = []
        while len(symbol):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, first)
            lengths = np.diff(first, append=len(symbol))
            going = np.repeat(best < NO_RANK, lengths)
            hit = np.flatnonzero((rank == np.repeat(best, lengths)) & going)
            # From the left: a chunk's first hit, and later ones of the same piece if it starts no better merge.
            new = np.append(True, owner[hit[1:]] != owner[hit[:-1]])[: len(hit)]
            count = np.arange(len(hit))
            leader = piece[hit[np.maximum.accumulate(np.where(new, count, 0))]]
            run = np.append(True, np.diff(hit) != 1)[: len(hit)] | new
            even = (count - np.maximum.accumulate(np.where(run, count, 0))) % 2 == 0
            hit = hit[new | (even & self.lone[leader] & (piece[hit] == leader))]
            symbol[hit] = piece[hit]
            left = going.copy()
            left[hit + 1] = False
            if not going.all():
                done.append((symbol[~going], owner[~going]))
            place = np.cumsum(left) - 1
            hit = place[hit]
            symbol, owner, rank, piece = symbol[left], owner[left], rank[left], piece[left]
            rank[hit[hit == len(symbol) - 1]] = NO_RANK
            changed = np.concatenate([hit[hit < len(symbol) - 1], hit[hit > 0] - 1])
            rank[changed], piece[changed] = self.pairs_at(symbol, owner, changed)
        symbol, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbol[order], owner[order]

    def encode_chunks(self, chunks: list[str]) -> tuple[list[int], list[int]]:
        """The ids of all chunks in one list, and where each chunk begins (with a final end).

        Characters without a piece become the pieces of their UTF-8 bytes.
        """
        symbol, owner = self.merge(*self.symbols_of(chunks))
        odd = np.flatnonzero((symbol < 0) | (symbol >= len(self.text)))
        if len(odd):
            inside = dict(zip(self.point_symbol.tolist(), self.point.tolist()))
            found = symbol[odd].tolist()
            spelt = [self.bytes[list(chr(-1 - x if x < 0 else inside[x]).encode())] for x in found]
            sizes = np.ones(len(symbol), np.int64)
            sizes[odd] = [len(x) for x in spelt]
            symbol, owner = np.repeat(symbol, sizes), np.repeat(owner, sizes)
            symbol[np.repeat(np.isin(np.arange(len(sizes)), odd), sizes)] = np.concatenate(spelt)
        return symbol.tolist(), np.searchsorted(owner, np.arange(len(chunks) + 1)).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space put before the first piece."""
        text = b"".join([self.text[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@functools.cache
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once in each Python process."""
    return PieceCodec(model_file)


class ChunkCache:
    """Chunks seen before, with their ids as text and their decoded text."""

    def __init__(self, pieces: PieceCodec):
        self.pieces, self.ids, self.plain = pieces, {}, {}

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids, joined by spaces and without the end id, and the text they decode to."""
        if len(self.ids) > CACHED_CHUNKS:
            self.ids, self.plain = {}, {}
        cut = [CHUNKS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        fresh = list(set().union(*cut).difference(self.ids))
        if fresh:
            ids, bounds = self.pieces.encode_chunks(fresh)
            listed = list(map(self.pieces.id_text.__getitem__, ids))
            plain = list(map(self.pieces.text.__getitem__, ids))
            for c, a, b in zip(fresh, bounds, bounds[1:]):
                self.ids[c] = " ".join(listed[a:b])
                self.plain[c] = b"".join(plain[a:b]).decode("utf-8", "replace")
        for chunks in cut:
            yield " ".join(map(self.ids.__getitem__, chunks)), "".join(map(self.plain.__getitem__, chunks))[1:]


def text_groups(texts: list[str], max_chars: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts with about `max_chars` characters together; a longer text comes alone."""
    group, size = [], 0
    for t in texts:
        if group and size + len(t) > max_chars:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    yield group


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode the `text` of each row, then decode the ids.

    Returns doc_id, ids (with the end id last; NULL text counts as empty: the end id alone) and
    decoded. Rows with the same doc_id are encoded each on its own.
    """
    name = _ship(documents.sparkSession, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(codec(SparkFiles.get(name)))
        end = cache.pieces.end
        for batch in batches:
            row = 0
            for texts in text_groups([t or "" for t in batch["text"].to_pylist()]):
                ids, decoded = [], []
                for listed, plain in cache.encode(texts):
                    ids.append(np.fromstring(f"{listed} {end}", np.int32, sep=" "))
                    decoded.append(plain)
                part = batch["doc_id"].slice(row, len(texts))
                row += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [part, pa.array(ids, pa.list_(pa.int32())), pa.array(decoded)], ["doc_id", "ids", "decoded"]
                )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(rows, encode, "doc_id bigint, ids array<int>, decoded string")


def digest_encoding(documents: DataFrame, model_file: str) -> DataFrame:
    """What `encode_documents` gives, as counts and SHA-256 digests, without listing the ids.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces), decoded_sha256.
    """
    name = _ship(documents.sparkSession, model_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(codec(SparkFiles.get(name)))
        end = str(cache.pieces.end)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for texts in text_groups([t or "" for t in batch["text"].to_pylist()]):
                for listed, plain in cache.encode(texts):
                    listed = f"{listed} {end}" if listed else end
                    counts.append(listed.count(" ") + 1)
                    ids.append(hashlib.sha256(listed.encode()).hexdigest())
                    decoded.append(hashlib.sha256(plain.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(rows, digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _ship(spark: SparkSession, model_file: str) -> str:
    """Send the model file to all executors; its name there."""
    spark.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document with the model in the folder TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return digest_encoding(read_corpus(spark, base_dir, "documents"), model_file)
