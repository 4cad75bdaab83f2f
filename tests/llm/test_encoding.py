"""Encoding equals the SentencePiece library, and tokens are counted in flat files."""

import os
import random

import sentencepiece
from clientscore.llm import piece_encoding, token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)


def odd_texts() -> list[str]:
    draw = random.Random(5)
    letters = "ab  \n\0▁ＡéÑ日𝔘thetionAA..<0x41></s>== \t\xa0"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(50))) for _ in range(3000)]
    return [*texts, "", " ", "\n", "a" * 3000, "ab" * 2000, " " * 99, "=" * 1001, "one two " * 50_000]


def test_equals_library(spark):
    texts = odd_texts()
    rows = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id bigint, text string").selectExpr("*", "1 AS ids")
    out = {r.doc_id: r for r in piece_encoding.encode_documents(rows, MODEL).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = model.encode(texts, add_eos=True)
    assert [out[i].ids for i in range(len(texts))] == want
    assert [out[i].decoded for i in range(len(texts))] == model.decode(want)
    assert out[len(texts)].ids == [model.eos_id()]


def test_document_tokens_across_blocks(spark, scratch_dir):
    draw = random.Random(1)
    want = []
    for k in range(4):
        ids = [draw.choice([2, 7, 512, 514]) for _ in range(draw.randrange(1, 200))] if k else []
        name = os.path.join(scratch_dir, f"{k}.bin")
        with open(name, "wb") as f:
            f.write(b"".join(i.to_bytes(2, "little") for i in ids))
        start = n = 0
        for i, x in enumerate([*ids, *([2] if ids and ids[-1] != 2 else [])]):
            if x == 2:
                want.append((f"{k}.bin", n, start, i - start))
                start, n = i + 1, n + 1
    for size in (1, 3, 64, 1 << 18):
        out = token_files.count_document_tokens(spark, scratch_dir, 2, block_tokens=size).collect()
        assert sorted((os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in out) == want
