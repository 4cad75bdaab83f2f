"""The corpus pipeline as a whole, on a small table with every kind of document."""

import os
import random

import corpus_pipeline
import sentencepiece
from clientscore.llm import piece_encoding


def test_run(spark, scratch_dir):
    # All texts and personal data are made up for the test.
    draw = random.Random(11)
    words = {"en": "the and with house river stone light under water people".split(), "de": "der und mit haus fluss stein licht unter wasser leute".split()}
    text = lambda lang, n=60: " ".join(draw.choice(words[lang]) + draw.choice(["", "s", "en"]) for _ in range(n))
    item = "what is the name of the longest river that flows through three countries"
    a, b, c = text("en"), text("de"), text("en")
    rows = [(k, text(lang), lang) for k, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, a, "en"), (105, a, "en"), (105, b, "de"), (105, b, "de"), (None, c, "en"), (None, c + " end", "en"), (None, text("de"), None)]
    rows += [(200, f"{text('en')} {item} {text('en')}", "en"), (201, None, "en"), (202, "12 - 34", None), (203, f"{text('en')} yes mail a.smith@example.com", "en")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "'web' AS source", "length(text) AS n_chars", "0.5 AS score", "'x' AS row")
    documents.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, "yes")], "item_id bigint, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    seen = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        seen = stage(spark, seen, scratch_dir)
        assert seen.columns == documents.columns, name
        assert seen.where("score <> 0.5 OR row <> 'x'").count() == 0
    left = sorted((r.doc_id is None, r.doc_id or 0) for r in seen.collect())
    assert left == [(False, k) for k in [*range(40), 100, 105, 203]] + [(True, 0)] * 2
    out = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in out) == left
    decoded = {r.doc_id: r for r in out}
    assert b in str(decoded[105]) and "a.smith@" not in str(decoded[203]) and "@" in str(decoded[203])
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))
    assert str(library.encode(b)[:20])[1:-1].replace(",", "") in str(decoded[105]).replace(",", "")
