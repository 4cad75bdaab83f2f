"""Main text of pages and language of texts."""

import os

import corpus_pipeline
from clientscore.llm import language, main_text
from conftest import data_dir

PROSE = "This sentence has enough words to count as the body of an article. " * 4


def test_page_without_furniture():
    # Made-up page with every kind of furniture around one article.
    html = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
      <div class="sidebar">Side</div><article><h1>Head &amp; line</h1><p>{PROSE}<p>Short  <b>bold</b>\n text<script>x()</script>
      <form><input>Sign up</form></article><div id="comments"><p>{PROSE}</p></div><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(html) == f"Head & line\n\n{PROSE.strip()}\n\nShort bold text"


def test_article_is_kept_whole():
    # Made-up layouts; each article is written as its lines, P standing for the prose.
    body, other = f"<p>{PROSE}</p>", f"<p>{PROSE * 3}</p>"
    layouts = {
        f"<article><h1>Head</h1><div>{body}</div></article>": "Head P",
        f"<div class='layout has-sidebar'><div class=sidebar>Side</div><h1>Head</h1>{body}</div>": "Head P",
        f"<div class='layout has-sidebar'><article><h1>Head</h1>{body}</article><div class=sidebar>{other}</div></div>": "Head P",
        f"<article><div class='post-header'><h1>Head</h1></div>{body}<section id='related-work'><h2>Work</h2>{body}</section>"
        f"<section><p>End</p></section><div class=related><ul><li><a>One</a><li><a>Two</a></ul></div></article>": "Head P Work P End",
        f"<main><article>{body}</article></main><div id=comments><article class=comment>{other}</article></div>": "P",
        f"<div><h2>Head</h2><div>{body}{body}</div></div><div><a>x</a> <a>y</a></div><div class=comments>{other}</div>": "Head P P",
    }
    for html, lines in layouts.items():
        assert main_text.main_text(html) == "\n\n".join(PROSE.strip() if x == "P" else x for x in lines.split())
    assert main_text.main_text("<div><b>" * 5000 + "deep").endswith("deep")


def test_sample_of_a_very_large_table(spark):
    rows = spark.range(200_000).selectExpr("id AS doc_id", "'same text' AS text", "'en' AS lang")
    found = language.bounded_sample(rows, 8000, n_rows=9_000_000_000 // 50_000)
    assert 7000 < found.count() < 10_000
    assert language.bounded_sample(rows, 8000, n_rows=9_000_000_000).count() < 10
    assert language.bounded_sample(rows.limit(100), 8000).count() == 100


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", None), (1, "u", None), (2, None, ""), (None, "v", "<p>a"), (3, "w", "<<<>&lt;</p></div>"), (4, "x", "<p>" + "long " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS text", "2 AS n_chars")
    out = main_text.extract_main_text(pages).collect()
    assert [(r.page_id, r.url) for r in out] == [r[:2] for r in rows]
    assert [r.n_chars for r in out] == [len(r.text) for r in out]
    assert out[0].text == out[2].text == "" and out[3].text == "a" and out[5].n_chars == 499_999


def test_languages_of_held_out_documents(spark):
    out = language.document_languages(spark, data_dir("sf0.01"))
    documents = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    both = out.join(documents.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").toPandas()
    assert len(both) > 100 and (both.lang == both.lang_pred).mean() > 0.97


def test_language_of_odd_texts(spark):
    learned = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    profiles = language.learn_profiles(learned)
    texts = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the dog",), ("die Katze",), ("the " * 200_000,)], "text string")
    out = language.predict_language(texts.selectExpr("text", "'old' AS lang_pred"), profiles).collect()
    assert [r.lang_pred for r in out] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in out)
    assert language.predict_language(texts, profiles[:0]).first().lang_pred == "und"


def test_documents_without_labels_pass_the_language_stage(spark):
    rows = [(1, "the cat and the dog", None), (2, None, None), (3, "12 - 34", None), (4, "наш дом", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, documents, "").orderBy("doc_id").collect()] == [1, 4]
