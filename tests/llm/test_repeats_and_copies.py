"""Near duplicates, repeated passages and quality rules against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from clientscore.llm import quality, repeated_passages, similar_texts
from pyspark.sql import functions as F


def made_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, a large group of near copies, shared passages, and odd rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 7)))
    base = [word() for _ in range(150)]
    shared = [word() for _ in range(70)]
    texts = []
    for _ in range(300):
        near = list(base)
        near[draw.randrange(150)] = word()
        texts.append(" ".join(near))
    for _ in range(30):
        own = [word() for _ in range(draw.randrange(20, 120))]
        at = draw.randrange(len(own))
        texts.append("\n".join([*own[:at], *shared[draw.randrange(5) :], *own[at:]]))
    texts += [texts[0], texts[301], " ".join(base[:49]), " ".join(base[:50]), "one", "one", "two words", "", " \n", "a " * 9000]
    draw.shuffle(texts)
    return [*enumerate(texts), (990, None), (991, None)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = made_texts()
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS window", "2 AS id", "'s' AS source", "'x' AS lang")


def test_similar_texts(texts):
    rows, documents = texts
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        sets[i] = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset({i})
    root = {i: i for i in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    links = Counter()
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    for i in first.values():
        for j in first.values():
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((top(i), top(j)))
                root[b] = a
    out = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts.similar_texts(documents).collect()}
    assert out == {i: (top(first[s]), links[first[s]]) for i, s in sets.items()}
    assert max(links.values()) > 200


def test_similar_pairs_among_texts_with_a_common_passage(spark):
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    common = words(150)
    rows = []
    for k in range(400):
        own = words(50)
        rows += [(2 * k + i, " ".join([*common, *own, *words(20)])) for i in range(2)]
    out = similar_texts.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = sum((r.class_id, r.n_links) == (r.doc_id - r.doc_id % 2, 1) for r in out)
    assert len(out) == len(rows) and found >= similar_texts.RECALL * len(rows)


def test_repeated_passages(texts):
    rows, documents = texts
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    want = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        want[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    out = repeated_passages.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in out} == want and len(out) == len(rows)


def test_repeated_passages_of_texts_without_own_number(spark):
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    passage = words("p", 60)
    kept = [(None, words("a", 5), 0), (None, words("b", 30), 30), (None, words("b", 30), 30), (7, words("c", 9), 9), (7, words("d", 40), 3)]
    rows = [(1, " ".join(passage))] + [(i, " ".join([*own[:at], *passage, *own[at:]])) for i, own, at in kept]
    out = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(1, 60, 0, " ".join(passage))] + [(i, 60 + len(own), 60, " ".join(own)) for i, own, _ in kept]
    assert Counter(map(tuple, out)) == Counter((i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in want)


def test_quality_rules(texts, spark):
    rows, documents = texts
    junk = [(2000 + i, " ".join(f"word{i}{k}%%%&&&" for k in range(60))) for i in range(5)]
    extra = spark.createDataFrame(junk, "doc_id bigint, text string").selectExpr("*", "1 AS window", "2 AS id", "'s' AS source", "'x' AS lang")
    out = {r.doc_id: r for r in quality.quality_verdicts(documents.union(extra)).collect()}
    for i, text in [*rows, *junk]:
        own = (text or "").split()
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        seen = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)})
        lines = [x for x in (text or "").split("\n") if x.strip()]
        want = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated)
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(own) < 20 or 100 * repeated > 30 * len(own))
        assert not r.kept or not r.base_failed and i < 2000


def plain_distances(x):
    """Squared distances to a minimum-covariance-determinant fit, in NumPy."""
    share, size = quality.SUPPORT, x.shape[1]
    inflate = share / quality.chi_square_share(quality.chi_square_bound(share, size), size + 2)
    quantile = lambda v, q: np.quantile(v, q, axis=0, method="inverted_cdf")
    middle = quantile(x, 0.5)
    spread = np.diag(np.maximum((quantile(x, 0.75) - quantile(x, 0.25)) / 1.349, quality.LEAST_DEVIATION) ** 2)
    for _ in range(quality.STEPS):
        far = (((x - middle) @ np.linalg.inv(spread)) * (x - middle)).sum(1)
        near = x[far <= quantile(far, share)]
        middle = near.mean(0)
        spread = np.cov(near.T, bias=True) * inflate + np.eye(size) * quality.LEAST_DEVIATION**2
    return (((x - middle) @ np.linalg.inv(spread)) * (x - middle)).sum(1)


def test_outliers_against_plain_version(spark, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randrange(1, 9))) + draw.choice(["", "", "", ",", "."]) for _ in range(2000)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    junk = lambda n: " ".join(draw.choice(words) + "##%" for _ in range(n))
    # Two languages of their own, one with small sources, and two that are too small alone.
    rows = [(k, text(draw.randrange(40, 400)), "en", "a") for k in range(300)] + [(k, text(90), "de", f"s{k % 9}") for k in range(300, 500)]
    rows += [(k, text(80), f"l{k % 2}", None) for k in range(500, 520)] + [(k, junk(100), lang, "a") for k, lang in enumerate(["en"] * 9 + ["de", "l0", "l1"], 600)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    out = {r.doc_id: r for r in quality.quality_verdicts(documents).collect()}
    counted = quality.base_counts(documents).select("doc_id", F.array(*quality._statistics().values()).alias("x")).collect()
    x = {r.doc_id: r.x for r in counted}
    groups = {"en": [r[0] for r in rows if r[2] == "en"], "de": [r[0] for r in rows if r[2] == "de"], "all": [r[0] for r in rows]}
    for name, ids in groups.items():
        judged = [k for k, i in enumerate(ids) if name != "all" or 500 <= i < 520 or i >= 610]
        want = plain_distances(np.array([x[i] for i in ids]))[judged]
        assert np.allclose(want, [out[ids[k]].distance for k in judged], rtol=1e-4), name
    assert sum(not out[i].kept for i in range(520)) <= 5 and not any(out[i].kept for i in range(600, 612))
    # The covariance matters: without it other texts would be kept.
    monkeypatch.setattr(quality.F, "covar_pop", lambda a, b: F.lit(0.0))
    flat = quality.quality_verdicts(documents).where("kept").count()
    assert flat < sum(r.kept for r in out.values())


@pytest.mark.parametrize("operator", [similar_texts.similar_texts, repeated_passages.remove_repeats, quality.quality_verdicts])
def test_empty_table(texts, operator):
    assert operator(texts[1].limit(0)).count() == 0
