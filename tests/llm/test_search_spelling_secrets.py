"""Ranked search, spelling groups and the secret scan against brute force."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from clientscore.llm import ranked_search, secret_scan, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return text.encode().lower().decode()


def plain_search(rows, items, k=50):
    terms = {i: Counter(TERM.findall(lower_ascii(t or ""))) for i, t in enumerate(t for _, t in rows)}
    n_docs = sum(bool(c) for c in terms.values())
    total = sum(sum(c.values()) for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, counts in terms.items():
            m = 100 - 50 + 50 * sum(counts.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(TERM.findall(lower_ascii(text or ""))) if counts[t]
            )
            if score > 0:
                scores.append((-score, rows[i][0]))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranked_search(spark, monkeypatch):
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdeéß9") for _ in range(draw.randrange(1, 4))) for _ in range(300)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    rows = [(i, text(draw.randrange(1, 60))) for i in range(3000)]
    rows += [(5000 + i, rows[3][1]) for i in range(80)] + [(6000, None), (6001, ""), (6002, "?! .,"), (6003, text(60_000)), (7, text(9))]
    items = [(i, text(draw.randrange(1, 30)).upper()) for i in range(90)] + [(100, None), (101, "--"), (102, "unseen"), (103, rows[3][1])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0 AS n", "1 AS item_id").repartition(5)
    benchmark = spark.createDataFrame(items + items[:3], "item_id bigint, text string").selectExpr("*", "0 AS rank")
    for chars in (ranked_search.BLOCK_CHARS, 2000):
        monkeypatch.setattr(ranked_search, "BLOCK_CHARS", chars)
        out = [tuple(r) for r in ranked_search.ranked_search(documents, benchmark).collect()]
        assert sorted(out) == plain_search(rows, items)
    assert ranked_search.ranked_search(documents.limit(0), benchmark).count() == 0
    assert ranked_search.ranked_search(documents, benchmark.limit(0)).count() == 0


def test_search_leaves_out_distant_documents():
    calls = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            calls.append(other.shape)
            return np.asarray(self) @ np.asarray(other)

    weights = np.full(64, 10)
    group = ranked_search.item_groups([np.array([1, 2]), np.array([40])], weights)[0]
    group.weights = group.weights.view(Counted)
    best = ranked_search.Best(np.array([15, 15]), 2)
    rows = np.arange(1000)
    terms = np.where(rows < 32, 2, 7)
    ranked_search.search_chunk([group], best, rows, rows, terms, np.full(1000, 2))
    assert calls == [(3, 32)] and best.rows.tolist() == [[0, 0], [20, 20], [0, 1]]


def plain_spelling(rows):
    n = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower_ascii(run)
            h = crc32(f"{i}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            n[run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    letters = {c for w in n for c in w}
    form, near = {}, {}
    for w in n:
        edits = {w[:k] + w[k + 1 :] for k in range(len(w))} | {w[:k] + c + w[k:] for k in range(len(w) + 1) for c in letters}
        edits |= {w[:k] + c + w[k + 1 :] for k in range(len(w)) for c in letters}
        around = sorted((e for e in edits if e in n and e != w), key=lambda e: (-n[e], e))
        near[w] = len(around)
        form[w] = around[0] if around and n[around[0]] >= 10 * n[w] else None
    root = lambda w: w if form[w] is None else root(form[w])
    return {w: (form[w], root(w), n[w], near[w], n.get(form[w])) for w in n}


@pytest.mark.parametrize("part", [spelling.PART, 7])
def test_spelling_groups(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    draw = random.Random(6)
    words = ["".join(draw.choice("aeéntßÀx") for _ in range(draw.randrange(6, 11))) for _ in range(60)]
    words += [w[:k] + draw.choice("aeo") + w[k + 1 :] for w in words for k in (1, 4)] + ["ABCDEFGH", "abcdefgi", "abcdefgz"]
    rows = [(i, "-".join(draw.choices(words, [1 / (k + 1) ** 2 for k in range(len(words))], k=60))) for i in range(400)]
    # A chain in which each word occurs ten times as often as the one before.
    rows += [(900, "chainaaaa " * 3000 + "chainaaab " * 300 + "chainaabb " * 30 + "chainabbb " * 3), (901, None), (902, ""), (903, "z" * 5000 + " " + "z" * 5001)] * 2
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS n", "'x' AS word")
    out = spelling.spelling_groups(documents).collect()
    want = plain_spelling(rows)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in out} == want and len(out) == len(want)
    assert want["chainabbb"][1] == "chainaaaa"
    assert spelling.spelling_groups(documents.limit(0)).count() == 0


# All credentials below are made up for the test.
KEY = "q7Xv2LpZ0sKd9RtB4mWc"


def plain_spans(text):
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(secret_scan.KINDS[k], a, b) for a, k, b in sorted(found)]


def test_secrets_found_by_form(spark):
    draw = random.Random(9)
    pieces = ["token", "SECRET", "api_key", "apikey", "ſecret", "=", ":", " ", '"', "é", "中", "AKIA", "AKIA0123456789ABCD", "0a1b2c3d" * 4, "abcdefgh", "f", "\n", "pass", "word"]
    rows = [(i, "".join(draw.choices(pieces, k=draw.randrange(40)))) for i in range(3000)]
    rows += [(9000, None), (9001, ""), (9002, "é" * 300_000 + "token=abcdefgh"), (9002, "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS found", "2 AS start")
    out = [(r.doc_id, tuple(tuple(s) for s in r.spans if s.kind != secret_scan.NOVEL)) for r in secret_scan.find_secrets(documents).collect()]
    assert Counter(out) == Counter((i, tuple(plain_spans(t or ""))) for i, t in rows)
    assert secret_scan.find_secrets(documents.limit(0)).count() == 0


def test_secrets_found_by_novelty(spark):
    names = ["getUserAuthenticationKey", "private_key_file_2048", "loadCredentialStore2", "signatureVerifierKey1", "sessionCookieManager3"]
    code = "\n".join(f"def {a}(self):\n    return self.{b}  # load the private key file: signature verifier, credential store, user authentication, session cookie manager" for a in names for b in names)
    rows = [(1, f"{code}\nprivate key: {KEY}\n{code}"), (2, f"é credential {KEY} and\n{code}"), (3, f"ordinary {KEY} string"), (4, code), (5, code.replace("_", ""))]
    out = {r.doc_id: r.spans for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i in (1, 2):
        assert [(s.kind, rows[i - 1][1][s.start : s.end]) for s in out[i]] == [("novel", KEY)]
    assert out[3] == out[4] == out[5] == []
