"""Ranked search against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import numpy as np

from cartwright.llm import search


def plain_terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in plain_terms(text) if c[t])
            scores += [(-score, doc_id)] if score else []
        out |= {(item, rank): (d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_matches_plain_scores(spark):
    rng = random.Random(1)
    words = [f"{c}{i}" for i in range(120) for c in ("w", "é", "漢")]
    text = lambda n: " ".join(words[int(len(words) * rng.random() ** 4)] for _ in range(n))
    texts = [text(rng.randint(1, 60)) for _ in range(700)] + [None, "", " .,", "W0 w0", "w0" * 9, text(30_000)]
    texts += [texts[3]] * 40  # equal scores
    docs = [(7 * i % 1009, t, 1) for i, t in enumerate(texts)]
    queries = [(i, text(rng.randint(1, 40)), "x") for i in range(25)] + [(30, None, "x"), (31, "", "x"), (32, "unheard", "x"), (33, "W0 É1\x00漢0-É1", "x"), (33, "W0 É1\x00漢0-É1", "x"), (None, "w5", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string, query string")
    for k, block in ((5, 100), (60, 500_000)):
        got = search.ranked_search(table, asked, k=k, block_terms=block)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        rows = got.collect()
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows} == plain_ranking([d[:2] for d in docs], dict.fromkeys(q[:2] for q in queries), k)
        assert len({(r.item_id, r["rank"]) for r in rows}) == len(rows)
    assert search.ranked_search(table.limit(0), asked).count() == 0
    assert search.ranked_search(table, asked.limit(0)).count() == 0


def test_large_shards_skip_without_losing_documents(spark):
    rng = np.random.default_rng(2)
    docs = [(i, " ".join(f"t{x}" for x in np.minimum(rng.geometric(0.05, size=rng.integers(1, 30)), 80))) for i in range(6000)]
    queries = [(i, " ".join(f"t{x}" for x in rng.integers(1, 81, size=12))) for i in range(20)]
    got = search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(queries, "item_id long, text string"))
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got.collect()} == plain_ranking(docs, queries, 20)


def test_long_texts_are_split_between_terms():
    text = ("Ab-c9 é漢字 " * 50).encode()
    assert [t for part in search.terms(text, 7) for t in part] == [t for part in search.terms(text) for t in part]
