"""Near-duplicates, benchmark quotes and nearest vectors against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from cartwright.llm import decontamination, near_duplicates, nearest, stages

DOCS = "doc_id long, text string, component_id string"  # the last name clashes with a result's


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, radius=3):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                x, y = find(ids[i]), find(ids[j])
                parent[max(x, y)] = min(x, y)
    return [find(i) for i in ids]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("ÄB c dé f gh".split()) + str(rng.randrange(50)) for _ in range(300)) for _ in range(4)]
    texts = [None, "", " \n", "One", "one two", "x" * 50_000, *base, *base]
    texts += [re.sub(r"\S+", "changed", t, count=n) for t in base for n in (1, 2, 3)]
    rows = [(i * 3 + 1, t, "c") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[r[0]].fingerprint % (1 << 64) for r in rows] == prints
    assert [got[r[0]].component_id for r in rows] == plain_components([r[0] for r in rows], prints)


@pytest.mark.parametrize("max_shard", [4, 2000])
def test_links_connect_dense_and_chained_fingerprints(spark, max_shard):
    rng = random.Random(2)
    values = set()
    for _ in range(6):
        x = rng.getrandbits(64)
        for _ in range(40):
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(x)
    values = sorted(values, key=lambda v: v - (v >> 63 << 64))
    signed = [v - (v >> 63 << 64) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    edges = near_duplicates.connected(near_duplicates.links(prints, 3, max_shard)).collect()
    roots = dict.fromkeys(signed) | {r.a: r.b for r in edges}
    assert [roots[v] if roots[v] is not None else v for v in signed] == plain_components(signed, values)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d", "x"), (2, "a b c d", "y"), (2, "a b c d", "y"), (3, "something else here", "z"), (3, "something else here", "z"), (None, "a b c d", "n")]
    kept = stages.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]


def test_edit_search_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(a, b))] for a, b in ((1, 12), (0, 20)))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.edit_search(item, text)[0] == min(row)


def test_quotes_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 40)))) for i in range(60)] + [(99, "too short"), (None, None)]
    filler = lambda: " ".join(word() for _ in range(rng.randint(0, 80)))
    docs, wanted = [(1000, None, ""), (1001, "", ""), (1002, filler(), "")], set()
    for i, text in items[:60]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        docs += [(i, f"{filler()} {text.upper()}!! {filler()}", ""), (100 + i, f"{filler()} {' '.join(words)}, {filler()}", ""), (200 + i, f"{filler()} {' '.join(words[: len(words) // 2])}", "")]
        wanted |= {(i, i), (100 + i, i)}
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), block_items=40)
    rows = {(r.doc_id, r.item_id) for r in found.collect()}
    assert rows <= wanted
    assert {(i, i) for i in range(60)} <= rows
    assert len(rows) >= 0.95 * len(wanted)


def test_short_items_are_found_when_copied_exactly(spark):
    items = [(1, "Photosynthesis needs sunlight"), (2, "不同的语言需要不同的分词方法和数据"), (3, "Yes"), (4, "")]
    docs = [(1, "It says: photosynthesis needs sunlight!"), (2, "我们认为不同的语言需要不同的分词方法和数据所以"), (3, "photosynthesis needs water. Yes"), (4, "分词方法"), (5, None)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}


def test_quotes_with_edits_at_both_ends_are_found_beside_short_items():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    items = [(i, [word() for _ in range(5 if i == 0 else 20)]) for i in range(40)]
    texts = []
    for _, words in items[1:]:
        changed = list(words)
        for at in (1, 2, -3, -2):
            changed[at] = "zzzzzzzzz"
        texts.append(" ".join([word(), *changed, word()]))
    found = {(t, i): edits for t, i, _, edits, _ in decontamination.ItemIndex(items, 0.8).leaks(texts)}
    assert found == {(i - 1, i): 4 for i in range(1, 40)}


def test_misspelt_quotes_are_found():
    # The misspellings are made up for this test.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 9)))
    items, texts, noisy = [(i, [word() for _ in range(30)]) for i in range(40)], [], []
    for _, words in items:
        changed = list(words)
        for at in rng.sample(range(30), 9):
            changed[at] = "x" + changed[at][1:]
        texts.append(" ".join([word(), *changed, word()]))
        letters = list(" ".join(words))
        for at in rng.sample(range(len(letters)), len(letters) * 18 // 100):
            letters[at] = rng.choice(["", "x", letters[at] + "y"])
        noisy.append("".join(letters))
    index = decontamination.ItemIndex(items, 0.8)
    assert {(t, i, end, edits) for t, i, end, edits, _ in index.leaks(texts)} == {(i, i, 31, 9) for i in range(40)}
    found = {(t, i) for t, i, *_ in index.leaks(noisy)}
    assert found <= {(i, i) for i in range(40)} and len(found) >= 38


@pytest.mark.parametrize("clustered", [False, True])
def test_quotes_are_found_at_the_target_rate(clustered):
    # The edits are made up for this test.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 9)))
    items, texts = [(i, [word() for _ in range(rng.randint(3, 50))]) for i in range(300)], []
    for _, words in items:
        letters = list(" ".join(words))
        edits = len(letters) // 6
        first = rng.randrange(len(letters) - edits)
        for at in range(first, first + edits) if clustered else rng.sample(range(len(letters)), edits):
            letters[at] = rng.choice(["", "x", letters[at] + "y"])
        texts.append(f"{word()} {''.join(letters)} {word()}")
    index = decontamination.ItemIndex(items, 0.8)
    found = {(t, i) for t, i, *_ in index.leaks(texts)}
    assert len(found & {(i, i) for i in range(300)}) >= 0.9 * 300
    exact = {(t, i) for t, i, _, edits, _ in index.leaks([f"{word()} {' '.join(words)} {word()}" for _, words in items]) if edits == 0}
    assert {(i, i) for i in range(300)} <= exact


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(700, 6)).round(1)
    points[100:300] = points[100]  # a large tie
    rows = [(i, [float(x) for x in p], i) for i, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 6, 0), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (903, [float("nan")] * 6, 0), (920, [float("inf")] * 6, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=7, shard_rows=150, block_rows=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    single = points.astype(np.float32).astype(float)
    assert sorted(got) == list(range(0, 700, 20))
    for q, ranked in got.items():
        score = (single[q] * single).sum(axis=1)
        score[q] = -np.inf
        assert [ranked[k] for k in range(1, 8)] == np.lexsort((np.arange(700), -score))[:7].tolist()


def test_relaxed_search_keeps_most_neighbours():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 3))
    tree, asked = nearest.VantagePointTree(points, leaf=50), np.arange(0, 3000, 20)
    exact, relaxed = (set(zip(*tree.search(points[asked], asked, 10, factor), strict=True)) for factor in (1.0, 1.3))
    assert len(exact) == 10 * len(asked)
    assert len(exact & relaxed) >= 0.9 * len(exact)
