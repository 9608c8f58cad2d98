"""The similarity join against brute force."""

import random
import re

import numpy as np
import pytest

from cartwright.llm import near_duplicates, overlap


def plain_set(text, words=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_join(rows):
    sets = {i: plain_set(t) for i, t in rows}
    least = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k] if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {i: (len(sets[i]), least[i]) for i in ids}, links


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_match_brute_force(spark):
    rng = random.Random(7)
    text = lambda n: " ".join(f"W{rng.randrange(4000)}é" for _ in range(n))
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "one two three four", "x" * 50_000]
    for size in (5, 12, 30, 38, 45, 60, 150, 700):
        base = text(size)
        texts += [base, base.upper().replace("É", "é")]
        for _ in range(14):  # chains of copies, each edited a little more
            base = edited(rng, base, max(1, size // 60))
            texts.append(base)
    passage = text(200)
    texts += [f"{text(60)} {passage} {text(60)}" for _ in range(40)]  # common text, yet not similar
    rows = [(i * 5 % 1777, t) for i, t in enumerate(texts)]
    wanted, links = plain_join(rows)
    assert len(links) > 50
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, *rows[:20]]], "doc_id long, text string, component_id string")
    got = overlap.overlapping(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    got = got.collect()
    assert len(got) == len(rows) + 20
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == wanted
    assert overlap.overlapping(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [3, 2000])
def test_tiles_connect_what_is_similar(spark, tile_rows):
    rng = random.Random(1)
    base = " ".join(str(k) for k in range(300))
    rows = []
    for i in range(60):
        text = " ".join(edited(rng, base, i // 3).split()[: rng.randint(200, 300)])
        found = overlap.shingle_set(text.encode(), 4)
        rows.append((1, i, len(found), overlap.bitmap(found).tobytes(), found.tobytes(), text, 0, [1] * 28))
    table = spark.createDataFrame(rows, "key long, doc_id long, n_shingles long, bits binary, hashes binary, text string, place int, keys array<long>")
    members = overlap.tile_members(table.drop("hashes", "text"), 0.85, tile_rows)
    edges = near_duplicates.connected(overlap.tile_links(members.join(table.select("doc_id", "hashes"), "doc_id"), 0.85))
    got = dict.fromkeys(range(60)) | {r.a: r.b for r in edges.collect()}
    wanted, links = plain_join([(r[1], r[5]) for r in rows])
    assert {i: i if x is None else x for i, x in got.items()} == {i: x for i, (_, x) in wanted.items()}
    assert len(links) > 20


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(0)
    for n in (1, 6, 7, 20, 33, 34, 35, 40, 41, 47, 100, 3000):
        for _ in range(200):
            union = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
            apart = rng.permutation(n)[: int(0.15 * n)]
            cut = rng.integers(0, len(apart) + 1)
            x, y = (np.delete(union, part) for part in (apart[:cut], apart[cut:]))
            assert (set(overlap.meeting_keys(x, 0.85).tolist()) & set(overlap.meeting_keys(y, 0.85).tolist())) - {0}
