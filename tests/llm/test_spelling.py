"""Spelling variants against brute force."""

import random
import re
import zlib
from collections import Counter

from cartwright.llm import spelling


def distance_is_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def plain_variants(counts):
    near = {w: [v for v in counts if distance_is_one(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    forms = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


def test_variants_match_brute_force(spark):
    rng = random.Random(3)
    words = {"aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "bababab", "ababababa", "x" * 3000, "x" * 2999 + "y", "×÷×÷×÷", "Éàéèêë"}
    while len(words) < 900:
        word = rng.choice([*words]) if rng.random() < 0.7 else "".join(rng.choice("abcé") for _ in range(rng.randint(6, 12)))
        k = rng.randrange(len(word) + 1)
        word = word[:k] + rng.choice(["", "a", "b"]) + word[k + rng.randint(0, 1) :]
        if len(word) >= 6:
            words.add(word)
    counts = {w: rng.choice([5, 5, 30, 200, 2000, 2000]) for w in words}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_variants(counts)


def test_pruned_dictionaries_of_any_size_give_the_same_pairs():
    rng = random.Random(8)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(6, 9))) for _ in range(300)})
    grams = Counter(w[i : i + q] for x in words for w in ["\x02" + x + "\x03"] for q in (3, 4, 5) for i in range(len(w) - q + 1))
    for least in (1, 30, 10_000):
        cut = spelling.Decomposer({g: n for g, n in grams.items() if n >= least})
        sides = {w: {side for a, b in cut.rarest(w) for s in ["\x02" + w + "\x03"] for side in ((a, s[:b]), (len(s) - b, s[a:], ""))} for w in words}
        for a in words:
            assert all(sides[a] & sides[b] for b in words if distance_is_one(a, b))


def test_words_are_counted_over_whole_texts(spark):
    text = "Straße ÉCOLE×café, Éternité naïveté wordword; WordWord 漢字abcdefgh漢字 short\n" * 40
    rows = [(i, t, "n") for i, t in enumerate([text, None, "", " \n", text, "abcdef " * 3, "q" * 100_000])]
    expected = Counter()
    for doc_id, t, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            expected[run if h % 3 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    assert [w for part in spelling.word_runs(text, 3, 50) for w in part] == [w for part in spelling.word_runs(text, 3) for w in part]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs, damage=3).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
