"""Personal data, classifiers, packing, token files and archives."""

import gzip
import hashlib
import io
import os
import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwright.llm import archives, jobs, language, packing, personal_data, quality, token_files, toxicity
from cartwright.llm.slices import by_size
from cartwright.llm.tokens import Encoder, default_tokenizer

TEXTS = [None, "", "Hi.", "a\t\n  b ½²x 'tis it's <|endoftext|> 中文\x1c", "Word one. " * 900, "x" * 30_000, "Hi."]
DOCS = "doc_id long, text string, ids string"  # the last name clashes with a result's


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(7 - i if i else None, t, "other") for i, t in enumerate(TEXTS)], DOCS).repartition(2)


@cache
def reference():
    return Tokenizer.from_file(default_tokenizer())


def reference_ids(text):
    return reference().encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer():
    encoder, rng = Encoder(default_tokenizer(), max_parts=50), random.Random(0)
    assert len(reference_ids("a <|endoftext|> b")) == 4
    assert encoder.encode(["a <|endoftext|> b"])[0] == np.array(reference_ids("a <|endoftext|> b"), dtype="<u4").tobytes()
    assert len(Encoder(default_tokenizer(), names_as_text=True).encode(["a <|endoftext|> b"])[0]) > 16
    for _ in range(3000):
        text = "".join(rng.choice("ab é²½5_'s.%\t\n   αβ中\x1c\x85\r🎉ʯ٣-") for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode([text])[0], dtype="<u4").tolist() == reference_ids(text)


def test_packed_pieces_hold_every_id_once(spark, docs):
    pieces = packing.pack(docs, default_tokenizer(), window=64, buffer_tokens=500).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(TEXTS):
        parts = sorted(by_doc[7 - i if i else None], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, dtype="<u4") for p in parts]).tolist()
        assert ids == [*reference_ids(text), 0]
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        assert sum(p.length for p in parts) <= 64
    assert packing.pack(docs.limit(0), default_tokenizer()).isEmpty()


def test_cuts_are_the_cheapest():
    rng = random.Random(8)
    for _ in range(200):
        at = sorted({0, *rng.sample(range(1, 60), 25), 60})
        at = [p for k, p in enumerate(at) if k == 0 or p - at[k - 1] <= 16] if all(b - a <= 16 for a, b in zip(at, at[1:])) else list(range(61))
        price = [rng.randrange(6) for _ in at]
        window_cost = lambda n: 0 if n == 16 else 1 if n in (8, 4) and 1 < 16 - n else 16 - n
        best = [0] + [10**9] * (len(at) - 1)
        for j in range(1, len(at)):
            best[j] = price[j] + min(best[i] + window_cost(at[j] - at[i]) for i in range(j) if at[j] - at[i] <= 16)
        cuts = packing.choose_cuts(np.array(at), np.array(price), 16)
        spent = sum(window_cost(b - a) + price[at.index(b)] for a, b in zip([0, *cuts], cuts))
        assert (cuts[-1], spent) == (60, best[-1])


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write(docs, f"file://{tmp_path}/tokens", default_tokenizer(), end_id=2, block_tokens=300)
    rows = sorted(token_files.read(spark, f"file://{tmp_path}/tokens").collect(), key=lambda r: r.start)
    order = [None, *range(1, 7)]
    assert [r.doc_id for r in rows] == order
    start = 0
    for row in rows:
        ids = [*reference_ids(TEXTS[7 - row.doc_id if row.doc_id else 0]), 2]
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_values_of_every_length_decode():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 5, 300], dtype="<u4")
    for n in range(len(values) + 1):
        assert token_files.decode_values(*token_files.encode_values(values[:n]), n).tolist() == values[:n].tolist()


def test_personal_data_by_pattern_and_by_context(spark):
    # Addresses, numbers and names are made up for this test.
    rows = [(i, f"Please call me at +1 (555) 010-{1000 + i} today", "x") for i in range(12)]
    rows += [(50, "so call me at 555.010.7788 ok", "x"), (51, None, "x"), (52, "", "x"), (53, "a@b.com_x@y.org 256.1.1.1 1.2.3.4 é🎉 4111 1111-1111 1111", "x"), (54, "1 " * 20_000 + "a" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).select("doc_id", personal_data.listed(F.col("base")).alias("base"), personal_data.listed(F.col("discovered")).alias("new")).collect()}
    assert len(found) == len(rows)
    assert (found[0].base, found[0].new) == ("phone:18:35", "")
    assert (found[50].base, found[50].new) == ("", "phone:14:26")
    assert found[53].base == "email:0:7,email:7:15,ip:26:33,card:37:56"
    assert found[51].base == found[52].base == found[54].base == ""
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[53].text == "[EMAIL][EMAIL] 256.1.1.1 [IP] é🎉 [CARD]"
    assert masked[50].text == "so call me at [PHONE] ok"
    assert (masked[51].text, masked[52].text, masked[54].text, masked[0].base) == (None, "", rows[-1][1], "x")


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), i, m.end(), k) for i, (k, p, valid) in enumerate(kinds) for m in re.finditer(p, text or "") if valid(m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_pattern_spans_match_plain_patterns_in_any_number(spark):
    # All data is made up for this test.
    rng = random.Random(9)
    parts = ["a@b.com", "é🎉", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-2345", "12", "@", ".", "-", " ", " ", "x", "\n", "+", "x_%y@z-1.co.uk", "4000-0000-0000-0002"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, "", "".join(f"user{i}@example.org, " for i in range(60_000)), "".join(f"ü 10.0.{i % 300}.7 and 5550{i:06} " for i in range(20_000))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *texts[:50]])], "doc_id long, text string")
    found = personal_data.with_identifiers(rows.repartition(4)).select("doc_id", "text", personal_data.listed(F.col("base")).alias("base"), "base", "other")
    for r in found.toDF("doc_id", "text", "listed", "base", "other").collect():
        assert r.listed == plain_spans(r.text)
        assert all(r.text[s.start : s.end] == s.value for s in r.other)
        if len(r.base) < 100:
            assert not any(b.start < o.end and o.start < b.end for o in r.other for b in r.base)


def test_personal_data_in_several_words(spark):
    # Addresses, numbers and names are made up for this test.
    rows = [(i, f"Please call me at +1 (555) 010-{1000 + i} today or write mail to user{i}@example.org now") for i in range(12)]
    rows += [(50, "so call me at 555 010 7788 ok"), (51, "so call me at (555) 010-7788 ok"), (52, "then write mail to jane at example dot org ok"), (53, "we saw 555 010 7788 birds at home"), (54, "write mail to jane (at) example [dot] org")]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[0] == "Please call me at [PHONE] today or write mail to [EMAIL] now"
    assert masked[50] == masked[51] == "so call me at [PHONE] ok"
    assert (masked[52], masked[54]) == ("then write mail to [EMAIL] ok", "write mail to [EMAIL]")
    assert masked[53] == rows[-2][1]


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(6)
    words = ["lamp", "river", "stone", "paper", "green", "walks", "often", "tomorrow"]
    rows, labels = [], []
    for i in range(400):
        text = [rng.choice(words) for _ in range(40)]
        bad, poor = i % 4 == 0, i % 5 == 0
        text[rng.randrange(40)] = "grumblish" if bad else "stone"  # stands for an insult
        rows.append((i, (" ".join(text) + ".").upper() + "!!" if poor else " ".join(text) + ".", "x"))
        labels.append((i, int(not poor), int(bad)))
    rows += [(1000, None, "x"), (1001, "", "x")]
    docs, known = spark.createDataFrame(rows, "doc_id long, text string, label string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learned = known.where("doc_id % 3 > 0")
    score = toxicity.scorer(docs, toxicity.train(docs, learned))
    toxic = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
    good = {r.doc_id: r.score for r in quality.score_quality(docs, learned).collect()}
    assert all((toxic[i] >= 0.5) == bool(t) and (good[i] >= 0.3) == bool(q) for i, q, t in labels if i % 3 == 0)
    assert all(0 <= s <= 1 for s in [*toxic.values(), *good.values()]) and len(toxic) == len(good) == 402
    assert quality.score_quality(docs.limit(0), known).isEmpty()


def test_limits_hold_for_documents_that_no_model_saw(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 8))) for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words) for _ in range(30)), "en") for i in range(900)], "doc_id long, text string, lang string")
    learned = docs.where("doc_id % 3 > 0")
    found = language.identify(docs.where("doc_id % 3 = 0"), language.train(learned), language.calibrate(learned))
    assert found.where("accepted").count() >= 0.97 * 300


def test_toxicity_without_one_of_the_labels(spark):
    docs = spark.createDataFrame([(i, "a text", None) for i in (1, 1, 2, 3)], "doc_id long, text string, toxic string")
    for labels, expected in (([], 0.5), ([(1, 0), (2, 0)], 0.2)):  # a repeated row counts again
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert np.allclose(model.score([None, "", "a text"]), expected)
    assert docs.limit(0).select(toxicity.scorer(docs, model)("text")).isEmpty()


def test_slices_hold_bounded_text():
    texts = ["a" * 10, None, "é" * 5, "", "b" * 100, "c"]
    parts = [p["text"].to_pylist() for p in by_size(pa.record_batch({"text": pa.array(texts)}), most_rows=3, most_bytes=20)]
    assert parts == [texts[:3], texts[3:4], texts[4:5], texts[5:]]
    assert list(by_size(pa.record_batch({"text": pa.array([], pa.string())}))) == []


def test_every_letter_counts_as_a_letter():
    for text in ("造", "ā", "А", "z"):
        assert language.runs([text * 9])[2].tolist() == [9]


def test_languages(spark):
    rng, words = random.Random(1), {"en": "the of and river stone where house".split(), "fr": "où le maison rivière être dans une".split()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(8)), lang) for i in range(200) for lang in ["en" if i % 2 else "fr"]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", None), (902, "", "fr")], "doc_id long, text string, lang string")
    models = language.train(docs.where("doc_id % 3 > 0"))
    found = {r.doc_id: r for r in language.identify(docs, models, language.calibrate(docs)).collect()}
    assert all(found[i].language == lang for i, _, lang in rows if i % 3 == 0)
    assert {found[i].language for i in (900, 901, 902)} == {"und"}
    logs = models._logs(np.unique(models.tables[-1].runs), language.ORDER)
    assert np.isfinite(logs).all() and (logs <= 1e-6).all()
    assert language.identify(docs, language.train(docs.limit(0))).where("language <> 'und'").isEmpty()


def test_languages_keep_every_run_beyond_memory(spark):
    rng, words = random.Random(2), {"en": "the of and river stone where house".split(), "fr": "où le maison rivière être dans une".split()}
    rows = [(i, " ".join(rng.choice(words["fr" if i % 50 == 0 else "en"]) for _ in range(8)), "fr" if i % 50 == 0 else "en") for i in range(300)]
    docs = spark.createDataFrame([*rows, (0, rows[0][1], "fr"), (900, None, None), (901, "12 !", None), (902, "a", None), (None, "xyzzy où", None)], "doc_id long, text string, lang string")
    small, large = language.train(docs), language.train(docs, 20)
    assert isinstance(large, language.StoredModels) and large.languages == small.languages == ["en", "fr"]
    order = lambda r: (r.doc_id is None, r.doc_id)
    one, two = (sorted(language.identify(docs, m, language.calibrate(docs, most_in_memory=most)).collect(), key=order) for m, most in ((small, 1000), (large, 20)))
    assert [(r.doc_id, r.language) for r in one] == [(r.doc_id, r.language) for r in two]
    assert np.allclose([(r.score, r.cross_entropy) for r in one], [(r.score, r.cross_entropy) for r in two], atol=1e-4)
    assert all(r.language == ("fr" if r.doc_id % 50 == 0 else "en") for r in two if r.doc_id is not None and r.doc_id < 300)


def test_rare_languages_reject_strange_texts(spark, tmp_path):
    # The last text is made up for this test: letters of the rare language in no order of its own.
    rng, words = random.Random(3), {"en": "the of and river stone where house".split(), "fr": "où le maison rivière être dans une".split()}
    ids = spark.range(400).select(F.col("id").alias("doc_id")).select("doc_id", jobs.fold(3).alias("fold"), F.pmod(F.xxhash64("doc_id"), F.lit(20)).alias("part")).collect()
    rare = [r.doc_id for r in ids if r.fold != 1 and r.part != 0][:6]
    strange = next(r.doc_id for r in ids if r.fold == 1)
    rows = [(r.doc_id, lang, " ".join(rng.choice(words[lang]) for _ in range(30))) for r in ids if r.doc_id != strange for lang in ["fr" if r.doc_id in rare else "en"]]
    rows.append((strange, None, "èèrêù ùêrèè êêùù èùêè ùùèê où"))
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.document_languages(spark, str(tmp_path)).collect()}
    assert (found[strange].lang_pred, found[strange].accepted) == ("fr", False)
    assert all(found[i].lang_pred == "fr" and found[i].accepted for i in rare)


def test_legacy_archives_become_warc(spark, tmp_path):
    # Both archives are made up for this test.
    page = b"<html>" + b"x" * 200
    http = lambda body: b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body
    names = [b"URL IP-address Archive-date Content-type Archive-length", b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"]
    for version, more in ((1, b""), (2, b" 200 - - 0 f")):
        about = b"%d 0 x\n%s\n\n" % (version, names[version - 1])
        records = [(b"http://a.b/x y", http(page)), (b"dns:a.b", b"a.b. A 1.2.3.4"), (b"http://a.b/short", http(b"")), (b"http://a.b/2", http(page))]
        out = b"filedesc://f 0.0.0.0 20200102 text/plain%s %d\n%s\n" % (more, len(about), about)
        out += b"".join(b"%s 1.2.3.4 20200102030405 text/html%s %d\n%s\n" % (url, more, len(block), block) for url, block in records)
        (tmp_path / f"v{version}.arc.gz").write_bytes(gzip.compress(out))
    files = spark.createDataFrame([(f"file://{tmp_path}/v{v}.arc.gz",) for v in (1, 2)], "path string")
    rows = archives.warc_records(archives.arc_to_warc(files, f"file://{tmp_path}/warc")).collect()
    assert sorted(r.record_type for r in rows) == ["resource"] * 2 + ["response"] * 3 + ["revisit"] * 3
    (original,) = [r for r in rows if r.record_type == "response" and r.payload_bytes]
    assert original.url == "http://a.b/x y"
    assert {(r.refers_to, r.payload_bytes, r.payload_digest) for r in rows if r.record_type == "revisit"} == {(original.record_id, len(page), hashlib.sha256(page).hexdigest())}
    with gzip.open(os.path.join(tmp_path, "warc/data/v2.warc.gz")) as stored:
        headers = [h for h, _ in archives.read_warc(io.BytesIO(stored.read()))]
    assert [h["warc-type"] for h in headers][:1] == ["warcinfo"] and headers[1]["warc-date"] == "2020-01-02T03:04:05Z"
    with pytest.raises(ValueError, match="ends after"):
        list(archives.read_arc(io.BytesIO(b"http://a 1.2.3.4 2020 text/html 9\nabc")))
