"""Corpus operators against plain-Python versions on small made-up rows, odd rows included."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import os
import random
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mandi.llm import (
    byte_bpe,
    language_id,
    language_model,
    near_duplicates,
    near_vectors,
    nearest_vectors,
    packing,
    personal_data,
    substring_duplicates,
    web_archives,
)
from mandi.llm.elias_fano import Increasing
from mandi.llm.words import hash_windows, split_words

RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(1, 9))) for _ in range(400)]
# Columns whose names clash with those the operators use inside.
CLASHING = {"node": 1, "row": "x", "spans": 2, "bucket": 3, "text_hash": 4, "part": 5, "start": 6, "end": 7}


def words(n):
    return RANDOM.choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, nulls, empty and white-space texts."""
    base, passage = words(120), words(30)
    near = base[:]
    near[60] = "changed"
    rows = [" ".join(base), "\n".join(base), " ".join(near), " ".join(words(40) + passage + words(40)),
            " ".join(words(9) + passage + words(9) + passage), None, "", " \t\n", "One", "one", "a b", "x" * 200,
            " ".join(passage[:19]), "  double  spaces \n here ", "Ünï cödé 😀 don't 123  ", " ".join(words(5000))]
    return {i * 3: t for i, t in enumerate(rows)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    plain = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    return plain.withColumns({k: F.lit(v) for k, v in CLASHING.items()})


def split(text, lower=False):
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def components(ids, linked):
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = split(text, lower=True)
        sets[i] = {tuple(w[k: k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()

    def linked(a, b):
        return bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])

    want = components(list(texts), linked)
    got = near_duplicates.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in texts}
    kept = near_duplicates.drop_near_duplicates(docs, size, percent)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_near_duplicates_in_blocks(docs, texts, monkeypatch):
    whole = near_duplicates.near_duplicates(docs, 3, 85).collect()
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", 100)
    assert sorted(map(str, whole)) == sorted(map(str, near_duplicates.near_duplicates(docs, 3, 85).collect()))


@pytest.mark.parametrize("heavy", [3, 0])
def test_cut_repeats(docs, texts, heavy, monkeypatch):
    monkeypatch.setattr(substring_duplicates, "HEAVY", heavy)  # with 0, every bucket is split
    seen, want = set(), {}
    for i, text in texts.items():
        w = split(text)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k: k + 20])
            if window in seen:
                gone[k: k + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone, strict=True) if not g).decode())
    got = substring_duplicates.cut_repeats(docs).collect()
    assert {r.row.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 100
    untouched = {r.row.doc_id: r.text for r in substring_duplicates.cut_repeats(docs, tidy=False).collect() if not r.n_removed}
    assert all(text == texts[i] for i, text in untouched.items())


def test_frequent_phrase_fills_no_bucket(spark, monkeypatch):
    """Different windows around the phrase that is the minimiser of them all."""
    monkeypatch.setattr(substring_duplicates, "BUCKET_BYTES", 20_000)
    phrases = [words(3) for _ in range(3000)]
    found = split_words(pa.array([" ".join(p) for p in phrases])).hashes()
    phrase = phrases[int(hash_windows(found, 3)[::3].argmin())]
    rows = [(i, " ".join(words(18) + phrase + words(18))) for i in range(1000)]
    packed = substring_duplicates.packed_windows(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    size = Counter()
    for row in packed:
        size[row.bucket] += len(zstandard.decompress(row.packed))
    assert max(size.values()) < 3.5 * 20_000


def test_language_model(docs, texts, spark, tmp_path):
    train = docs.where("doc_id % 2 = 0")
    counts = Counter(w for i, t in texts.items() if i % 2 == 0 for w in [*split(t, lower=True), None])
    total = sum(counts.values())
    got = {r.doc_id: r for r in language_model.score_texts(docs, train, str(tmp_path / "model")).collect()}
    for i, text in texts.items():
        tokens = [*split(text, lower=True), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert got[i].base_score == pytest.approx(base)
    known = sum(r.score - r.base_score for i, r in got.items() if i % 2 == 0)
    assert known > 0
    empty = language_model.score_texts(docs, docs.limit(0), str(tmp_path / "empty")).collect()
    assert len(empty) == len(texts) and all(r.score == 0 for r in empty)


def test_elias_fano():
    for top in (10, 10**6, 2**63):
        values = np.unique(np.random.default_rng(3).integers(0, top, 5000).astype(np.uint64))
        coded = Increasing(Increasing.encode(values, ""), "")
        assert np.array_equal(coded.get(np.arange(len(values))), values)
        asked = np.concatenate((values, values + np.uint64(1), np.array([0, 2**64 - 1], dtype=np.uint64)))
        assert np.array_equal(coded.successor(asked), np.searchsorted(values, asked))
        assert np.array_equal(coded.find(asked) >= 0, np.isin(asked, values))


def test_language_id(spark):
    """Made-up languages with their own letters."""
    letters = {"aa": "abcde", "bb": "defgh"}
    rows = [(i, " ".join("".join(RANDOM.choices(letters[lang], k=5)) for _ in range(40)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)] + [(900, None, "aa"), (901, "", None), (902, "12 ?!", "bb"), (903, "a" * 500, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = language_id.fit(docs, ranks, F.col("doc_id") % 3 != 0)
    got = {r.row.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    assert sum(got[i][0] == lang for i, _, lang in rows[:80]) >= 78
    assert all(got[i] == ("und", 0.0) for i in (900, 901, 902)) and got[903][0] == "aa"
    assert all(0 <= score <= 1 for _, score in got.values())
    none = language_id.identify(docs, language_id.fit(docs, ranks, F.lit(False))).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_language_sample_has_no_copies(spark, monkeypatch):
    """Many copies of each text count once, and the least hashes are taken."""
    monkeypatch.setattr(language_id, "SAMPLE_DOCS", 20)
    rows = [(lang, f"{lang} {i}") for lang in ("aa", "bb") for i in range(100)] + [("cc", "few")]
    docs = spark.createDataFrame(rows * 30, "lang string, text string")
    hashed = docs.distinct().select("lang", "text", F.xxhash64("text").alias("at")).collect()
    want = [(r.lang, r.text) for lang in ("aa", "bb", "cc")
            for r in sorted((r for r in hashed if r.lang == lang), key=lambda r: r.at)[:20]]
    got = [(r.lang, r.text) for r in language_id._sample(docs).select("lang", "text").collect()]
    assert sorted(got) == sorted(want)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    copied, single = (language_id.fit(d, ranks, F.lit(True)).chance for d in (docs, docs.distinct()))
    assert np.array_equal(copied, single)


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, "Ünï 12", None), (3, "12 ?!", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_segmentations_are_summed():
    keys = np.sort(np.array([int.from_bytes(p, "little") for p in (b"a", b"b", b"ab")], dtype=np.uint64))
    model = language_id.Model(["x"], keys, np.array([[0.5], [0.2], [0.3]]))  # a, b, ab
    assert np.exp(model.word_scores(pa.array(["ab"])))[0, 0] == pytest.approx(0.5 * 0.2 + 0.3)


def test_personal_data(spark):
    """The addresses, numbers and accounts are made up or published test values."""
    cases = {
        "mail a@b.co or x.y+z@mail.example.com.": "email:5:11,email:15:37",
        "at 10.0.0.255, not 10.0.0.256": "ip:3:13",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112": "card:5:24",
        "é +1 (984) 555-5227 and +12": "phone:2:19",
        "IBAN GB82 WEST 1234 5698 7654 32": "iban:5:32",
        "DE89370400440532013000 EUR 500": "iban:0:22",
        "GB82 WEST 1234 5698 7654 32 BIC WESTGB2L": "iban:0:27",
        "NO93 8601 1117 947 100 or BE68539007547034 NOW": "iban:0:18,iban:26:42",
        "a@b.co_x@c.de": "email:0:6,email:6:13",
        "": "", None: "", "x" * 50_000 + "@" + "a." * 20_000: "",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string").withColumns(
        {k: F.lit(v) for k, v in CLASHING.items()})
    found = personal_data.find_personal_data(docs).select("doc_id", personal_data.listed(F.col("personal_data"))).collect()
    want = dict(enumerate(cases.values()))
    want[11] = "email:0:90000"
    assert dict(map(tuple, found)) == want
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == "mail [EMAIL] or [EMAIL]." and clean[2].startswith("card [CARD] not 4111") and clean[10] is None
    assert clean[5] == "[IBAN] EUR 500"


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, size=256).collect()
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256


def test_best_fit():
    windows = packing.OpenWindows(10)
    for window, room in enumerate([3, 7, 5]):
        windows.put(window, room)
    assert [windows.take(n) for n in (4, 4, 4, 1)] == [(2, 5), (1, 7), None, (0, 3)]


def test_byte_bpe(docs, texts, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("made-up", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = ["".join(RANDOM.choices(" \n\t\x1c\x85　ab'sé1!", k=12)) for _ in range(200)]
    # Made-up runs without a break, far longer than any real word.
    odd += ["".join(RANDOM.choices("abcdeinorst", k=100_000)), "-" * 100_000, "a" + " " * 100_000 + "b", "语言" * 500]
    odd += ["".join(RANDOM.choices("aehnst", k=k)) for k in range(55, 75)]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string")
    want = texts | {1000 + i: t for i, t in enumerate(odd)}
    both = docs.select("doc_id", "text").union(more)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(both, path), path).collect()
    assert sorted(decoded, key=str) == sorted(byte_bpe.round_trip(both, path).collect(), key=str)
    for row in decoded:
        assert row.ids == library.encode_ordinary(want[row.doc_id] or "")
        assert bytes(row.bytes) == (want[row.doc_id] or "").encode()


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(11)
    base = draw.normal(size=(60, 8))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i % 5] * 2 + draw.normal(size=8) * 0.05).tolist(), i % 5 % 2) for i in range(40)]
    rows += [(200 + i, base[0].tolist(), 0) for i in range(30)]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] + [1.0] * 7, 0), (303, [None] + [1.0] * 7, 0), (304, base[0].tolist(), None)]
    return rows, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")


def test_near_vectors(vectors, monkeypatch):
    rows, table = vectors
    unit = np.array([v for _, v, _ in rows], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    near &= np.array([[a[2] == b[2] for b in rows] for a in rows])
    at = {r[0]: k for k, r in enumerate(rows)}
    want = components(list(at), lambda a, b: near[at[a], at[b]])
    for block in (8192, 20):
        monkeypatch.setattr(near_vectors, "BLOCK", block)
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect()}
        assert all(got[i] == (0, i) for i in range(300, 305))
        assert {i: got[i] for i in at} == {i: (int(near[at[i]].sum()) - 1, want[i]) for i in at}


def test_nearest_vectors(vectors):
    rows, table = vectors
    points = np.array([v for _, v, _ in rows] + [rows[0][1]], dtype=np.float32).astype(float)
    ids = np.array([i for i, _, _ in rows] + [304])
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).collect()
    for query in (i for i in ids if i % 20 == 0):
        scores = (points * points[ids == query]).sum(axis=1)
        want = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:10]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == want


def test_block_pairs_of_one_label_run_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 20)
    nodes = spark.range(100).selectExpr("id AS node", "1L AS copies", "1 AS label", "2 AS width", "array(1f, float(id)) AS embedding")
    placed = near_vectors.block_pairs(nodes).withColumn("task", F.spark_partition_id())
    tasks = placed.groupBy("one", "two").agg(F.min("task"), F.max("task")).collect()
    assert len(tasks) == 15 and all(low == high for _, _, low, high in tasks)
    assert len({low for _, _, low, _ in tasks}) > 5


def test_nearest_vectors_beyond_the_search_budget(spark):
    """A query looks at a part of the rows only, and still finds most of its true neighbours."""
    points = np.random.default_rng(3).normal(size=(12_000, 32)).astype(np.float32).astype(float)
    forest, found = nearest_vectors.Forest(points), 0
    enough = int(nearest_vectors.TREES * 0.12 * len(points))
    for query in points[:50]:
        rows, scores = forest.nearest(query, 20, enough)
        assert np.allclose(scores, points[rows] @ query) and len(rows) == 20
        found += len(set(rows) & set(np.argsort(-(points @ query))[:20]))
    assert enough < len(points) and found >= 0.9 * 50 * 20
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id bigint, embedding array<float>")
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 200 == 0).collect()
    true = {(q, i) for q in range(0, 12_000, 200) for i in np.argsort(-(points @ points[q]))[:21] if i != q}
    assert len(got) == len(true) and len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)


def test_web_archives(spark, tmp_path):
    """Made-up pages: long copies, short copies, null, and text that looks like a record."""
    long = "<p>é" + "long page " * 200
    pages = {1: long, 2: long, 9: long, 3: "short", 4: "short", 5: None, 6: "WARC/1.1\r\n\r\nx\r\n\r\n", 7: long + "x"}
    table = spark.createDataFrame([(i, f"http://a.example/{i} b", h) for i, h in pages.items()], "page_id bigint, url string, html string")
    paths = web_archives.write_archives(table, str(tmp_path))
    got = {r.page_id: r for r in web_archives.read_archives(paths).collect()}
    for i, html in pages.items():
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 9) if i in (1, 2) else ("response", None))
        assert i in (1, 2) or bytes(got[i].payload) == raw


def test_records_are_read_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 2000)
    table = spark.range(300).selectExpr("id AS page_id", "concat('http://a.example/', id) AS url", "concat('page ', id) AS html")
    read = web_archives.record_ranges(web_archives.write_archives(table.coalesce(1), str(tmp_path)))
    assert read.select(F.spark_partition_id()).distinct().count() > 4
    assert read.agg(F.sum(F.size("offsets"))).first()[0] == 300


def test_web_archives_of_other_writers(spark, tmp_path):
    """A made-up package with two archives, records that no index lists, and a gzipped index."""
    def record(kind, body, **more):
        head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:0>", "Content-Length": len(body)} | {k.replace("_", "-"): v for k, v in more.items()}
        return gzip.compress("\r\n".join(["WARC/1.0", *(f"{k}: {v}" for k, v in head.items())]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>\r\n\r\nmore"
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    one = [record("warcinfo", b"software: x"), record("response", page, WARC_Target_URI="http://a.example/", Content_Type="application/http; msgtype=response"),
           record("request", b"GET / HTTP/1.1\r\n\r\n"), record("revisit", b"", WARC_Target_URI="http://b.example/", WARC_Payload_Digest=f"sha1:{digest}")]
    two = [record("resource", b"plain\r\n\r\ntext", WARC_Target_URI="urn:text", Content_Type="text/plain")]
    index = ['!meta 0', 'example,a)/ 2024 {"offset": "%d", "length": "%d", "filename": "one.warc.gz"}' % (len(one[0]), len(one[1])),
             'example,b)/ 2024 {"offset": %d, "length": %d, "filename": "one.warc.gz"}' % (sum(map(len, one[:3])), len(one[3])),
             'urn:text 2024 {"offset": 0, "length": %d, "filename": "two.warc.gz"}' % len(two[0])]
    with zipfile.ZipFile(tmp_path / "made-up.wacz", "w") as out:
        out.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        out.writestr("archive/one.warc.gz", b"".join(one))
        out.writestr("archive/two.warc.gz", b"".join(two))
        out.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(index).encode()))
    paths = spark.createDataFrame([(f"file://{tmp_path}/made-up.wacz",)], "path string")
    got = {r.url: r for r in web_archives.read_archives(paths).collect()}
    assert {u: (r.record_type, r.page_id, r.payload and bytes(r.payload)) for u, r in got.items()} == {
        "http://a.example/": ("response", None, b"<p>hello</p>\r\n\r\nmore"), "http://b.example/": ("revisit", None, None),
        "urn:text": ("resource", None, b"plain\r\n\r\ntext")}
    assert got["http://b.example/"].payload_digest == hashlib.sha1(b"hello").hexdigest()


def test_zip64_directory():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as out:
        for i in range(66_000):  # more members than the short directory can count
            out.writestr(f"{i}", b"")
        out.writestr("last", b"content")
    start, length = web_archives.members(pa.PythonFile(packed, "r"))["last"]
    assert packed.getvalue()[start: start + length] == b"content"


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for result in (
        near_duplicates.near_duplicates(docs), substring_duplicates.cut_repeats(docs), personal_data.redact(docs),
        language_model.score_texts(docs, docs, str(tmp_path / "m")), byte_bpe.encode_documents(docs, ranks),
        packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
        near_vectors.near_vectors(vectors), nearest_vectors.nearest_vectors(vectors, F.lit(True)),
        web_archives.read_archives(web_archives.write_archives(
            spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "w"))),
    ):
        assert result.count() == 0
