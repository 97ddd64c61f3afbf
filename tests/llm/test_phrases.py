"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from mandi.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, size int, shard string"


def plain(rows, least, most):
    """All rules of the report by counting every phrase."""
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = [w for w in re.split("[ \t]+", piece) if w]
            words[lang or "und"] += len(found)
            counts.update((lang or "und", tuple(found[i: i + n])) for n in range(1, 6) for i in range(len(found) - n + 1))
    kept = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = {(lang, p[i: i + n]) for (lang, p), a in kept.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
              if counts[lang, p[i: i + n]] == a}
    out = []
    for (lang, p), a in kept.items():
        if (lang, p) not in inside:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]], k) for k in range(1, len(p))]
            score, _, x, y = min((1000 * a * words[lang] // (x * y), k, x, y) for x, y, k in cuts)
            out.append((lang, " ".join(p), a, x, y, words[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    rank = Counter()
    ranked = [(r[0], rank.update([r[0]]) or rank[r[0]], *r[1:]) for r in out]
    return [r for r in ranked if r[1] <= most]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with stock phrases, odd spacing, several languages and repeated rows."""
    random_ = random.Random(11)
    names = ["a", "b", "C", "dé", "É", "e'f", "\x1cg", "ｈ", "10%", "x" * 90]
    stock = ["New York City", "to be or not", "one two three four five six", "A b"]
    parts = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " - "]
    texts = ["".join(random_.choice(names + stock) + random_.choice(parts) for _ in range(random_.randint(0, 60))) for _ in range(300)]
    return [(t, random_.choice(["en", "en", "de", None])) for t in texts + texts[:20]] + [(None, "en"), ("", "fr"), (" .\n", None)]


@pytest.mark.parametrize("slice_bytes, least, most", [(16_000_000, 10, 2000), (2000, 10, 2000), (2000, 3, 40)])
def test_collocations(spark, rows, slice_bytes, least, most, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 20_000)
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = phrases.collocations(docs, least=least, most=most).collect()
    want = plain(rows, least, most)
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 50


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_finds_every_phrase():
    ids = np.array([0, 1, 2, 1, 2, 0, 2, 1, 2], dtype=np.int32)
    index = phrases.PhraseIndex.of(ids, 5)
    two = index.longer(index.words())
    three = index.longer(two)
    assert [x.tolist() for x in index.spelt(two, 2)] == [[[1, 2], [2, 1]], [3, 2]]
    assert [x.tolist() for x in index.spelt(three, 3)] == [[[1, 2, 1], [2, 1, 2]], [1, 2]]
