"""Languages written without spaces, and words of any length."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mandi.llm import language_id

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Everyday characters of each script, to make up unspaced sentences from.
LETTERS = {
    "zh": "的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可她里后小么心多天而能好都然没日于起还发成事只作当想看文无开手",
    "ja": "のにはをたがでてとしれさあいうえおかきくけこすせそちつなぬねはひふへほまみむめもやゆよらりるろわん日本人大国年中学会",
    "th": "กขคงจชซญดตถทธนบปผพฟภมยรลวศสหอฮะาเแโใไ",
    "en": "etaoinshrdlu etaoinshrdlu ",
}


def made_up(lang, random_):
    end = {"zh": "。", "ja": "です。", "th": " ", "en": ". "}[lang]
    return "".join("".join(random_.choices(LETTERS[lang], k=random_.randint(15, 40))) + end for _ in range(4))


def test_languages_without_spaces(spark):
    random_ = random.Random(3)
    rows = [(i, made_up(lang, random_), lang) for i, lang in enumerate(list(LETTERS) * 30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(docs, RANKS, F.col("doc_id") < 80)
    assert model.languages == sorted(LETTERS)
    found = language_id.identify(docs.where("doc_id >= 80").withColumn("lang_pred", F.lit("clash")), model).select("row.lang", "lang_pred", "score").collect()
    assert len(found) == 40 and all(r.lang == r.lang_pred and r.score > 0.9 for r in found)
    assert language_id.identify(docs.limit(0), model).count() == 0
    twice = language_id.identify(docs.where("doc_id = 90").unionAll(docs.where("doc_id = 90")), model).collect()
    assert len(twice) == 2 and twice[0] == twice[1]


def all_segmentations(word, chance):
    """The summed probability by trying every piece at every place."""
    total = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        total[end] = sum(total[at] * chance.get(word[at:end], 0.0) for at in range(max(0, end - 8), end))
    return total[-1]


def test_long_words_sum_all_segmentations():
    random_ = random.Random(8)
    pieces = sorted({b"a", b"b", b"c", b"d", b"ab", b"bca", b"abab", b"cc", b"abcabcab"}, key=lambda p: int.from_bytes(p, "little"))
    chance = {p: random_.uniform(0.05, 0.3) for p in pieces}
    keys = np.array([int.from_bytes(p, "little") for p in pieces], dtype=np.uint64)
    model = language_id.Model(["x", "y"], keys, np.array([[chance[p], chance[p] / 2] for p in pieces]))
    texts = ["".join(random_.choices("abcd", k=n)) for n in (1, 31, 32, 33, 64, 200, 400)] + ["abc" * 50]
    got = model.word_scores(pa.array(texts))
    for text, (one, _) in zip(texts, got, strict=True):
        want = math.log(all_segmentations(text.encode(), chance))
        assert math.isclose(one, want, rel_tol=1e-9)
        parts = language_id.free_parts(text.encode(), keys)
        assert b"".join(parts) == text.encode()
        assert math.isclose(sum(math.log(all_segmentations(p, chance)) for p in parts), want, rel_tol=1e-9)
    assert np.isfinite(model.word_scores(pa.array(["abcd" * 5000]))).all()
