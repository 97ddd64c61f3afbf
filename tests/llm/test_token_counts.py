"""Token counts against the tokenizers library itself."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mandi.llm.token_counts import Merges, text_counter, token_count

# Made-up fragments: white space of several kinds, special strings, scripts, unassigned characters.
FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "a", "the", "ing", "'s", "1", "23", "!", "...", "é", "漢字", "😀",
             "<|endoftext|>", "<|endof", "՘", "ß́", "--", " and", " \n"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(tokenizer):
    library, count, random_ = Tokenizer.from_file(tokenizer), text_counter(tokenizer), random.Random(2)
    texts = ["".join(random_.choices(FRAGMENTS, k=random_.randint(0, 12))) for _ in range(5000)]
    texts += ["".join(random_.choices("abcdefgh", k=20_000)), "x" * 5000, "-" * 777, " " * 300]
    assert [count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_merges_go_by_rank_then_place():
    merges = Merges([("b", "c"), ("a", "b"), ("a", "a"), ("aa", "a")])
    assert [merges.size(w) for w in ("abc", "ab", "aaa", "aaaaa", "zbc", "z", "")] == [2, 1, 1, 2, 2, 1, 0]


def test_token_count_column(spark, tokenizer):
    rows = [(1, "one two", 5), (1, "one two", 5), (2, None, 6), (3, "", 7), (None, "<|endoftext|>", 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, count int")
    got = docs.select("*", token_count("text", tokenizer).alias("n")).collect()
    assert sorted((r.text or "", r["count"], r.n) for r in got) == [
        ("", 6, 0), ("", 7, 0), ("<|endoftext|>", 8, 1), ("one two", 5, 2), ("one two", 5, 2)]
    assert docs.where(F.lit(False)).select(token_count("text", tokenizer)).count() == 0


def test_other_tokenizers_are_refused(tokenizer, tmp_path):
    with open(tokenizer, encoding="utf-8") as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "other.json"
    path.write_text(json.dumps(config), encoding="utf-8")
    with pytest.raises(ValueError, match="byte-level"):
        text_counter(str(path))
