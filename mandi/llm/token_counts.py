"""How many tokens a byte-level tokenizer makes of a text, without making them.

A word starts as its bytes. A heap holds the rank of every pair of neighbours
that the tokenizer merges; the least is popped, its two symbols become one,
and the pairs with the new neighbours are pushed. Links between the symbols
make each merge take the same time in words of any length. A word's count is
its bytes less its merges, so no token ids are looked up or passed on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Runs that can be split into words on their own: a cut lies before a single space, unless white
# space goes on at both its sides.
_RUNS = re.compile(r" *[^ ]+(?:(?:  +|(?<=\s) (?!\S))[^ ]*)*| +")
KNOWN = 2**19  # so many counts of words of at most SHORT letters are remembered, and so many of runs
SHORT = 48
BITS = 20  # symbols have numbers below 2**BITS
GONE = 2**BITS - 1


class Merges:
    """A tokenizer's merges over numbered symbols; the lowest rank goes first."""

    def __init__(self, pairs: Iterable[tuple[str, str]]) -> None:
        number: dict[str, int] = {}
        self.number = number
        self.pairs: list[int] = []
        self.merged: list[int] = []
        for left, right in pairs:
            one, two, both = (number.setdefault(x, len(number)) for x in (left, right, left + right))
            self.pairs.append(one << BITS | two)
            self.merged.append(both)
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}

    def size(self, word: str) -> int:
        """The number of symbols left of ``word`` when nothing more merges."""
        ranks, pairs, merged, size = self.ranks, self.pairs, self.merged, len(word)
        symbols = [self.number.get(x, GONE) for x in word]
        heap = [rank << 32 | at for at, (one, two) in enumerate(pairwise(symbols))
                if (rank := ranks.get(one << BITS | two)) is not None]
        heapify(heap)
        symbols.append(GONE)  # stands after the last symbol and, as number -1, before the first
        after, before = list(range(1, size + 2)), list(range(-1, size))
        merges = 0
        while heap:
            first = heappop(heap)
            rank, at = first >> 32, first & 0xFFFFFFFF
            other = after[at]
            if symbols[at] << BITS | symbols[other] != pairs[rank]:
                continue  # one of the two has merged with another since
            merges += 1
            symbols[at] = both = merged[rank]
            symbols[other] = GONE
            after[at] = following = after[other]
            before[following] = at
            if (rank := ranks.get(both << BITS | symbols[following])) is not None:
                heappush(heap, rank << 32 | at)
            previous = before[at]
            if (rank := ranks.get(symbols[previous] << BITS | both)) is not None:
                heappush(heap, rank << 32 | previous)
        return size - merges


class Known(dict):
    """Remembered counts of short strings; long ones are counted each time, so memory stays bounded."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self.count = count

    def __missing__(self, text: str) -> int:
        size = self.count(text)
        if len(text) <= SHORT:
            if len(self) == KNOWN:
                self.clear()
            self[text] = size
        return size


@lru_cache(maxsize=2)
def text_counter(tokenizer: str) -> Callable[[str], int]:
    """A function that counts a text's tokens, for the byte-level tokenizer file at this path."""
    with open(tokenizer, encoding="utf-8") as file:
        config = json.load(file)
    model, added = config["model"], config["added_tokens"]
    options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    own_rules = any(t[x] for t in added for x in ("single_word", "lstrip", "rstrip", "normalized"))
    splits = config["pre_tokenizer"] or {}
    if (model["type"] != "BPE" or any(model.get(x) for x in options) or config["normalizer"] or own_rules
            or splits.get("type") != "ByteLevel" or splits["add_prefix_space"]):
        raise ValueError(f"{tokenizer} is no plain byte-level tokenizer")
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
    words = Known(Merges(pairs).size)
    # The library's own rules split a run into words, written with one letter for each byte.
    split = Tokenizer.from_file(tokenizer).pre_tokenizer.pre_tokenize_str

    def count_run(run: str) -> int:
        letters = run.removeprefix(" ")
        if letters.isascii() and letters.isalpha():  # one word, and the most frequent kind
            return words["Ġ" + letters if len(letters) < len(run) else run]
        return sum(words[word] for word, _ in split(run))

    runs = Known(count_run)
    names = sorted((t["content"] for t in added), key=len, reverse=True)
    special = re.compile("|".join(map(re.escape, names)) or r"(?!)")

    def count(text: str) -> int:
        parts = special.split(text)
        return len(parts) - 1 + sum(sum(map(runs.__getitem__, map(itemgetter(0), _RUNS.finditer(p)))) for p in parts)

    return count


def token_count(text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of each whole text, as the tokenizers library counts them.

    ``tokenizer`` is the path of a byte-level tokenizer file that every
    executor can read. Special tokens written out in a text count as one
    token each; none are added at the ends, and nothing is cut off or padded.
    Null and empty texts have 0 tokens. Texts are counted in the task that
    reads them, without a shuffle.
    """
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = text_counter(tokenizer)
        return pa.array((counter(t.as_py() or "") for t in texts), pa.int64(), size=len(texts))

    return count(text)
