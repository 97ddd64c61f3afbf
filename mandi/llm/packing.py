"""Packing of tokenised documents into fixed-length training sequences.

A document longer than a window is first cut into full windows. What is left
goes, longest first, into the open window with the least room that still
fits, found by a segment tree over the remaining room. At the end of each
slice the gaps that remain are filled from the emptiest windows, so a slice
ends with one partly filled window at most.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.llm.pieces import KnownPieces, encode_texts
from mandi.llm.words import text_slices

WINDOW = 2048
END = 1
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how byte-level tokenizers part words
LATIN = re.compile("[\x00-\x7f\xa1-\u024f]*")  # letters, digits and signs that every version of Unicode classes alike
SLICE_BYTES = 4_000_000
_PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


class OpenWindows:
    """Open windows by remaining room, in a segment tree of counts."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, and its room."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def pack_lengths(lengths: list[int], size: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces ``(document, start, length)`` that hold every token of the documents once."""
    packed: list[list[tuple[int, int, int]]] = []
    rest = []
    for doc, n in enumerate(lengths):
        full = n // size * size
        packed += [[(doc, at, size)] for at in range(0, full, size)]
        if n > full:
            rest.append((n - full, doc, full))
    open_, first = OpenWindows(size), len(packed)
    for n, doc, at in sorted(rest, key=lambda x: -x[0]):
        window, room = open_.take(n) or (len(packed), size)
        if window == len(packed):
            packed.append([])
        packed[window].append((doc, at, n))
        if room > n:
            open_.put(window, room - n)
    # The emptiest windows give their pieces to the gaps of the fullest ones.
    partly = sorted((w for w in range(first, len(packed))), key=lambda w: -sum(p[2] for p in packed[w]))
    i, j = 0, len(partly) - 1
    while i < j:
        target, source = packed[partly[i]], packed[partly[j]]
        gap = size - sum(p[2] for p in target)
        while gap and source:
            doc, at, n = source.pop()
            moved = min(gap, n)
            target.append((doc, at + n - moved, moved))
            if n > moved:
                source.append((doc, at, n - moved))
            gap -= moved
        i, j = i + (gap == 0), j - (not source)
    return [w for w in packed if w]


def _latin_encoder(path: str) -> Callable[[str], list[int]]:
    """A quicker encoder with the merges of a byte-level tokenizer file.

    It is used for ``LATIN`` strings alone, as the two libraries know different
    versions of Unicode and may split newer letters differently.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # A byte is written as its own character if that is visible, else as the next one from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if any(a >= b for a, b in pairwise(made)):
        raise ValueError(f"{path}: token ids do not follow the order of the merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
    encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    latin_ids = _latin_encoder(path)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [latin_ids(t) if t.isascii() or LATIN.fullmatch(t) else None for t in texts]
        others = [i for i, x in enumerate(ids) if x is None]
        # A few at a time: the library's result objects are far larger than the ids.
        for at in range(0, len(others), 10_000):
            some = others[at: at + 10_000]
            for i, x in zip(some, tokenizer.encode_batch_fast([texts[i] for i in some], add_special_tokens=False), strict=True):
                ids[i] = x.ids
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    return tokenizer, KnownPieces(encode, most=300_000)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = WINDOW) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file. Returns one row
    per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, and
    its ``offset`` in ``sequence_id``. Every document ends with id 1; a null or
    empty text is that id alone. Repeated rows are packed each on their own,
    and rows with a null doc_id keep it. Columns other than doc_id and text
    are ignored. Texts are packed in the task that reads them, without a shuffle.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, known = _tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, first = encode_texts(part["text"], known, lambda t: whole.encode(t, add_special_tokens=False).ids)
                ends = np.insert(ids, first[1:], END).astype("<u4")
                first = first + np.arange(len(first))
                names, sizes = part["doc_id"].to_pylist(), np.diff(first).tolist()
                rows = []
                for window in pack_lengths(sizes, size):
                    offset = 0
                    for doc, at, n in window:
                        begin = first[doc] + at
                        rows.append((names[doc], at, n, ends[begin: begin + n].tobytes(), sizes[doc], sequence, offset))
                        offset += n
                    sequence += 1
                for i in range(0, len(rows), 2000):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[i: i + 2000], strict=True), _TYPES, strict=True)],
                                          names=[x.split()[0] for x in _PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, _PIECES)


_TYPES = [pa.binary() if x.endswith("binary") else pa.int64() for x in _PIECES.split(", ")]
