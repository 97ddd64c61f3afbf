"""Byte-level BPE encoding and decoding by recursive SQL over token positions.

Spark spreads the texts; each task holds the merge table in an embedded
DuckDB. Distinct words become rows of (word, position, token). A recursive
query joins neighbouring tokens with the merge table and contracts each word's
leftmost pair of least rank until nothing merges. The query keeps the rows of
all steps, so words beyond ``LONG_WORD`` bytes take the same merges from a heap,
in about linear time and memory. Decoding joins ids with the
vocabulary and concatenates them in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.llm.pieces import KnownPieces, encode_texts, gather_runs
from mandi.llm.words import text_slices

# The published split pattern of the rank files, with white space as Unicode defines it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SLICE_BYTES = 2_000_000
WORDS_AT_ONCE = 20_000
LONG_WORD = 64
# Most squared bytes of the words in one query: about twice the rows that its steps can make.
SQUARES_AT_ONCE = 6_000_000

# Places count through all words, so one sort finds every neighbour. ``best`` packs the least
# rank and its leftmost place into one number; ``gone`` is the place that this merge removes.
MERGE_SQL = """
WITH RECURSIVE state(step, word, place, id) AS (
  SELECT 0, word, place, id FROM symbols
  UNION ALL
  SELECT step + 1, state.word, place, CASE WHEN place = best & 4294967295 THEN best >> 32 ELSE id END
  FROM state JOIN (
    SELECT word, min((merged << 32) | place) AS best, arg_min(next_place, (merged << 32) | place) AS gone
    FROM (SELECT word, place, (id << 32) | lead(id) OVER follows AS pair,
                 lead(place) OVER follows AS next_place, lead(word) OVER follows AS next_word
          FROM state WINDOW follows AS (ORDER BY place)) AS pairs
    JOIN merges USING (pair) WHERE word = next_word GROUP BY word
  ) AS chosen ON chosen.word = state.word
  WHERE place <> gone
)
SELECT word, list(id ORDER BY place) AS ids FROM state
WHERE (word, step) IN (SELECT (word, max(step)) FROM state GROUP BY word)
GROUP BY word ORDER BY word
"""
DECODE_SQL = """
SELECT text, string_agg(bytes, '' ORDER BY place) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


class ByteBPE:
    """One task's encoder and decoder for a rank file (base64 token and rank per line)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        table = np.array(merges).T
        pairs = table[0] << 32 | table[1]
        order = np.argsort(pairs)
        self.pairs, self.merged = pairs[order], table[2][order]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merge_rows", {"pair": pairs, "merged": table[2]})
        self.db.execute("CREATE TABLE merges AS FROM merge_rows")
        # One character for each byte, since tokens may end inside a character.
        self.db.register("vocabulary_rows", pa.table({"id": pa.array(ranks.values(), pa.int32()),
                                                      "bytes": [t.decode("latin-1") for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS FROM vocabulary_rows")
        self.split = regex.compile(SPLIT)
        self.words = KnownPieces(self._merge)
        self.parts = KnownPieces(self._encode_parts)

    def _table(self, name: str, columns: dict[str, np.ndarray]) -> None:
        self.db.register(name, pa.table(columns))

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of split words: short ones by the recursive query, long ones by a heap."""
        raw = [w.encode() for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        short, long = np.flatnonzero(size <= LONG_WORD), np.flatnonzero(size > LONG_WORD)
        out = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        squares, at = np.concatenate(([0], np.cumsum(size[short] ** 2))), 0
        while at < len(short):
            to = min(at + WORDS_AT_ONCE, int(np.searchsorted(squares, squares[at] + SQUARES_AT_ONCE, side="right")) - 1)
            out.append(self._merge_short([raw[i] for i in short[at:to]], size[short[at:to]]))
            at = to
        for i in long:
            ids = self._merge_long(raw[i])
            out.append((ids, np.array([len(ids)])))
        ids, count = (np.concatenate(x) for x in zip(*out, strict=True))
        if not len(long):
            return ids, count
        back = np.argsort(np.concatenate((short, long)))
        return gather_runs(ids, (np.cumsum(count) - count)[back], count[back]), count[back]

    def _merge_short(self, raw: list[bytes], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self._table("symbols", {
            "word": np.repeat(np.arange(len(raw), dtype=np.int32), size),
            "place": np.arange(size.sum()),
            "id": self.single[np.frombuffer(b"".join(raw), dtype=np.uint8)]})
        ids = self.db.sql(MERGE_SQL).to_arrow_table()["ids"].combine_chunks()
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()

    def _ranks(self, pairs: np.ndarray) -> np.ndarray:
        """What each pair merges to, or -1."""
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], -1)

    def _merge_long(self, raw: bytes) -> np.ndarray:
        """The ids of one word. The heap holds rank and place of each pair in one number."""
        start = self.single[np.frombuffer(raw, dtype=np.uint8)]
        ranks = self._ranks(start[:-1] << 32 | start[1:])
        open_ = np.flatnonzero(ranks >= 0)
        heap = np.sort(ranks[open_] << 32 | open_).tolist()
        ids, merged, end = start.tolist(), [*ranks.tolist(), -1], len(start)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        known: dict[int, int] = {}
        while heap:
            rank, place = divmod(heappop(heap), 1 << 32)
            if merged[place] != rank:  # one of the two has merged otherwise since
                continue
            gone = after[place]
            ids[place], ids[gone], merged[place], merged[gone] = rank, -1, -1, -1
            after[place] = after[gone]
            if after[place] < end:
                before[after[place]] = place
            for left in (before[place], place):
                if left >= 0 and after[left] < end:
                    pair = ids[left] << 32 | ids[after[left]]
                    if pair not in known:
                        known[pair] = int(self._ranks(np.array([pair]))[0])
                    merged[left] = known[pair]
                    if merged[left] >= 0:
                        heappush(heap, merged[left] << 32 | left)
        return np.array([i for i in ids if i >= 0], dtype=np.int64)

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of strings that the split pattern may cut into several words."""
        words = [self.split.findall(t) for t in texts]
        count = np.fromiter(map(len, words), np.int64, len(words))
        ids, start, size = self.words.find(pa.array([w for ws in words for w in ws], pa.large_string()))
        ends = np.concatenate(([0], np.cumsum(size)))[np.cumsum(count)]
        return gather_runs(ids, start, size), np.diff(ends, prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's begin."""
        return encode_texts(texts, self.parts, lambda t: self._encode_parts([t])[0])

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes of each list of ids."""
        count = ids.value_lengths().fill_null(0).to_numpy()
        flat = ids.flatten().to_numpy()
        self._table("tokens", {"text": np.repeat(np.arange(len(ids), dtype=np.int32), count),
                               "place": np.arange(len(flat), dtype=np.int64), "id": flat.astype(np.int32)})
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        out = [b""] * len(ids)
        for text, chars in zip(found["text"].to_pylist(), found["bytes"].to_pylist(), strict=True):
            out[text] = chars.encode("latin-1")
        return out


@lru_cache(maxsize=1)
def _codec(path: str) -> ByteBPE:
    return ByteBPE(path)


def _encoded(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            ids, first = _codec(ranks).encode(part["text"])
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([part["doc_id"], lists], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield pa.record_batch([part["doc_id"], part["ids"], pa.array(_codec(ranks).decode(part["ids"]), pa.binary())],
                                  names=["doc_id", "ids", "bytes"])


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text, by the rank file at ``ranks``.

    The file must lie where every executor can open it. Null and empty texts
    have no ids. Rows keep their doc_id, null or repeated; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _encoded(batches, ranks), "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``bytes``, the decoded bytes of ``ids``, to ``doc_id`` and ``ids``; no ids give no bytes."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, ranks), "doc_id bigint, ids array<int>, bytes binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """``encode_documents`` and then ``decode_documents`` in the same tasks, which hold one codec instead of two."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, ranks), ranks), "doc_id bigint, ids array<int>, bytes binary")
