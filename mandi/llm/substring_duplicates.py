"""Removal of word passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words. Every window has a minimiser, the
smallest fingerprint among its runs of ``MER`` words, so equal windows have
equal minimisers. Consecutive windows that share one travel together as one
packed string to the minimiser's bucket, where sorting finds each window's
first occurrence.

Very many different windows may share a minimiser, such as those around a
frequent phrase. So buckets are measured first, and the windows of a heavy one
are dealt out one by one, by their own fingerprints.

Repeats inside one slice of a task are settled before anything is sent. A
passage that very many documents share therefore reaches its bucket once per
slice, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.words import Words, find_words, gather, hash_windows, mix, runs, split_words, text_slices, whole_windows

WINDOW = 20
MER = 3
BUCKET_BYTES = 6_000_000
HEAVY = 3  # a bucket of more than so many times its bytes is split
ALONE = 10  # windows sent one by one take up to so many times the bytes of a run
_SECOND = 0x9FB21C651E98DF25
_NO_ID = 2**63 - 1
_PACKED = "bucket bigint, packed binary, doc_id binary, text_hash binary, start binary, known binary"
_SPANS = "doc_id bigint, text_hash bigint, start bigint, end bigint"


def not_first(words: np.ndarray, rank: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which valid windows equal a valid window of smaller rank, by 128-bit fingerprints."""
    out, at = np.zeros(len(valid), dtype=bool), np.flatnonzero(valid)
    one = hash_windows(words, WINDOW)[at]
    order = np.argsort(one)
    one = one[order]
    same = one[1:] == one[:-1]
    if not same.any():
        return out
    shared = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    at, one = at[order[shared]], one[shared]
    del order, same, shared
    two = hash_windows(words, WINDOW, _SECOND)[at]
    new = one[1:] != one[:-1]
    if np.any(~new & (two[1:] != two[:-1])):
        order = np.lexsort((two, one))
        at, one, two = at[order], one[order], two[order]
        new = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    first = np.flatnonzero(np.concatenate(([True], new)))
    ranks = rank[at]
    out[at] = ranks != np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(at))))
    return out


def _least_mers(words: np.ndarray) -> np.ndarray:
    """The minimiser of every window."""
    least, width, span = hash_windows(words, MER), 1, WINDOW - MER + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


@dataclass
class Slice:
    """The different documents of a slice, their words, and for every window its minimiser and whether it is settled."""

    ids: np.ndarray
    hashes: np.ndarray
    found: Words
    words: np.ndarray
    owner: np.ndarray
    repeated: np.ndarray
    open_: np.ndarray
    key: np.ndarray

    def runs(self, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last word of each run of open windows with one minimiser and one bucket."""
        key, owner, open_ = self.key, self.owner, self.open_
        begins = open_ & np.concatenate(([True], ~open_[:-1] | (key[1:] != key[:-1]) | (home[1:] != home[:-1])
                                         | (owner[1:len(key)] != owner[:len(key) - 1])))
        ends = open_ & np.concatenate((begins[1:] | ~open_[1:], [True]))
        return np.flatnonzero(begins), np.flatnonzero(ends) + WINDOW - 1


def _settle_slice(part: pa.RecordBatch) -> Slice | None:
    """Settle the repeats within a slice; None if it has no whole window."""
    ids = part["doc_id"].fill_null(_NO_ID).to_numpy()
    hashes = part["text_hash"].to_numpy()
    order = np.lexsort((hashes, ids))
    ids, hashes = ids[order], hashes[order]
    new = np.concatenate(([True], (np.diff(ids) != 0) | (np.diff(hashes) != 0)))
    found = split_words(part["text"].take(pa.array(order[new])))
    valid = whole_windows(found, WINDOW)
    if not valid.any():
        return None
    words = found.hashes()
    repeated = not_first(words, np.arange(len(valid)), valid)
    return Slice(ids[new], hashes[new], found, words, found.text_of(), repeated, valid & ~repeated, _least_mers(words))


def _by_slice(batches: Iterator[pa.RecordBatch], send: Callable[[Slice], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``send`` makes of each slice. A slice is let go before the next is read, so only one is in memory."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            settled = _settle_slice(part)
            if settled is not None:
                sent = send(settled)
                del settled
                yield sent
                del sent


def _home(key: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(key) % np.uint64(buckets)).astype(np.int64)


def measure(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The bytes that each slice would send to each bucket."""
    def sizes(part: Slice) -> pa.RecordBatch:
        home = _home(part.key, buckets)
        a, z = part.runs(home)
        to, at = np.unique(home[a], return_inverse=True)
        size = np.bincount(at, part.found.end[z] - part.found.start[a] + 1, len(to))
        return pa.record_batch([pa.array(to), pa.array(size.astype(np.int64))], names=["bucket", "size"])

    return _by_slice(batches, sizes)


def pack(batches: Iterator[pa.RecordBatch], buckets: int, heavy: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack the windows that their slice leaves open by bucket.

    ``heavy`` has a row for each bucket to split, in order: its number, the
    first of the buckets that replace it and how many they are.
    """
    return _by_slice(batches, lambda part: _pack_slice(part, buckets, heavy))


def _pack_slice(part: Slice, buckets: int, heavy: np.ndarray) -> pa.RecordBatch:
    ids, hashes, found, owner = part.ids, part.hashes, part.found, part.owner
    a, z = runs(part.repeated)  # runs stay within a text, whose last words start no whole window
    known = np.stack((ids[owner[a]], hashes[owner[a]], a - found.first[owner[a]],
                      z - found.first[owner[a]] + WINDOW - 1), axis=1).ravel()
    home = _home(part.key, buckets)
    if len(heavy):
        at = np.minimum(np.searchsorted(heavy[:, 0], home), len(heavy) - 1)
        split = np.flatnonzero(heavy[at, 0] == home)
        _, first, count = heavy[at[split]].T
        own = hash_windows(part.words, WINDOW)[split]
        home[split] = first + (own % count.astype(np.uint64)).astype(np.int64)
    a, z = part.runs(home)
    bucket = home[a]
    del home
    order = np.argsort(bucket, kind="stable")
    a, z, bucket = a[order], z[order], bucket[order]
    # Words joined by one space, a line feed after each packed run.
    size = found.end - found.start
    place = np.cumsum(size + 1) - size - 1
    tidy = np.full(size.sum() + len(size), 32, dtype=np.uint8)
    inside = np.ones(len(tidy), dtype=bool)
    inside[place + size] = False
    tidy[inside] = gather(found.data, found.start, found.end)
    del inside
    begin, stop = place[a], place[z] + size[z] + 1
    del place, size
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.array([0])
    squeeze = zstandard.ZstdCompressor(level=3)

    def packed_runs(s: int, e: int) -> bytes:
        text = gather(tidy, begin[s:e], stop[s:e])
        text[np.cumsum(stop[s:e] - begin[s:e]) - 1] = 10
        return squeeze.compress(text.tobytes())

    packed = [packed_runs(s, e) for s, e in zip(cuts[:-1], cuts[1:], strict=True)] or [squeeze.compress(b"")]
    where = (ids[owner[a]].astype("<i8"), hashes[owner[a]].astype("<i4"), (a - found.first[owner[a]]).astype("<i4"))
    return pa.record_batch([
        pa.array(bucket[cuts[:-1]] if len(cuts) > 1 else [0], pa.int64()), pa.array(packed, pa.binary()),
        *(pa.array([squeeze.compress(x[s:e].tobytes()) for s, e in zip(cuts[:-1], cuts[1:], strict=True)] or [squeeze.compress(b"")],
                   pa.binary()) for x in where),
        pa.array([squeeze.compress(known.tobytes())] + [squeeze.compress(b"")] * (len(packed) - 1), pa.binary()),
    ], names=["bucket", "packed", "doc_id", "text_hash", "start", "known"])


def settle(table: pa.Table) -> pa.Table:
    """Sort the windows of one bucket and return the word spans that occur earlier elsewhere."""
    expand = zstandard.ZstdDecompressor()

    def joined(column: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(expand.decompress(x) for x in table[column].to_pylist()), dtype=kind)

    data, ids, hashes, starts = joined("packed", "u1"), joined("doc_id", "<i8"), joined("text_hash", "<i4"), joined("start", "<i4")
    known = joined("known", "<i8").reshape(-1, 4)
    found = find_words(data, np.concatenate(([0], np.flatnonzero(data == 10) + 1)))
    valid = whole_windows(found, WINDOW)
    order = np.lexsort((hashes, ids))
    place = np.zeros(len(ids), dtype=np.int64)
    place[order] = np.cumsum(np.concatenate(([0], (np.diff(ids[order]) != 0) | (np.diff(hashes[order]) != 0)))[:len(ids)])
    owner = found.text_of()[:len(valid)]
    word = np.arange(len(valid)) - found.first[owner] + starts[owner]
    repeated = not_first(found.hashes(), (place[owner] << 32) + word, valid)
    a, z = runs(repeated)
    spans = np.stack((ids[owner[a]], hashes[owner[a]], word[a], word[a] + (z - a) + WINDOW - 1), axis=1)
    spans = np.concatenate((known, spans))
    return pa.table({x: pa.array(spans[:, i], pa.int64()) for i, x in enumerate(("doc_id", "text_hash", "start", "end"))})


def packed_windows(docs: DataFrame) -> DataFrame:
    """The windows of all documents, packed by buckets of bounded size."""
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").cast("bigint").alias("text_hash"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(3 * total // BUCKET_BYTES) + 1
    sizes = keyed.mapInArrow(lambda batches: measure(batches, buckets), "bucket bigint, size bigint")
    large = sizes.groupBy("bucket").agg(F.sum("size").alias("size")).where(F.col("size") > HEAVY * BUCKET_BYTES)
    found = np.array(large.orderBy("bucket").collect(), dtype=np.int64).reshape(-1, 2)
    count = found[:, 1] * ALONE // BUCKET_BYTES + 1
    heavy = np.stack((found[:, 0], buckets + np.cumsum(count) - count, count), axis=1)
    return keyed.mapInArrow(lambda batches: pack(batches, buckets, heavy), _PACKED)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word spans ``start`` to ``end`` (exclusive) that earlier windows of the corpus cover.

    One row per span, keyed by doc_id (the largest bigint for null) and the
    text's hash; spans of one document may overlap.
    """
    return packed_windows(docs).groupBy("bucket").applyInArrow(settle, _SPANS)


def cut_repeats(docs: DataFrame, tidy: bool = True) -> DataFrame:
    """Remove every word that lies in a window found earlier in the corpus.

    Earlier means in a document of smaller doc_id, or further ahead in the same
    one. Windows are judged on the texts as given, not on what is left of them.
    Returns ``row`` (a struct of all columns of ``docs`` but the text),
    ``n_words``, ``n_removed`` and ``text``: the kept words joined by one
    space. With ``tidy=False`` a text that loses nothing stays as it is.

    Null and empty texts give no words and an empty text. A null doc_id sorts
    last. Rows that repeat both doc_id and text are one document and get the
    same result; rows that share only the doc_id are ordered by a hash.
    """
    spans = repeated_spans(docs).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*others).alias("row"), "text", F.hash("text").cast("bigint").alias("text_hash"),
                        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"))
    joined = keyed.join(spans, ["doc_id", "text_hash"], "left").select("row", "text", "spans.start", "spans.end")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = split_words(part["text"])
                steps = np.zeros(len(found.start) + 1, dtype=np.int64)
                for name, sign in (("start", 1), ("end", -1)):
                    lists = part[name]
                    at = np.repeat(found.first[:-1], lists.value_lengths().fill_null(0).to_numpy())
                    np.add.at(steps, at + lists.flatten().to_numpy(), sign)
                gone = np.cumsum(steps)[:-1] > 0
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[found.first])
                texts = part["text"].to_pylist()
                for i in range(len(texts)):
                    if tidy or removed[i]:
                        words = (texts[i] or "").encode().split()
                        if removed[i]:
                            keep = ~gone[found.first[i]: found.first[i + 1]]
                            words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                        texts[i] = b" ".join(words).decode()
                yield pa.record_batch([part["row"], pa.array(found.counts, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(texts, pa.string())], names=["row", "n_words", "n_removed", "text"])

    schema = T.StructType([joined.schema["row"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    return joined.mapInArrow(cut, schema)
