"""Collocations: phrases whose words meet more often than their parts suggest.

Texts become shards of word ids. A shard's index is its Burrows-Wheeler
transform (the word before each suffix, with suffixes sorted by as many words
as the longest phrase has). Every phrase is an interval of it. Going from all
intervals of one length to the next takes one gather, and tells for each
phrase which phrase it is without its first word and without its last.

A phrase that is frequent in the corpus consists of frequent word pairs. So
the shards first add up their pairs, and each learns which of its own are
frequent; then only phrases made of these are counted, as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandi.llm.words import buffers, find_words, hash_spans, mix, text_slices
from mandi.session import materialize

SLICE_BYTES = 16_000_000
BUCKET_BYTES = 16_000_000  # of text whose pairs one task adds up, about
PARTS = 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS = np.zeros(256, dtype=bool)  # characters that end a piece: . , ; : ! ? and line ends
_ENDS[[46, 44, 59, 58, 33, 63, 10, 11, 12, 13]] = True
_LOWER[_ENDS] = 10

# An index row has a language and its words; a row of pairs has a bucket instead.
_SHARD = "shard bigint, bucket bigint, lang string, words binary, data binary"


class PhraseIndex:
    """Phrases of a sequence of ids as intervals of its Burrows-Wheeler transform; id 0 parts the pieces."""

    def __init__(self, before: np.ndarray) -> None:
        self.before = before
        self.rest = np.argsort(before, kind="stable")  # where the suffix stands that follows a suffix's first word
        self.first = before[self.rest]

    @classmethod
    def of(cls, ids: np.ndarray, longest: int) -> PhraseIndex:
        """Sort all suffixes by ``longest`` words, doubling the sorted length."""
        rank, length = ids.astype(np.int64), 1
        while length < longest:
            step = min(length, longest - length)
            rank = rank * (rank.max() + 1) + np.roll(rank, -step)
            length += step
            if length < longest:
                rank = np.unique(rank, return_inverse=True)[1]
        return cls(np.roll(ids, 1)[np.argsort(rank)])

    def words(self) -> np.ndarray:
        """For every suffix the number of the one-word phrase it begins with; -1 for none."""
        return np.cumsum(np.diff(self.first, prepend=0) != 0) - 1

    def longer(self, phrase: np.ndarray) -> np.ndarray:
        """The same for phrases of one word more, if both phrases of ``phrase`` inside them are numbered."""
        rest = phrase[self.rest]
        whole = (rest >= 0) & (phrase >= 0)
        new = whole & ((np.diff(rest, prepend=-1) != 0) | (np.diff(self.first, prepend=-1) != 0))
        return np.where(whole, np.cumsum(new) - 1, -1)

    def spelt(self, phrase: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The word ids of each numbered phrase, one row each, and how often it occurs."""
        inside = np.flatnonzero(phrase >= 0)
        number = phrase[inside]
        at = inside[np.flatnonzero(np.diff(number, prepend=-1))]
        ids = np.empty((len(at), length), dtype=np.int64)
        for i in range(length):
            ids[:, i] = self.first[at]
            at = self.rest[at]
        return ids, np.bincount(number, minlength=len(ids))


def _pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Word ids from 1, with 0 before every piece, and the words."""
    offsets, data = buffers(texts)
    data = _LOWER[data]
    found = find_words(data, offsets)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[found.start] += 1
    inside[found.end] -= 1
    size = found.end - found.start
    place = np.concatenate(([0], np.cumsum(size)))
    spelt = pa.LargeStringArray.from_buffers(
        len(size), pa.py_buffer(place), pa.py_buffer(data[np.cumsum(inside[:-1], dtype=np.int8) > 0])).dictionary_encode()
    line = np.cumsum(data == 10)[found.start] + found.text_of()  # rises between pieces and between texts
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    ids = np.insert(spelt.indices.to_numpy().astype(np.int32) + 1, starts, 0)
    return ids, spelt.dictionary


def _pair_keys(ids: np.ndarray, words: pa.Array) -> np.ndarray:
    """A 64-bit fingerprint of each pair of words. Equal ones only let a rare pair pass for a frequent one."""
    at, data = buffers(words)
    names = hash_spans(data, at[:-1], at[1:])
    return mix(names[ids[:, 0] - 1] * np.uint64(0x9E3779B97F4A7C15) + names[ids[:, 1] - 1])


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(values.tobytes())


def _expand(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=kind)


def _index(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Index each language of each slice, and send its word pairs and their counts to their buckets."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            for lang in part["lang"].unique().to_pylist():
                ids, words = _pieces(part["text"].filter(pc.equal(part["lang"], lang)))
                if not len(ids):
                    continue
                index = PhraseIndex.of(ids, longest)
                pairs, counts = index.spelt(index.longer(index.words()), 2)
                keys = _pair_keys(pairs, words)
                bucket = (keys >> np.uint64(32)).astype(np.int64) % buckets
                order = np.lexsort((keys, bucket))
                keys, counts, bucket = keys[order], counts[order], bucket[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(keys) else np.zeros(1, np.int64)
                spelt = zstandard.ZstdCompressor(level=3).compress("\n".join(words.to_pylist()).encode())
                rows = [(shard, None, lang, spelt, _squeeze(index.before.astype("<i4")))]
                rows += [(shard, int(bucket[a]), None, _squeeze(keys[a:z].astype("<u8")), _squeeze(counts[a:z].astype("<i4")))
                         for a, z in zip(cuts[:-1], cuts[1:], strict=True)]
                yield _batch(rows)
                shard += 1


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                           names=[x.split()[0] for x in _SHARD.split(", ")])


def _frequent(table: pa.Table, least: int) -> pa.Table:
    """Add up the pairs of a bucket over all shards, and tell each shard which of its own are frequent."""
    keys = [_expand(x, "<u8") for x in table["words"].to_pylist()]
    counts = np.concatenate([_expand(x, "<i4") for x in table["data"].to_pylist()]).astype(np.int64)
    every, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(every), dtype=np.int64)
    np.add.at(total, at, counts)
    frequent = np.split(total[at] >= least, np.cumsum([len(k) for k in keys])[:-1])
    rows = [(shard, 0, None, _squeeze(k[f]), b"") for shard, k, f in zip(table["shard"].to_pylist(), keys, frequent, strict=True) if f.any()]
    return pa.Table.from_batches([_batch(rows)] if rows else [], schema=_batch([(0, 0, None, b"", b"")]).schema)


def _count(table: pa.Table, longest: int) -> pa.Table:
    """Count a shard's words, and its phrases made of frequent pairs, as text."""
    is_index = pc.is_valid(table["lang"])
    (own,) = table.filter(is_index).to_pylist()
    frequent = np.concatenate([np.zeros(0, "<u8"), *(_expand(x, "<u8") for x in table.filter(pc.invert(is_index))["words"].to_pylist())])
    words = pa.array(zstandard.ZstdDecompressor().decompress(own["words"]).decode().split("\n"), pa.large_string())
    index = PhraseIndex(_expand(own["data"], "<i4"))
    phrase, parts = index.words(), []
    for length in range(1, longest + 1):
        if length > 1:
            phrase = index.longer(phrase)
        ids, counts = index.spelt(phrase, length)
        if length == 2:
            known = np.isin(_pair_keys(ids, words), frequent)
            phrase = np.where((phrase >= 0) & known[phrase], phrase, -1)
            ids, counts = ids[known], counts[known]
        if not len(ids):
            break
        spelt = pc.binary_join_element_wise(*(words.take(pa.array(ids[:, i] - 1)) for i in range(length)), pa.scalar(" ", pa.large_string()))
        parts.append(pa.table({"lang": pa.array([own["lang"]] * len(ids), pa.string()), "phrase": spelt.cast(pa.string()),
                               "size": pa.array(np.full(len(ids), length, np.int32)), "n": pa.array(counts.astype(np.int64))}))
    return pa.concat_tables(parts)


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """How often phrases of up to ``longest`` words occur in each language.

    Returns ``lang, phrase, size, n`` for the phrases that occur ``least``
    times or more, and ``lang, words`` with each language's number of words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    shards = materialize(texts.mapInArrow(lambda batches: _index(batches, longest, buckets), _SHARD))
    frequent = (shards.where("bucket is not null").repartition(buckets, "bucket").groupBy("bucket")
                .applyInArrow(lambda t: _frequent(t, least), _SHARD))
    index = shards.where("bucket is null")
    counted = (index.unionByName(frequent).repartition(max(1, index.count()), "shard").groupBy("shard")
               .applyInArrow(lambda t: _count(t, longest), "lang string, phrase string, size int, n bigint"))
    total = materialize(counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")))
    return total.where(F.col("n") >= least), total.where("size = 1").groupBy("lang").agg(F.sum("n").alias("words"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to ``longest`` words.

    Reads ``text`` and ``lang`` (null: ``und``). A-Z count as a-z, a phrase
    ends at ``. , ; : ! ?`` and line ends, and words are parted by spaces and
    tabs. A phrase that occurs ``least`` times or more is cut in two where its
    score is least: 1000 * a * n / (l * r), rounded down, for its own count a,
    its parts' counts l and r and the language's n words. Phrases that occur
    only inside one longer such phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by falling score, then
    a, then rising phrase. Null and empty texts have no words; repeated rows
    count each time; other columns are ignored.
    """
    counts, words = phrase_counts(docs, least, longest)
    phrases = counts.where("size > 1")
    # Inside a longer phrase of equal count lies one word less at either end, with that count too.
    inner = phrases.where("size > 2").selectExpr(
        "lang", "n as a", "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) as phrase")
    own = phrases.withColumnRenamed("n", "a").join(inner, ["lang", "phrase", "a"], "left_anti")
    cut = own.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).selectExpr(
        "*", "substring_index(phrase, ' ', k) as left", "substring_index(phrase, ' ', k - size) as right")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cut = cut.join(words.withColumnRenamed("words", "n"), "lang").withColumn("score", F.expr(
        "(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    least_cut = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    # A language's phrases are ranked in parts first, so one task sees no more than each part's best.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = (least_cut.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
