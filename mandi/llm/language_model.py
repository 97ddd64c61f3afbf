"""Scoring of texts by a word-pair model kept as an Elias-Fano trie.

The first level holds every training word with its count. The second holds,
below each word, the words that followed it, with quantised smoothed
probabilities. Both are cut into shards by fingerprint. Tasks build the
shards as files in the shared folder and map them into memory to score.

A word's own probability is its discounted relative frequency; the discounts
together go to unseen words. After a word ``a`` it is
``(count(a, b) + PRIOR * p(b)) / (count(a) + PRIOR)``. The end of a text is a
token, and also what the first word follows.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.llm.elias_fano import Increasing
from mandi.llm.words import mix, split_words, text_slices

END = np.uint64(0x5BD1E9955BD1E995)
DISCOUNT = 0.5
PRIOR = 50.0
STEP = 0.001  # of a quantised log10 probability
SHARD_BYTES = 32_000_000
SLICE_BYTES = 16_000_000
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays to one file: a line that lists them, then their bytes, each 8-byte aligned."""
    at, listed = 0, {}
    for name, array in arrays.items():
        listed[name] = (array.dtype.str, at, len(array))
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(listed).encode()
    store, name = _open(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as out:
        out.write(head + b" " * (-(len(head) + 1) % 8) + b"\n")
        for array in arrays.values():
            out.write(np.ascontiguousarray(array).tobytes() + bytes(-array.nbytes % 8))


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory where the file system allows it, else read."""
    store, name = _open(path)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(name, dtype=np.uint8, mode="r")
    else:
        with store.open_input_file(name) as file:
            data = np.frombuffer(file.read(), dtype=np.uint8)
    start = int(np.flatnonzero(data[:65_536] == 10)[0]) + 1
    return {k: np.frombuffer(data, dtype=kind, count=n, offset=start + at)
            for k, (kind, at, n) in json.loads(data[:start].tobytes()).items()}


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all tokens, an end after each text, and each text's first token."""
    found = split_words(texts, lower=True)
    return np.insert(found.hashes(), found.first[1:], END), found.first + np.arange(len(found.first))


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each fingerprint; grows with the fingerprint."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _context(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The node that holds ``word`` after ``before``: one of eight, so that no word's followers fill a shard."""
    return mix(before + ((word >> np.uint64(61)) + np.uint64(1)) * _SALT)


def _counts(docs: DataFrame, shards: int, pairs: bool) -> DataFrame:
    """Counts of words, or of neighbouring words, added up per slice of text and packed by shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words, _ = _tokens(part["text"])
                before = np.concatenate(([END], words[:-1]))
                key = mix(before * _SALT + words) if pairs else words
                _, first, times = np.unique(key, return_index=True, return_counts=True)
                shard = _shard(_context(before[first], words[first]) if pairs else words[first], shards)
                order = np.lexsort((before[first], shard)) if pairs else np.arange(len(first))
                first, times, shard = first[order], times[order], shard[order]
                cuts = np.searchsorted(shard, np.arange(shards + 1))
                some = np.flatnonzero(np.diff(cuts))
                columns = [words[first], times.astype(np.uint32), *([before[first]] if pairs else [])]
                yield pa.record_batch([pa.array(some, pa.int64()), *(
                    pa.array([squeeze.compress(c[cuts[i]: cuts[i + 1]].tobytes()) for i in some], pa.binary())
                    for c in columns)], names=["shard", "word", "times", *(["before"] if pairs else [])])

    extra = ", before binary" if pairs else ""
    return docs.select("text").mapInArrow(count, f"shard bigint, word binary, times binary{extra}")


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    expand = zstandard.ZstdDecompressor()
    return np.frombuffer(b"".join(expand.decompress(x) for x in table[column].to_pylist()), dtype=kind)


def _summed(key: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands, in order of keys, and its total."""
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order][:1]))
    return order[first], np.add.reduceat(times[order].astype(np.int64), first)


class Words:
    """The first level of the trie, over all its shards."""

    def __init__(self, folder: str, shards: tuple[int, ...], total: int, distinct: int) -> None:
        self.count, self.total, self.distinct = max(shards, default=0) + 1, total, distinct
        self.files = {i: map_arrays(f"{folder}/words-{i}") for i in shards}

    def counts(self, words: np.ndarray, shards: int) -> np.ndarray:
        """Training count of each of these sorted fingerprints."""
        out = np.zeros(len(words), dtype=np.int64)
        cuts = np.searchsorted(_shard(words, shards), np.arange(shards + 1))
        for i, arrays in self.files.items():
            at = slice(cuts[i], cuts[i + 1])
            found = Increasing(arrays, "key").find(words[at])
            out[at] = np.where(found >= 0, arrays["count"][found], 0)
        return out

    def log_chance(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of a word by its training count; all unseen words are one."""
        if not self.total:
            return np.zeros(len(counts))
        unseen = DISCOUNT * self.distinct / self.total
        return np.log10(np.where(counts > 0, (counts - DISCOUNT) / self.total, unseen))


@lru_cache(maxsize=1)
def _words(folder: str, shards: tuple[int, ...], total: int, distinct: int) -> Words:
    return Words(folder, shards, total, distinct)


@lru_cache(maxsize=1)
def _pairs(folder: str, shards: tuple[int, ...]) -> dict[int, dict[str, np.ndarray]]:
    return {i: map_arrays(f"{folder}/pairs-{i}") for i in shards}


def _build(counted: DataFrame, save: Callable[[pa.Table], dict[str, np.ndarray]], folder: str, level: str) -> list:
    """Let one task per shard write its file; returns shard, tokens and distinct entries of each."""
    def build(table: pa.Table) -> pa.Table:
        shard, arrays = table["shard"][0].as_py(), save(table)
        total, distinct = int(arrays.pop("total")[0]), len(arrays["count" if level == "words" else "chance"])
        # A retried task writes a file of its own first, so readers never see half a file.
        path, draft = f"{folder}/{level}-{shard}", f"{folder}/draft-{uuid.uuid4().hex}"
        save_arrays(draft, arrays)
        store, name = _open(draft)
        store.move(name, _open(path)[1])
        return pa.table({"shard": [shard], "total": [total], "distinct": [distinct]})

    return counted.groupBy("shard").applyInArrow(build, "shard bigint, total bigint, distinct bigint").collect()


def score_texts(docs: DataFrame, training: DataFrame, folder: str, prior: float = PRIOR) -> DataFrame:
    """Score every ``text`` of ``docs`` by a model of the texts in ``training``.

    ``folder`` is a new folder in storage that all executors share; the trie
    is written there. Words are runs without white space, A-Z in lower case;
    each text has one end token more. Returns ``doc_id, n_tokens, n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by single words with 0.5 added to each count) and ``score``
    (log10 probability by the model). A null or empty text is its end alone.
    Without training texts every score is 0. Words are told apart by 64-bit
    fingerprints. Other columns are ignored, and repeated rows are scored each.
    """
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1

    def save_words(table: pa.Table) -> dict[str, np.ndarray]:
        words, times = _joined(table, "word", "<u8"), _joined(table, "times", "<u4")
        first, times = _summed(words, times)
        return Increasing.encode(words[first], "key") | {"count": times, "total": times.sum(keepdims=True)}

    built = _build(_counts(training, shards, pairs=False), save_words, folder, "words")
    level = (folder, tuple(sorted(r.shard for r in built)), sum(r.total for r in built), sum(r.distinct for r in built))

    def save_pairs(table: pa.Table) -> dict[str, np.ndarray]:
        word, before, times = (_joined(table, c, k) for c, k in (("word", "<u8"), ("before", "<u8"), ("times", "<u4")))
        first, times = _summed(mix(before * _SALT + word), times)
        word, before = word[first], before[first]
        context, place = np.unique(_context(before, word), return_inverse=True)
        follows = word >> np.uint64(29) & np.uint64(0xFFFFFFFF)
        order = np.lexsort((follows, place))
        word, before, times, place, follows = (x[order] for x in (word, before, times, place, follows))
        known = _words(*level)
        distinct, at = np.unique(np.concatenate((word, before)), return_inverse=True)
        counts = known.counts(distinct, shards)[at]
        own = 10 ** known.log_chance(counts[:len(word)])
        chance = np.log10((times + prior * own) / (counts[len(word):] + prior))
        return (Increasing.encode(context, "context")
                | Increasing.encode(np.searchsorted(place, np.arange(len(context) + 1)), "pointer")
                | Increasing.encode((place.astype(np.uint64) << np.uint64(32)) + follows, "follows")
                | {"chance": np.minimum(np.round(-chance / STEP), 65_535).astype(np.uint16), "total": times.sum(keepdims=True)})

    pairs = tuple(sorted(r.shard for r in _build(_counts(training, shards, pairs=True), save_pairs, folder, "pairs")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, below = _words(*level), _pairs(folder, pairs)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words, first = _tokens(part["text"])
                distinct, at = np.unique(words, return_inverse=True)
                counts = known.counts(distinct, shards)
                own, counts = known.log_chance(counts)[at], counts[at]
                before, before_count = np.concatenate(([END], words[:-1])), np.concatenate((known.counts(np.array([END]), shards), counts[:-1]))
                scores = own + np.log10(prior / (before_count + prior))
                ask = np.flatnonzero((counts > 0) & (before_count > 0))
                node = _context(before[ask], words[ask])
                order = np.argsort(node)
                ask, node = ask[order], node[order]
                cuts = np.searchsorted(_shard(node, shards), np.arange(shards + 1))
                for i, arrays in below.items():
                    some, nodes = ask[cuts[i]: cuts[i + 1]], node[cuts[i]: cuts[i + 1]]
                    parent = Increasing(arrays, "context").find(nodes)
                    some, parent = some[parent >= 0], parent[parent >= 0]
                    if not len(some):
                        continue
                    pointer = Increasing(arrays, "pointer")
                    value = (parent.astype(np.uint64) << np.uint64(32)) + (words[some] >> np.uint64(29) & np.uint64(0xFFFFFFFF))
                    found = Increasing(arrays, "follows").find(
                        value, pointer.get(parent).astype(np.int64), pointer.get(parent + 1).astype(np.int64))
                    some, found = some[found >= 0], found[found >= 0]
                    scores[some] = arrays["chance"][found] * -STEP
                base = np.log10((counts + 0.5) / (known.total + 0.5 * (known.distinct + 1)))
                yield pa.record_batch([
                    part["doc_id"], pa.array(np.diff(first), pa.int64()), pa.array(np.add.reduceat(counts > 0, first[:-1], dtype=np.int64)),
                    pa.array(np.full(part.num_rows, known.total), pa.int64()), pa.array(np.add.reduceat(base, first[:-1])),
                    pa.array(np.add.reduceat(scores, first[:-1]))],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
