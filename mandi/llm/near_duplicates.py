"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles, a fingerprint of that set and
   banded MinHash values. Texts with equal sets are one *node* from here on,
   so thousands of exact copies cost one comparison partner.
2. Nodes that agree on a whole band are candidates. Their groups are closed
   over all bands, so each candidate's text travels to one task and no pair is
   ever a row. A group too large for a task is cut into blocks, and every pair
   of blocks meets in a task of its own.
3. Inside a task, signatures are compared a batch at a time. After each batch
   the posterior probability that the similarity still reaches the threshold
   decides whether a pair is dropped (``miss`` bounds the chance to drop a
   true pair). Survivors are confirmed on their full shingle sets. Pairs that
   are already connected are skipped, since only components are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.llm.graph import connected_components
from mandi.llm.words import hash_windows, mix, split_words, text_slices
from mandi.session import materialize

HASHES = 128
BATCH = 32
TASK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = (_RANDOM.integers(0, 2**31, HASHES) * 2 + 1).astype(np.uint32)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES).astype(np.uint32)


def band_rows(percent: int, miss: float = 1e-4) -> int:
    """The most MinHash values per band at which a pair just at the threshold is missed with
    probability ``miss`` at most."""
    s = percent / 100
    return max([r for r in range(1, 33) if (1 - s**r) ** (HASHES // r) <= miss], default=1)


def least_matches(percent: int, miss: float) -> list[int]:
    """For each signature prefix of whole batches, the fewest matches with which a pair stays.

    With a uniform prior, the similarity after ``m`` of ``n`` matches follows
    Beta(m + 1, n - m + 1); its upper tail at the threshold is a binomial sum.
    """
    t = percent / 100
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = (1 - t) ** (n + 1), 0
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text, A-Z in lower case.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    found = split_words(texts, lower=True)
    hashes = found.hashes()
    runs = hash_windows(hashes, words)
    out = []
    for a, z in zip(found.first[:-1], found.first[1:], strict=True):
        if z - a >= words:
            out.append(np.unique(runs[a: z - words + 1]))
        else:
            out.append(hash_windows(hashes[a:z], int(z - a)) if z > a else hashes[:0])
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty shingle set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    return np.min([(values[i: i + 2048] * _FACTORS + _SHIFTS).min(axis=0)
                   for i in range(0, len(values), 2048)], axis=0)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit value per signature and band; equal values mean the whole band agrees."""
    bands = HASHES // rows
    cut = signatures[:, : bands * rows].reshape(len(signatures), bands, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), cut.shape[:2])
    for i in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, i])
    return key


def set_fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a shingle set."""
    total = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles), len(shingles)],
                     dtype=np.uint64)
    return int(hash_windows(mix(total), 3).view(np.int64)[0])


def sketches(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, bands`` of each document; texts without words have
    neither node nor bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(np.array([signature(s) for s in full]), rows).view(np.int64)
                            if full else ())
                yield pa.record_batch([
                    part.column("doc_id"), part.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], names=["doc_id", "text_hash", "n_shingles", "node", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, bands array<bigint>")


def confirmed_links(nodes: np.ndarray, texts: pa.Array, words: int, percent: int, rows: int,
                    miss: float) -> list[tuple[int, int]]:
    """Links that connect all similar texts among these: each joins two parts not yet connected."""
    nodes, first = np.unique(nodes, return_index=True)
    sets = shingle_sets(texts.take(pa.array(first)), words)
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    bounds = least_matches(percent, miss)
    part = np.arange(len(nodes))
    refused: set[tuple[int, int]] = set()
    links = []
    for band in band_keys(signatures, rows).T:
        order = np.argsort(band, kind="stable")
        edges = np.flatnonzero(np.diff(band[order])) + 1
        for members in np.split(order, edges):
            for i in range(len(members) - 1):
                one, rest = members[i], members[i + 1:]
                rest = rest[part[rest] != part[one]]
                small, large = np.minimum(sizes[rest], sizes[one]), np.maximum(sizes[rest], sizes[one])
                rest = rest[100 * small >= percent * large]
                matches = np.zeros(len(rest), dtype=int)
                for k, least in enumerate(bounds):
                    at = slice(k * BATCH, (k + 1) * BATCH)
                    matches += (signatures[rest, at] == signatures[one, at]).sum(axis=1)
                    rest, matches = rest[matches >= least], matches[matches >= least]
                for other in rest[np.argsort(-matches, kind="stable")]:
                    pair = (min(one, other), max(one, other))
                    if part[one] == part[other] or pair in refused:
                        continue
                    both = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                    if 100 * both >= percent * (sizes[one] + sizes[other] - both):
                        part[part == part[other]] = part[one]
                        links.append((int(nodes[one]), int(nodes[other])))
                    else:
                        refused.add(pair)
    return links


def _links(docs: DataFrame, members: DataFrame, words: int, percent: int, rows: int,
           miss: float) -> DataFrame:
    """Compare the texts of each candidate group; returns links ``a, b`` between nodes.

    Groups go to bins of about ``TASK_SHINGLES`` shingles. A larger group is
    cut into blocks by a hash of the node, and each pair of blocks is a bin.
    """
    members = members.select("node", "component", "n_shingles", "at.*")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bins = int(total // TASK_SHINGLES) + 1
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    placed = (
        members.join(sizes.select("component", F.ceil(F.col("size") / TASK_SHINGLES).alias("blocks")), "component")
        .withColumn("block", block).withColumn("other", other)
        .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
                    .otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))))
        .select("node", "bin", F.col("doc_id").alias("at_id"), F.col("text_hash").alias("at_hash")))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    found = texts.join(placed, F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("text_hash") == F.col("at_hash")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        links = confirmed_links(table["node"].to_numpy(), table["text"].combine_chunks(), words, percent, rows, miss)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return found.select("bin", "node", "text").groupBy("bin").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``doc_id, text_hash, n_shingles, node, part, component_id, kept`` per
    row of ``docs`` (columns ``doc_id`` and ``text`` are read, others are
    ignored). ``component_id`` is the smallest doc_id that can be reached over
    links, the document's own included, and ``kept`` says that it is the
    document's own. ``node`` is equal for equal shingle sets, ``part`` within a group. Null and empty
    texts and texts without words have no shingles, no node, and link with
    nothing. Rows with a null doc_id take part; they are kept only where no
    linked row has an id.
    """
    rows = band_rows(percent)
    found = materialize(sketches(docs, words, rows))
    nodes = found.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("at"), F.first("bands").alias("bands"),
        F.first("n_shingles").alias("n_shingles"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    met = (banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z"))
           .where("a <> z").select("band", "a"))
    groups = connected_components(banded.join(met, "band").select("a", F.col("node").alias("b")))
    members = groups.union(groups.select("component", "component").distinct())
    links = _links(docs, nodes.join(members, "node"), words, percent, rows, miss)
    parts = connected_components(links).withColumnRenamed("component", "part")
    labelled = found.drop("bands").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    least = labelled.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "part", "left").select(
        "doc_id", "text_hash", "n_shingles", "node", "part",
        F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Keep one row of each group that ``near_duplicates`` finds, with all columns of ``docs``.

    The row with the smallest doc_id stays. Documents without words stay all,
    but a row that repeats both doc_id and text of another is dropped.
    """
    found = near_duplicates(docs, words, percent, miss)
    grouped = found.where("node is not null").groupBy("part").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("at")).select("at.*")
    alone = found.where("node is null").select("doc_id", "text_hash").distinct()
    keys = grouped.union(alone).select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"))
    marked = docs.withColumn("_row_hash", F.xxhash64("text"))
    return (marked.join(keys, F.col("doc_id").cast("bigint").eqNullSafe(F.col("_kept_id"))
                        & (F.col("_row_hash") == F.col("_kept_hash")), "left_semi")
            .dropDuplicates(["doc_id", "_row_hash"]).drop("_row_hash"))
