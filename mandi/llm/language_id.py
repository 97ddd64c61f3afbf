"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
a forward pass over its bytes; a text's is the product over its words. The
pieces' probabilities are fitted by expectation maximisation on a bounded
sample of labelled documents. Everything else covers all text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.llm.words import buffers, text_slices

UNKNOWN = "und"
PIECE = 8  # longest piece in bytes
CUT = 32  # longer words, such as whole sentences written without spaces, are taken apart
LEARNED = r".{1,8}"  # parts of longer words to learn from; they have CUT bytes at most
SAMPLE_DOCS = 400  # labelled documents per language, at most
SAMPLE_WORDS = 20_000  # their most frequent words per language, at most
ROUNDS = 4
BYTES_AT_ONCE = 300_000  # of words summed together
SLICE_BYTES = 8_000_000
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def vocabulary(ranks: str) -> np.ndarray:
    """Sorted integer keys (the bytes themselves) of all pieces up to ``PIECE`` bytes in a rank file."""
    with open(ranks, "rb") as lines:
        pieces = {base64.b64decode(x.split()[0]).removeprefix(b" ") for x in lines}
    pieces |= {bytes([i]) for i in range(256)}
    return np.unique(np.array([int.from_bytes(p, "little") for p in pieces if 0 < len(p) <= PIECE], dtype=np.uint64))


def _fitting(words: pa.Array, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Start, end, words and piece numbers of all pieces that fit somewhere, by rising start."""
    offsets, data = buffers(words)
    lanes, size = _lanes(data), np.diff(offsets)
    for start in range(int(size.max(initial=0))):
        for length in range(1, PIECE + 1):
            rows = np.flatnonzero(size >= start + length)
            if not len(rows):
                break
            at, known = _find(lanes[offsets[rows] + start], length, keys)
            yield start, start + length, rows[known], at[known]


def _lanes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one number."""
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))


def _find(lanes: np.ndarray, length: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces made of the first ``length`` bytes, and whether the vocabulary has them."""
    value = lanes & _KEEP[length]
    at = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
    return at, keys[at] == value


def free_parts(word: bytes, keys: np.ndarray) -> list[bytes]:
    """Cut a word wherever no piece of the vocabulary reaches across.

    Every segmentation of the word has a cut there, so its probability is the
    product of its parts' probabilities.
    """
    lanes, change = _lanes(np.frombuffer(word, dtype=np.uint8)), np.zeros(len(word) + 1, dtype=np.int64)
    for length in range(2, min(PIECE, len(word)) + 1):
        at = np.flatnonzero(_find(lanes[: len(word) - length + 1], length, keys)[1])
        change[at + 1] += 1
        change[at + length] -= 1
    cuts = np.flatnonzero(np.cumsum(change) == 0).tolist()
    return [word[a:z] for a, z in zip(cuts, cuts[1:], strict=False)]


@dataclass
class Lattice:
    """Every piece that fits somewhere in a set of words: word, start, end and piece number."""

    size: np.ndarray
    steps: list[tuple[int, int, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, words: pa.Array, keys: np.ndarray) -> Lattice:
        return cls(np.diff(buffers(words)[0]), list(_fitting(words, keys)))

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Per word, position and language: the summed probability of all segmentations up to there."""
        alpha = np.zeros((len(self.size), int(self.size.max(initial=0)) + 1, chance.shape[1]))
        alpha[:, 0] = 1
        for start, end, rows, pieces in self.steps:
            alpha[rows, end] += alpha[rows, start] * chance[pieces]
        return alpha

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, words weighted by ``counts``; for one language."""
        alpha = self.forward(chance)
        beta = np.zeros_like(alpha)
        rows = np.arange(len(self.size))
        beta[rows, self.size] = (counts / alpha[rows, self.size, 0])[:, None]
        uses = np.zeros(len(chance))
        for start, end, some, pieces in reversed(self.steps):
            after = beta[some, end] * chance[pieces]
            beta[some, start] += after
            np.add.at(uses, pieces, (alpha[some, start] * after)[:, 0])
        return uses


@dataclass
class Model:
    """Learned languages and the probability of each vocabulary piece in each of them."""

    languages: list[str]
    keys: np.ndarray
    chance: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Natural log probability of each word in each language, over all its segmentations."""
        size = np.diff(buffers(words)[0])
        out, order, at = np.zeros((len(words), len(self.languages))), np.argsort(-size, kind="stable"), 0
        while at < len(words):
            some = order[at: at + max(1, BYTES_AT_ONCE // max(1, size[order[at]]))]
            out[some] = self._log_forward(words.take(pa.array(some)), size[some])
            at += len(some)
        return out

    def _log_forward(self, words: pa.Array, size: np.ndarray) -> np.ndarray:
        """The forward sums of words of any length, scaled on the way so that they don't vanish."""
        alpha = np.zeros((len(size), int(size.max(initial=0)) + PIECE + 1, len(self.languages)))
        alpha[:, 0] = 1
        scale, scaled = np.zeros((len(size), len(self.languages))), 0
        for start, end, rows, pieces in _fitting(words, self.keys):
            if start >= scaled + 2 * PIECE:  # no sum reaches further than one piece ahead
                largest = alpha[:, start: start + PIECE].max(axis=1)
                largest[largest == 0] = 1  # the word has ended
                alpha[:, start: start + PIECE] /= largest[:, None]
                scale[size >= start] += np.log(largest[size >= start])
                scaled = start
            alpha[rows, end] += alpha[rows, start] * self.chance[pieces]
        return np.log(alpha[np.arange(len(size)), size]) + scale

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
        coded = words.flatten().dictionary_encode()
        letters = pc.utf8_lower(pc.replace_substring_regex(coded.dictionary, r"[^\p{L}]+", ""))
        sizes = pc.binary_length(letters).to_numpy()
        scores = np.zeros((len(letters), len(self.languages)))
        short = np.flatnonzero((sizes > 0) & (sizes <= CUT))
        scores[short] = self.word_scores(letters.take(pa.array(short)))
        long = np.flatnonzero(sizes > CUT)
        parts = [free_parts(w.encode(), self.keys) for w in letters.take(pa.array(long)).to_pylist()]
        every = pa.array([p for word in parts for p in word], pa.binary()).dictionary_encode()
        np.add.at(scores, np.repeat(long, [len(p) for p in parts]), self.word_scores(every.dictionary)[every.indices.to_numpy()])
        codes = coded.indices.to_numpy()
        total = np.stack([np.bincount(owner, scores[codes, k], len(texts)) for k in range(len(self.languages))], axis=1)
        any_letter = np.bincount(owner, sizes[codes] > 0, len(texts)) > 0
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return ([self.languages[k] if known else UNKNOWN for k, known in zip(best, any_letter, strict=True)],
                np.where(any_letter, share, 0.0))


def _sample(docs: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of the ``SAMPLE_DOCS`` different texts of least hash in each language.

    A hash's level is the number of bits in its distance from the least one,
    so each level has about twice the texts of the one before. Only the lowest
    levels that hold enough texts are ranked: about twice the sample at most,
    however many documents there are.
    """
    texts = docs.select("lang", "text", F.xxhash64("text").alias("at"))
    level = F.length(F.bin(F.col("at").bitwiseXOR(F.lit(-2**63))))
    different = texts.select("lang", "at").distinct().withColumn("level", level)
    below = F.sum("count").over(Window.partitionBy("lang").orderBy("level")) - F.col("count")
    levels = different.groupBy("lang", "level").count().withColumn("below", below).where(F.col("below") < SAMPLE_DOCS)
    pick = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    picked = (different.join(F.broadcast(levels.select("lang", "level")), ["lang", "level"])
              .withColumn("pick", pick).where(F.col("pick") <= SAMPLE_DOCS).select("lang", "at"))
    return texts.join(F.broadcast(picked), ["lang", "at"]).groupBy("lang", "at").agg(F.min("text").alias("text"))


def fit(docs: DataFrame, ranks: str, learn: Column) -> Model:
    """Fit piece probabilities to the ``text`` and ``lang`` of documents where ``learn`` holds.

    Learns from at most ``SAMPLE_DOCS`` different texts per language, those of
    least hash, and their ``SAMPLE_WORDS`` most frequent words. Words of more
    than ``CUT`` bytes, as in languages written without spaces, count as
    several of eight letters.
    ``ranks`` is the rank file whose tokens are the pieces.
    """
    sample = _sample(docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    words = F.split(F.lower("text"), r"[\x20\x09-\x0D]+")
    often = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    letters = (sample.select("lang", F.explode(words).alias("word"))
               .withColumn("word", F.regexp_replace("word", r"[^\p{L}]+", "")).where("word <> ''"))
    parts = F.when(F.octet_length("word") <= CUT, F.array("word")).otherwise(F.regexp_extract_all("word", F.lit(LEARNED), F.lit(0)))
    counted = (letters.select("lang", F.explode(parts).alias("word"))
               .groupBy("lang", "word").count().withColumn("often", often).where(F.col("often") <= SAMPLE_WORDS))
    table = counted.select("lang", "word", "count").toArrow()
    keys = vocabulary(ranks)
    languages = sorted(set(table["lang"].to_pylist()))
    chance = np.empty((len(keys), len(languages)))
    for k, language in enumerate(languages):
        own = table.filter(pc.equal(table["lang"], language)).combine_chunks()
        lattice, counts = Lattice.of(own["word"].combine_chunks(), keys), own["count"].to_numpy()
        one = np.full((len(keys), 1), 1 / len(keys))
        for _ in range(ROUNDS):
            uses = lattice.expected(one, counts) + 0.05
            one = (uses / uses.sum())[:, None]
        chance[:, k] = one[:, 0]
    return Model(languages, keys, chance)


def identify(docs: DataFrame, model: Model, with_text: bool = True) -> DataFrame:
    """Predict the language of each ``text``; no other column is looked at.

    Returns ``row`` (a struct of all columns of ``docs``, the text only if
    asked for), ``lang_pred`` and ``score`` (0 to 1). A null text or one without a letter is ``und`` with
    score 0, and so is every text if the model knows no language.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if with_text:  # it travels once, inside the row
                batch = pa.record_batch([batch["row"], pc.struct_field(batch["row"], "text")], names=["row", "text"])
            for part in text_slices(batch, "text", SLICE_BYTES):
                names, scores = (model.predict(part["text"]) if model.languages
                                 else ([UNKNOWN] * part.num_rows, np.zeros(part.num_rows)))
                yield pa.record_batch([part["row"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                      names=["row", "lang_pred", "score"])

    kept = [c for c in docs.columns if c != "text" or with_text]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), *([] if with_text else ["text"]))
    return rows.mapInArrow(label, T.StructType([
        rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
