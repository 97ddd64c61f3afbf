"""One entry point per corpus operator: ``job(spark, tables_dir) -> DataFrame``.

Each reads its Parquet table from ``tables_dir``, runs the operator with
production parameters over the whole table, and returns one digest row per
input row (or per piece or neighbour), which is small enough to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.llm import byte_bpe, language_id, language_model, packing, phrases
from mandi.llm import near_duplicates as near
from mandi.llm import near_vectors as linked
from mandi.llm import nearest_vectors as nearest
from mandi.llm import substring_duplicates as substrings
from mandi.llm import personal_data as pii
from mandi.llm import web_archives as archives
from mandi.llm.token_counts import token_count
from mandi.session import new_output_dir
from mandi.sources.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose 3-word shingle sets are 85% alike or more."""
    found = near.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def substring_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier in the corpus."""
    cut = substrings.cut_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; needs TOKENIZER_DIR."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the multilingual ranks and decode it again; needs TOKENIZER_DIR."""
    decoded = byte_bpe.round_trip(read_table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate personal data in every document."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = pii.of_kind(spans, *pii.BASE_KINDS)
    count = [F.size(pii.of_kind(spans, k)).cast("bigint").alias(f"n_{k}") for k in pii.BASE_KINDS]
    return found.select("doc_id", *count, F.sha2(pii.listed(base), 256).alias("base_sha256"), pii.listed(spans).alias("spans"))


def web_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to ZIP-packaged WARC archives in the shared folder and read them back."""
    paths = archives.write_archives(read_table(spark, tables_dir, "pages"), new_output_dir(spark, "web-archives"))
    return archives.read_archives(paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.98 or more."""
    return linked.near_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def _fold(folds: int) -> Column:
    """A document's fold: its id as text, hashed."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out. Needs TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs, _tokenizer_file("byte_bpe_multi_50k.tiktoken"), F.coalesce(_fold(3) != 1, F.lit(False)))
    found = language_id.identify(docs.select("doc_id", "text", (_fold(3) == 1).alias("held_out")), model, with_text=False)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a language model; a fifth of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    scored = language_model.score_texts(docs, docs.where(~held_out), new_output_dir(spark, "language-model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and mark those over 1024; needs TOKENIZER_DIR."""
    size = token_count("text", _tokenizer_file("byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), size.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each language's phrases of two to five words by how strongly their words attract each other."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
