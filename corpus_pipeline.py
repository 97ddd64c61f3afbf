"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame that is written before the next step reads it. All but the
last return the columns of the documents table. The tokenizer files lie in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.llm import language_id, packing, personal_data
from mandi.llm import near_duplicates as near
from mandi.llm import substring_duplicates as substrings
from mandi.session import delete_path, new_output_dir
from mandi.sources.tables import read_table


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, with ``n_chars`` counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, for which no language can be recognised.

    If no document has a ``lang`` to learn from, all others stay all the same.
    """
    model = language_id.fit(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are 80% alike or more."""
    return near.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; documents that lose every word go."""
    cut = substrings.cut_repeats(docs, tidy=False).where((F.col("n_words") == 0) | (F.col("n_removed") < F.col("n_words")))
    return _as_before(cut.select("row.*", "text"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return _as_before(personal_data.redact(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table and return the packed pieces.

    Each stage's result goes to a new folder below the shared folder, and is
    deleted once the next stage has been written.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            delete_path(spark, before)
        before = path
    return docs
