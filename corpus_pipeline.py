"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps. All but the
last return the columns they were given. The result of each stage is stored before the next
one starts, so that a lost executor costs a task and not the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import exact_dedup, language_id, packing, pii, simhash
from touchline.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in none of the languages of the labelled documents.

    Texts without a letter and NULL texts go too. If no document has a language, nothing can
    be told apart and all of them stay.
    """
    models = language_id.fit_on_sample(docs)
    if not models.languages:
        return docs
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return language_id.identify(rows, models).where("language.accepted").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts whose three-word SimHash links them within two bits, keep the smallest id."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts and update their lengths."""
    clean = pii.redact_documents(docs, pii.fit_on_sample(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-level training sequences that hold all texts, and which documents are where in them."""
    return packing.pack_documents(docs.select("doc_id", F.encode("text", "UTF-8").alias("tokens")), "tokens")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("personal data", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
