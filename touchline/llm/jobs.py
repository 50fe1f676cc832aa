"""Jobs over a table folder: each takes (spark, folder) and returns one row per input row.

Every job applies its operator to the whole table with production settings and adds the
short digests that make results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, exact_dedup, language_id, nearest, packing, passages, pii, quality, rules, simhash, warc
from touchline.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another one, and which of them stays."""
    return exact_dedup.mark_copies(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over three-word shingles, grouped at two differing bits."""
    documents = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    prints = simhash.with_fingerprints(documents, shingle_words=3)
    return simhash.near_duplicates(prints, max_bits=2).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, by models that learn from three quarters of the documents.

    ``held_out`` marks the last quarter, on which accuracy can be measured.
    """
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    models = language_id.fit_on_sample(documents.where("doc_id IS NOT NULL").where(~held_out))
    found = language_id.identify(documents.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), "language.*")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as byte-level BPE tokens and back; the vocabulary is in ``$TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = bpe.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return tokens.select(
        "doc_id",
        F.floor(F.octet_length("tokens.token_ids") / 4).alias("n_tokens"),
        F.sha2("tokens.token_ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each text, learned from labels of four fifths of the documents.

    ``held_out`` marks the last fifth, on which the ranking can be measured.
    """
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    rated = materialize(quality.with_features(documents.select("doc_id", held_out.alias("held_out"), "text")).drop("text"), "text-features")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    labelled = rated.where("NOT held_out").join(labels, "doc_id").select("features", "quality")
    ranker = quality.fit_on_sample(materialize(labelled, "labelled-features"))
    return rated.select("doc_id", "held_out", ranker.score(F.col("features")).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.CUT).cast("int")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each text holds personal data: counts, a digest of pattern matches, and all spans."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents, pii.fit_on_sample(documents))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    kinds = F.col("found.patterns.kind")
    counts = [F.size(F.array_remove(kinds, other)) for other in pii.KINDS]
    counts = [(F.size(kinds) - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(pii.KINDS, counts, strict=True)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("found.patterns")), 256).alias("base_sha256"),
        listed(F.col("found.spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives, then list the records that the archives hold."""
    path = warc.new_archive_folder(spark)
    warc.write_pages(_table(spark, folder, "pages"), path)
    page = lambda urn: F.regexp_extract(urn, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return warc.list_records(spark, path).select(
        page(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All texts packed into byte-level training sequences of 2048, 8192 or 32768 tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", F.encode("text", "UTF-8").alias("tokens"))
    return packing.pack_documents(documents, "tokens")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without passages of 50 bytes or more from earlier documents."""
    left = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = nearest.usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=1024)
    return nearest.largest_inner_products(vectors, "id % 100 = 0", k=10).withColumnRenamed("id", "vec_id")


def text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each text, and whether the text passes them."""
    checked = rules.apply_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")
    return checked.select("doc_id", *(f"rules.{name}" for name in names))
