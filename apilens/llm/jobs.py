"""Runnable jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apilens.llm import byte_bpe, embedding_dedup, exact_dedup, language_id, license_scan, line_quality, packing, page_archive, page_text, ranked_search, sharding, simhash, token_alignment


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model trained on part of the labelled ones."""
    docs = table(spark, folder, "documents")
    return line_quality.quality_scores(docs, line_quality.train_on(docs, table(spark, folder, "labels")))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.page_texts(table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all web pages hold, read back from them."""
    return page_archive.archived(table(spark, folder, "pages"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and their decoding, as counts and digests."""
    return byte_bpe.round_trips(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_groups(table(spark, folder, "documents")).drop("kept", "row_key")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which document stays."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents")).drop("row_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return sharding.shards(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_dedup.near_vectors(table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names."""
    return license_scan.licenses(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing.packed(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how often their ids meet."""
    return token_alignment.alignments(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model trained on part of those whose language is known."""
    docs = table(spark, folder, "documents")
    return language_id.languages(docs, language_id.train_on(docs))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best matching documents of every benchmark item."""
    return ranked_search.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
