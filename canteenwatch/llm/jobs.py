"""Corpus jobs: each takes a session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteenwatch.llm import (
    alignment,
    language,
    mixing,
    passages,
    pieces,
    quality,
    secret_scan,
    shards,
    shingle_join,
    url_filter,
    vector_links,
    warc,
)
from canteenwatch.llm.tables import stored, table
from canteenwatch.session import run_dir


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    return quality.document_quality(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of nearly equal bytes."""
    return shards.balanced_shards(table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may enter the corpus, judged by its address."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), url_filter.train_url_model(spark))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many epochs of the mixed corpus take each document, and its leaf and tokens."""
    mixed = mixing.mixed_copies(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", *mixing.LEVELS, "n_tokens", "copies")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, and whether they decode to its text."""
    tokenizer = pieces.PieceTokenizer.from_model(pieces.default_vocabulary())
    return pieces.encode_documents(table(spark, tables_dir, "documents"), tokenizer)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record."""
    folder = run_dir(spark, "archives")
    written = warc.write_archives(warc.plan_records(table(spark, tables_dir, "pages")), folder)
    if stored(written, "archive_files").isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, "
                                         "record_type string, refers_to long")
    return warc.read_archives(spark, folder).drop("url", "payload")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by models learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    return language.identify_languages(docs, language.learn_languages(docs))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    docs = table(spark, tables_dir, "documents")
    return secret_scan.scan_documents(docs, secret_scan.train_field())


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their shingles."""
    return shingle_join.similar_documents(table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding."""
    return vector_links.linked_vectors(table(spark, tables_dir, "embeddings"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and a piece model line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligner = alignment.TokenAligner(alignment.ByteTokenizer(os.path.join(folder, "byte_bpe_50k.json")),
                                     alignment.PieceModel(os.path.join(folder, pieces.VOCABULARY_FILE)))
    aligned = stored(aligner.align(table(spark, tables_dir, "documents")), "aligned_tokens")
    return aligner.rate_links(aligned, aligner.link_counts(aligned))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand elsewhere too."""
    texts = passages.without_repeated_passages(table(spark, tables_dir, "documents"))
    return texts.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
