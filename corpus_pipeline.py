"""Turn a table of documents into encoded training data.

Each stage takes all documents that the one before it kept. Run it with
``run(spark, tables_dir)``, where the folder holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteenwatch.llm import mixing, pieces, quality, secret_scan, shingle_join
from canteenwatch.llm.tables import stored, table


def reject_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that fail a quality rule."""
    return quality.acceptable_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its shingles."""
    return shingle_join.distinct_documents(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret found in a text."""
    return secret_scan.mask_documents(docs, secret_scan.train_field())


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target shares."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts into vocabulary pieces."""
    return pieces.encode_documents(docs, pieces.PieceTokenizer.from_model(pieces.default_vocabulary()))


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
