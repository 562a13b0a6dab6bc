"""The package's jobs over a folder of tables: each takes (spark, folder), reads
whole tables and returns the operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import collocations, decontaminate, embedding_dedup, exact_dedup, html_text, packing, quality
from aerolith.llm import line_dedup as lines
from aerolith.llm import simhash_dedup as simhash


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 or more words that occur before."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return lines.remove_repeated_passages(documents.select("doc_id", "text"))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its near-duplicate group."""
    return simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return decontaminate.find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1,024 tokens."""
    return packing.pack(spark.read.parquet(f"{folder}/documents.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = quality.classify(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", "quality_score", "keep")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicate links and group, whatever the labels."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, its text's digest and whether it stays."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return exact_dedup.exact_duplicates(documents.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(spark.read.parquet(f"{folder}/documents.parquet"))
