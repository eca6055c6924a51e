"""Corpus preparation over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones.llm.benchmark_overlap import benchmark_overlap
from fleetzones.llm.collocations import collocations
from fleetzones.llm.fingerprints import compare_with_next
from fleetzones.llm.main_text import main_texts
from fleetzones.llm.near_duplicates import near_duplicates
from fleetzones.llm.near_vectors import near_vectors
from fleetzones.llm.packing import pack_documents
from fleetzones.llm.pareto_mix import mix_sources
from fleetzones.llm.quality import score_quality
from fleetzones.llm.repeated_passages import kept_digests
from fleetzones.llm.source_divergence import source_divergence
from fleetzones.llm.token_counts import count_tokens
from fleetzones.llm.toxicity import score_toxicity


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(_read(spark, data_dir, "pages"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 80% or more."""
    return near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return (mix_sources(_read(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps and cuts."""
    return count_tokens(_read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur again."""
    return kept_digests(_read(spark, data_dir, "documents"), window=35)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document beside those of an edited text and of the next."""
    return compare_with_next(_read(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(_read(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return pack_documents(_read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence(_read(spark, data_dir, "documents"), least_docs=10, top=10)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which."""
    found = benchmark_overlap(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations(_read(spark, data_dir, "documents"), least=30, absorbed=80, top=2000)
