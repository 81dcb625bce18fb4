"""Each corpus operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rentlens.llm.byte_repeats import repeated_byte_report
from rentlens.llm.decontamination import leak_report
from rentlens.llm.languages import language_report
from rentlens.llm.likelihood import likelihood_report
from rentlens.llm.near_duplicates import near_duplicate_report
from rentlens.llm.neighbours import nearest_neighbours
from rentlens.llm.pieces import piece_report
from rentlens.llm.quality import quality_report
from rentlens.llm.url_filter import url_report
from rentlens.llm.word_repeats import repeated_word_report


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 200 bytes that occur more than once, cut from every document."""
    return repeated_byte_report(_table(spark, tables_dir, "documents"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 35 words that occur more than once, cut from every document."""
    return repeated_word_report(_table(spark, tables_dir, "documents"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language_report(_table(spark, tables_dir, "documents"))


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and back."""
    return piece_report(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicate_report(_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or reworded."""
    return leak_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log likelihood of every document under a language model of the others."""
    return likelihood_report(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_report(_table(spark, tables_dir, "pages"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.expr("vec_id % 50 = 0"))
