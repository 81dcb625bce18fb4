"""Turn raw documents into clean training tokens, stage by stage.

``run`` applies STAGES in order.  The result of each stage is written as Parquet below
``spark.checkpoint.dir`` and read again, so a lost executor never costs more than the
stage at hand.  All stages but the last return the columns that they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from rentlens.llm.byte_repeats import remove_repeated_bytes
from rentlens.llm.decontamination import benchmark_leaks
from rentlens.llm.near_duplicates import drop_near_duplicates
from rentlens.llm.pieces import encode_pieces
from rentlens.llm.quality import fit_quality, score_quality
from rentlens.session import materialize, work_root

#: Marks of leaking documents, of eight bytes each, that every task may hold.
BROADCAST_MARKS = 1_000_000


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(docs, fit_quality(docs, labels)).where("score >= 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; no document is dropped.

    A cut within a character leaves a replacement character.
    """
    left = remove_repeated_bytes(docs).select("row.*", F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or reworded."""
    # Ids may be missing or repeated, so a row is known by its id and text together.
    marked = docs.select(F.xxhash64("doc_id", "text").alias("mark"), "text", F.struct("*").alias("row"))
    leaks = benchmark_leaks(marked, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col="mark")
    leaks = materialize(leaks.select(F.col("doc").alias("mark")).distinct())
    # Few marks travel to the documents, whose texts then need no shuffle.
    leaks = F.broadcast(leaks) if leaks.count() <= BROADCAST_MARKS else leaks
    return marked.join(leaks, "mark", "left_anti").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as SentencePiece ids, with the text that these decode to.

    Columns n_tokens and ids of the documents themselves give way to the new ones.
    """
    return encode_pieces(docs.drop("n_tokens", "ids")).select("row.*", "n_tokens", "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents; only the last result stays on disk.

    Checkpoints of a stage go into a folder of its own, which is deleted once its result
    is written.
    """
    root, before = work_root(spark), None
    folder = f"{root}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    try:
        for name, stage in STAGES:
            spark.sparkContext.setCheckpointDir(f"{folder}/{name}-checkpoints")
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
            for done in filter(None, (before, f"{name}-checkpoints")):
                path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{done}")
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            before = name
    finally:
        spark.sparkContext.setCheckpointDir(root)
    return docs
