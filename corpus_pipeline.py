"""Turn raw documents into packed token sequences, stage by stage.

Each stage takes what its predecessor kept; every result is written as Parquet to the
shared folder and read again, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm import jobs, leaks, lines, packing, quality, similar
from loom.llm.text import WORD_CHAR
from loom.session import read_table, work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = quality.trusted_ids(read_table(spark, base_dir, "labels"))
    return quality.rate_documents(docs, trusted).filter("kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without repeated lines; those left without words go."""
    cut = lines.drop_repeated_lines(docs).filter((F.col("n_dropped_lines") == 0) | F.col("text").rlike(WORD_CHAR))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similar.drop_similar(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, read_table(spark, base_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document with their place in the training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, base = read_table(spark, base_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
