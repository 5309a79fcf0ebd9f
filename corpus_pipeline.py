"""From raw documents to a training mix, in stages that each write a table.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All
but the last return the columns of ``docs``; the last returns one row for
every time that the mix takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontaminate, line_chunks, mixing, ngram_join, toxicity
from barlake.session import workspace
from barlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labels of these documents."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the multi-line chunks that earlier ones have."""
    return line_chunks.drop_repeated_chunks(docs, workspace(spark, "stage-lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.drop_near_duplicates(docs, workspace(spark, "stage-near"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target asks, numbered by ``copy``."""
    return mixing.mixed(docs, workspace(spark, "stage-mix"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each stage's table is written and read again."""
    folder = workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
