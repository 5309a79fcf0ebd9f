"""Mixing sources to target weights by repeating documents.

Every source has a target number of words. Its rate is the target over the
source's size; each document is taken floor(rate) times, and once more by a
hash-seeded draw whose chance is the rate's fraction. Everything runs as
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.text import WORD
from barlake.session import workspace
from barlake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2.0
DRAWS = 16


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """``target`` words of each source, from one row of ``source, source_size`` per source.

    Sources take the weights in turn, by code point with null last. Together
    they get ``share`` times all words; no target exceeds ``most_repeats``
    times its source's size, and what that leaves over goes to the others by
    weight.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    table = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most_repeats).alias("cap"),
        (F.sum("source_size").over(Window.partitionBy()) * share).alias("total"),
    ).withColumn("fills_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of cap over weight. With the first k full,
    # the others get `level` words per unit of weight; the right k is the one
    # whose next source is not yet full at that level.
    order = Window.partitionBy().orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = table.withColumn("level", level).withColumn("place", F.row_number().over(order))
    fits = F.when(F.col("level") <= F.col("fills_at"), F.struct("place", "level"))
    level_found = F.min(fits).over(Window.partitionBy())["level"]
    return levelled.select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(level_found, F.lit(float("inf"))) * F.col("weight")).alias("target"),
    )


def mix_plan(
    docs: DataFrame,
    work_dir: str,
    seed: int = 7,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    One row per row of ``docs``. The draw of each source uses that one of
    ``DRAWS`` seeds whose taken words come nearest the target; the draw depends
    on ``doc_id`` alone, so reruns agree and repeated rows share their fate. A
    null source is a source of its own, a null text has size 0, and a null
    ``doc_id`` is drawn like any other value.
    """
    spark = docs.sparkSession
    # The texts are read once: sizes are small and kept for the passes below.
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(f"{work_dir}/sizes")
    sizes = spark.read.parquet(f"{work_dir}/sizes")

    def chance(draw: Column | int) -> Column:
        draw = F.lit(draw) if isinstance(draw, int) else draw
        return F.pmod(F.xxhash64(F.lit(seed), draw, "doc_id"), F.lit(1 << 40)) / float(1 << 40)

    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, share, most_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    targets.write.parquet(f"{work_dir}/targets")
    targets = spark.read.parquet(f"{work_dir}/targets")
    fraction = F.col("rate") - F.floor("rate")

    def with_targets(table: DataFrame) -> DataFrame:
        named = table.withColumnRenamed("source", "of")
        return sizes.join(named, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")

    drawn = [F.sum(F.when(chance(i) < fraction, F.col("size")).otherwise(0)).alias(f"draw{i}") for i in range(DRAWS)]
    misses = [
        F.struct(F.abs(F.col(f"draw{i}") - fraction * F.col("source_size")).alias("miss"), F.lit(i).alias("draw"))
        for i in range(DRAWS)
    ]
    seeds = (
        with_targets(targets)
        .groupBy("source", "source_size", "target", "rate")
        .agg(*drawn)
        .select("source", "source_size", "target", "rate", F.array_min(F.array(*misses))["draw"].alias("draw"))
    )
    extra = F.when(chance(F.col("draw")) < fraction, 1).otherwise(0)
    return with_targets(seeds).select(
        "doc_id", "source", "size", "source_size", "target", (F.floor("rate") + extra).cast("int").alias("copies")
    )


def mixed(docs: DataFrame, work_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, with ``copy`` from 1 in place of a column of that name."""
    plan = mix_plan(docs, work_dir).where(F.col("copies") > 0)
    # Rows that share an id have one rate per source and one draw, so one row of the plan stands for all.
    copies = plan.groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & F.col("doc.source").eqNullSafe(F.col("of"))
    taken = rows.join(copies, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return taken.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != "copy"], "copy")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    plan = mix_plan(docs, workspace(spark, "mix"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
