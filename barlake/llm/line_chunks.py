"""Removal of repeated chunks: runs of two or more adjoining lines that earlier text has too.

Texts are cut into chunks of a few lines where a rolling hash over two lines
says so. Boundaries thus depend on nearby lines alone, and a passage that
moves is cut at the same lines. Digests find equal chunks, whose bytes are
then compared, and all but the first go. A passage rarely begins and ends at
boundaries, so every pair of adjoining lines that is left is compared by its
digest too. So a passage is found whole at any place in any text, and a full
copy goes completely, while the first occurrence of every line stays.
Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import workspace
from barlake.sources.tables import read_table

FILLED = r"\S"
LINES_PER_CHUNK = 4


def line_chunks(text: Column, lines_per_chunk: int = LINES_PER_CHUNK) -> Column:
    """The chunks of a text in order, as ``(place, next, text, pairs)`` with the places of their first and last lines from 0.

    Blank lines are passed over: the lines before and after them adjoin.
    ``pairs`` has the chunk's adjoining lines, and its last line with the one
    after it, as ``(place, next, digest)``; the digest has 128 bits. A null
    text has no chunks.
    """
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("place"), x.alias("line")))

    def pairs(part: Column) -> Column:
        n = F.size(part) - 1
        return F.zip_with(
            F.slice(part, 1, n),
            F.slice(part, 2, n),
            lambda a, b: F.struct(
                a["place"].alias("place"), b["place"].alias("next"), F.unhex(F.md5(F.concat_ws("\n", a["line"], b["line"]))).alias("digest")
            ),
        )

    def chunks(filled: Column) -> Column:
        # A line ends a chunk if the hash of it and the line before it falls into a fixed share; the last line always does.
        before = F.concat(F.array(F.lit("")), F.slice(filled["line"], 1, F.greatest(F.size(filled) - 1, F.lit(0))))
        marks = F.zip_with(before, filled["line"], lambda p, x: F.pmod(F.xxhash64(p, x), F.lit(lines_per_chunk)) == 0)
        ends = F.filter(F.transform(marks, lambda m, i: F.when(m, i + 1)), lambda i: i < F.size(filled))
        spans = F.arrays_zip(F.concat(F.array(F.lit(0)), ends).alias("start"), F.concat(ends, F.array(F.size(filled))).alias("end"))

        def chunk(span: Column) -> Column:
            part = F.slice(filled, span["start"] + 1, span["end"] - span["start"])
            return F.struct(
                filled[span["start"]]["place"].alias("place"),
                filled[span["end"] - 1]["place"].alias("next"),
                F.array_join(part["line"], "\n").alias("text"),
                pairs(F.slice(filled, span["start"] + 1, span["end"] - span["start"] + 1)).alias("pairs"),
            )

        return F.when(F.size(filled) > 0, F.transform(spans, chunk))

    # Binding the lines as a lambda's variable splits the text once.
    return F.transform(F.array(F.filter(lines, lambda x: x["line"].rlike(FILLED))), chunks)[0]


def _with_first(placed: DataFrame, path: str) -> DataFrame:
    """Rows whose ``digest`` occurs at several places, with the ``first`` of them.

    What is repeated grows with the input, so this and the joins below are merges at any size, never broadcasts.
    """
    at = F.struct("doc_id", "version", "place", "next")
    groups = placed.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    groups.where(F.col("first") != F.col("last")).select("digest", "first").write.parquet(path)
    return placed.join(placed.sparkSession.read.parquet(path).hint("merge"), "digest")


def equal_chunks(chunks: DataFrame, work_dir: str) -> DataFrame:
    """``doc_id, version, place, next`` of each chunk of several lines whose bytes equal those of an earlier one."""
    several = chunks.where(F.col("place") < F.col("next")).select(
        "doc_id", "version", "place", "next", F.unhex(F.md5("text")).alias("digest"), "text"
    )
    _with_first(several, f"{work_dir}/repeated_chunks").write.parquet(f"{work_dir}/candidates")
    candidates = chunks.sparkSession.read.parquet(f"{work_dir}/candidates")
    is_first = F.struct("doc_id", "version", "place", "next") == F.col("first")
    firsts = candidates.where(is_first).groupBy("digest").agg(F.first("text").alias("first_text"))
    later = candidates.where(~is_first).join(firsts.hint("merge"), "digest").where(F.col("text") == F.col("first_text"))
    return later.select("doc_id", "version", "place", "next").distinct()


def repeated_chunks(docs: DataFrame, work_dir: str) -> DataFrame:
    """``doc_id, version, cuts``: the runs of lines in each document that earlier text has, as sorted ``(place, next)``.

    Earlier means a smaller ``doc_id``, then an earlier place that shares no
    line with the later one. ``version`` is a hash of the text: rows that share
    a ``doc_id`` are one document only if their texts are equal. Null ids are
    left alone.
    """
    spark = docs.sparkSession
    chunks = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), F.explode(line_chunks(F.col("text"))).alias("chunk"))
        .select("doc_id", "version", "chunk.*")
    )
    equal_chunks(chunks, work_dir).write.parquet(f"{work_dir}/equal")
    equal = spark.read.parquet(f"{work_dir}/equal")

    # Of an equal chunk, only the pair that leads out of it is left to compare.
    gone = equal.select("doc_id", "version", "place", F.col("next").alias("gone_to"))
    left = chunks.select("doc_id", "version", "place", "pairs").join(gone.hint("merge"), ["doc_id", "version", "place"], "left")
    open_pairs = F.filter("pairs", lambda p: F.col("gone_to").isNull() | (p["next"] > F.col("gone_to")))
    left.select("doc_id", "version", F.explode(open_pairs).alias("pair")).select("doc_id", "version", "pair.*").write.parquet(f"{work_dir}/pairs")
    pairs = _with_first(spark.read.parquet(f"{work_dir}/pairs"), f"{work_dir}/repeated_pairs")
    elsewhere = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("version") != F.col("first.version"))
    later = pairs.where(elsewhere | (F.col("place") > F.col("first.next"))).select("doc_id", "version", "place", "next")
    cuts = equal.unionByName(later)
    return cuts.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("place", "next"))).alias("cuts"))


def without_repeated_chunks(docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` as ``doc``, with the ``text`` left after removal and the number of lines ``removed``."""
    cuts = repeated_chunks(docs, work_dir).withColumnRenamed("doc_id", "id")
    same = (F.col("doc.doc_id") == F.col("id")) & (F.xxhash64("doc.text") == F.col("version"))
    rows = docs.select(F.struct("*").alias("doc")).join(cuts, same, "left")

    def kept(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c["next"] + 1))
        ends = F.concat(F.col("cuts.place"), F.array(F.size(lines)))
        left = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0)))))
        return F.struct(F.array_join(left, "\n").alias("text"), (F.size(lines) - F.size(left)).alias("removed"))

    left = F.when(F.col("cuts").isNotNull(), F.transform(F.array(F.split("doc.text", "\n")), kept)[0])
    rows = rows.select("doc", left.alias("left"))
    text = F.when(F.col("left").isNull(), F.col("doc.text")).otherwise(F.col("left.text"))
    return rows.select("doc", text.alias("text"), F.coalesce("left.removed", F.lit(0)).alias("removed"))


def drop_repeated_chunks(docs: DataFrame, work_dir: str) -> DataFrame:
    """The documents without repeated chunks, with their columns as they were.

    ``n_chars`` follows the text. Documents of which nothing is left go.
    """
    cleaned = without_repeated_chunks(docs, work_dir).where((F.col("removed") == 0) | F.col("text").rlike(FILLED))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))}
    return cleaned.select(
        *[changed[c].cast(t.dataType).alias(c) if c in changed else F.col(f"doc.`{c}`") for c, t in zip(docs.columns, docs.schema, strict=True)]
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the chunks of two or more lines that earlier text has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_chunks(docs, workspace(spark, "line-chunks")).select("doc.doc_id", "text", "removed")
