"""Passages that repeat across documents, found by the digests of small units of text.

Passages are often pasted into the middle of a line, so lines are cut into
units of a few words: a unit ends where the hash of two adjoining words is
the smallest nearby. The words alone fix the cuts, and a pasted passage has
the same inner units wherever it stands. The earliest occurrence of a unit
counts as the original; a run of adjoining later ones is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.text import run_hashes, shingles, words
from barlake.session import workspace
from barlake.sources.tables import read_table

REACH = 3
LEAST_WORDS = 24
UNIT_SCHEMA = "doc_id long, unit int, digest long, n_words int, start int, end int"


def unit_ends(word_hashes: np.ndarray) -> np.ndarray:
    """Word positions (exclusive) at which units end; the last word always ends one."""
    n = len(word_hashes)
    pairs = shingles(word_hashes, 2) if n > 1 else np.empty(0, np.uint64)
    is_end = np.ones(len(pairs), bool)
    for step in range(1, REACH + 1):
        is_end[:step] = False
        is_end[step:] &= pairs[step:] < pairs[:-step]
        is_end[:-step] &= pairs[:-step] <= pairs[step:]
    return np.append(np.flatnonzero(is_end) + 1, n)


def text_units(text: str | None) -> list[np.ndarray]:
    """Number, digest, words, and first and last character (exclusive) of every unit of a text."""
    hashes, first, last = words(text)
    if not len(hashes):
        return [np.empty(0, np.int64)] * 5
    ends = unit_ends(hashes)
    starts = np.append(0, ends[:-1])
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))  # characters before each byte
    digests = run_hashes(hashes, starts, ends).view(np.int64)
    return [np.arange(len(ends)), digests, ends - starts, chars[first[starts]], chars[last[ends - 1]]]


def repeated_passages(docs: DataFrame, work_dir: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, start, end, n_words, first_doc_id``: passages that an earlier document or place has too.

    ``start`` and ``end`` are character offsets in the original text;
    ``first_doc_id`` is the smallest id that holds one of the passage's units
    first. Earlier means a smaller ``doc_id``, then an earlier place. Passages
    of fewer than ``least_words`` words in whole units are let be, null ids and
    texts have none, and rows that share an id count as one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                units = [text_units(t.as_py()) for t in part.column("text")]
                ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), [len(u[0]) for u in units])
                number, digest, n_words, start, end = (np.concatenate(c) for c in zip(*units, strict=True))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": ids.astype(np.int64),
                        "unit": number.astype(np.int32),
                        "digest": digest.astype(np.int64),
                        "n_words": n_words.astype(np.int32),
                        "start": start.astype(np.int32),
                        "end": end.astype(np.int32),
                    }
                )

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    units = rows.mapInArrow(cut, UNIT_SCHEMA)
    at = F.struct("doc_id", "unit")
    seen = units.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    seen.where(F.col("first") != F.col("last")).select("digest", "first").write.parquet(f"{work_dir}/repeated")
    repeated = docs.sparkSession.read.parquet(f"{work_dir}/repeated")
    later = units.join(repeated, "digest").where(at != F.col("first")).dropDuplicates(["doc_id", "unit"])
    run = F.col("unit") - F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    passages = later.withColumn("run", run).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_words").alias("n_words"),
        F.min("first.doc_id").alias("first_doc_id"),
    )
    return passages.where(F.col("n_words") >= least_words).drop("run")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the listed passages cut from ``text``; other documents and columns stay as they are."""
    spans = passages.groupBy(F.col("doc_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    rows = docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("id"), "left")
    text = F.col("doc.text")
    starts = F.concat(F.array(F.lit(0)), F.col("cuts.end"))
    ends = F.concat(F.col("cuts.start"), F.array(F.length(text)))
    kept = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")
    cleaned = F.when(F.col("cuts").isNull(), text).otherwise(kept).alias("text")
    return rows.select(*[cleaned if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated passages of all documents, where each should be cut from its original text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages(docs, workspace(spark, "passages"))
