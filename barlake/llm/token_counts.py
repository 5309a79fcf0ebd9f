"""Token counts of whole texts, with a cache of the texts counted before.

A count is stored under the digest of the text in its normal form and the
digest of the tokenizer file, so a later run over overlapping text, or over
copies, encodes only what the cache lacks, each distinct text once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import workspace
from barlake.sources import storage
from barlake.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"
PIECES_KEPT = 400_000
PIECES_AT_ONCE = 4_000


def normal_form(text: F.Column, spaces_drop: bool) -> F.Column:
    """The text as the cache knows it: null is empty; where the tokenizer drops white space, its runs are one space."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, "[ \\t\\n\\r]+", " ") if spaces_drop else text


class TokenCounter:
    """Counts tokens as the library encodes them, without added begin or end tokens."""

    def __init__(self, definition: str, spaces_drop: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaces_drop = spaces_drop
        self.pieces: dict[str, int] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces side by side and count the tokens that fall into each."""
        starts = np.cumsum([0] + [len(p) + 1 for p in pieces[:-1]])
        encoded = self.tokenizer.encode(" ".join(pieces), add_special_tokens=False)
        at = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
        counts = np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(pieces))
        self.pieces.update(zip(pieces, counts.tolist(), strict=True))

    def count(self, text: str) -> int:
        if not self.spaces_drop:
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        # No token spans a space, so a text's count is the sum over its pieces.
        pieces = text.split(" ")
        if len(self.pieces) > PIECES_KEPT:
            self.pieces.clear()
        new = [p for p in set(pieces) if p not in self.pieces]
        for k in range(0, len(new), PIECES_AT_ONCE):
            self._learn(new[k : k + PIECES_AT_ONCE])
        return sum(map(self.pieces.__getitem__, pieces))


@lru_cache(maxsize=2)
def _counter(digest: str, spaces_drop: bool, definition: _Definition) -> TokenCounter:
    return TokenCounter(definition.text(), spaces_drop)


class _Definition:
    """A tokenizer file's content, shipped once to each executor; equal to any other as a cache key."""

    def __init__(self, broadcast):
        self.broadcast = broadcast

    def text(self) -> str:
        return self.broadcast.value

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Definition)

    def __hash__(self) -> int:
        return 0


def count_tokens(
    docs: DataFrame, cache: str, tokenizer_path: str, spaces_drop: bool, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text, by row id.

    ``cache`` is a Parquet folder that gains the counts of texts it lacked; it
    is made if it does not exist. ``spaces_drop`` tells that the tokenizer drops
    white space and never joins words across it. A null text counts as empty and
    has no tokens; repeated rows and null ids stay as they are.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(f"{spaces_drop}\n{definition}".encode()).hexdigest()
    shipped = _Definition(spark.sparkContext.broadcast(definition))

    content = normal_form(F.col(f"`{text}`"), spaces_drop)
    keyed = docs.select(
        F.col(f"`{id_column}`"),
        F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long").alias("n_bytes"),
        F.sha2(content, 256).alias("content"),
    )
    texts = docs.select(F.sha2(content, 256).alias("content"), content.alias("text"))

    def counts() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).select("content", "n_tokens")

    if storage.exists(spark, cache):
        texts = texts.join(counts(), "content", "left_anti")
    misses = texts.groupBy("content").agg(F.first("text").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(version, spaces_drop, shipped)
        for batch in batches:
            n_tokens = [counter.count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(n_tokens, pa.int64())], ["content", "n_tokens"])

    misses.mapInArrow(encode, "content string, n_tokens long").select(
        F.lit(version).alias("tokenizer"), "content", "n_tokens"
    ).write.mode("append").parquet(cache)
    # Two runs that append at the same time may both count a text.
    return keyed.join(counts().dropDuplicates(["content"]), "content", "left").drop("content")


def document_tokens(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048, cache: str | None = None
) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, cache or workspace(spark, "token-counts"), f"{folder}/{TOKENIZER_FILE}", spaces_drop=True)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
