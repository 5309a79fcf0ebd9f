"""Benchmark passages in documents, found by SimHash over item-sized windows.

Windows of a few sizes slide over every document, and each gets a 64-bit
SimHash: a bit is set where most of the window's word hashes have it set.
Every benchmark item is covered by the windows of the largest size that fits
it with room to slide, taken at every offset, so that one of a document's
windows lines up exactly with one of the item's. The fingerprints' 8-bit
blocks are indexed: two fingerprints at most ``RADIUS`` bits apart agree in at
least one of ``RADIUS + 1`` blocks. Candidates are then compared exactly by
the weighted shingles of the whole item and the text in its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.text import shingles, words
from barlake.sources.tables import read_table

RADIUS = 7
SHINGLE_WORDS = 5
SIMILARITY = 0.75
LARGEST_WINDOW = 120  # a count and half a window must fit a byte
ITEMS_AT_ONCE = 2_000
_WORDS_AT_ONCE = 400_000
_ONES = np.uint64(0x0101010101010101)
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def bit_sums(word_hashes: np.ndarray) -> np.ndarray:
    """Running counts of the words that have each of 64 bits set, eight counts to a 64-bit number.

    The sums run over into their neighbours, but the difference of two sums
    holds exact counts as long as none exceeds a byte.
    """
    spread = _SPREAD[word_hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.zeros((len(spread) + 1, 8), np.uint64)
    np.cumsum(spread, axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, size: int, step: int) -> np.ndarray:
    """SimHashes of the windows of ``size`` words that begin at every ``step``-th word."""
    counts = sums[size::step] - sums[: len(sums) - size : step]
    # Counts over half the window reach the top bit of their byte; the product gathers the top bits.
    over = (counts + np.uint64(127 - size // 2) * _ONES) >> np.uint64(7) & _ONES
    return ((over * np.uint64(0x0102040810204080)) >> np.uint64(56)).astype(np.uint8).view(np.uint64).ravel()


def window_size(n_words: int) -> tuple[int, int]:
    """Window and step for an item: sizes grow by a quarter, and size plus step fits the item."""
    size = 1
    while (larger := size + max(1, size // 4)) + max(1, larger // 8) - 1 <= min(n_words, LARGEST_WINDOW):
        size = larger
    return size, max(1, size // 8)


class ItemIndex:
    """Fingerprints of benchmark items by window size, looked up by their 8-bit blocks."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.weights = [_weights(h) for _, h in items]
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for k, (_, hashes) in enumerate(items):
            size, step = window_size(len(hashes))
            for offset, code in enumerate(fingerprints(bit_sums(hashes), size, 1)):
                found.setdefault((size, step), []).append((int(code), k, offset))
        self.sizes = {}
        for key, entries in found.items():
            codes = np.array([e[0] for e in entries], np.uint64)
            blocks = codes.view(np.uint8).reshape(-1, 8)
            lists = [[np.flatnonzero(blocks[:, b] == v) for v in range(256)] for b in range(RADIUS + 1)]
            self.sizes[key] = codes, lists, np.array([e[1:] for e in entries], np.int64)

    def near(self, codes: np.ndarray, key: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an entry of that size at most ``RADIUS`` bits apart."""
        entries, lists, _ = self.sizes[key]
        values = codes.view(np.uint8).reshape(-1, 8)
        pairs = []
        for b, by_value in enumerate(lists):
            order = np.argsort(values[:, b], kind="stable")
            edges = np.searchsorted(values[order, b], np.arange(257))
            for v, members in enumerate(by_value):
                windows = order[edges[v] : edges[v + 1]]
                if len(members) and len(windows):
                    w, e = np.nonzero(np.bitwise_count(codes[windows, None] ^ entries[members]) <= RADIUS)
                    pairs.append(np.stack([windows[w], members[e]]))
        if not pairs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        both = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return both[0], both[1]

    def matches(self, hashes: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """``(text, item_id, first word, last word (exclusive), similarity)`` of the items found in texts laid end to end.

        Text ``i`` holds the words from ``edges[i]`` to ``edges[i + 1]``.
        """
        sums = bit_sums(hashes)
        compared = set()
        for (size, step), (_, _, origins) in self.sizes.items():
            if len(hashes) < size:
                continue
            windows, entries = self.near(fingerprints(sums, size, step), (size, step))
            middles = np.searchsorted(edges, windows * step + size // 2, "right") - 1
            for window, text, (k, offset) in zip(windows * step, middles, origins[entries], strict=True):
                start = max(int(edges[text]), int(window - offset))
                end = min(int(edges[text + 1]), int(window - offset) + len(self.items[k][1]))
                if (k, start, end) not in compared:
                    compared.add((k, start, end))
                    similarity = weighted_jaccard(self.weights[k], _weights(hashes[start:end]))
                    if similarity >= SIMILARITY:
                        yield int(text), self.items[k][0], start - int(edges[text]), end - int(edges[text]), similarity


def _weights(hashes: np.ndarray) -> dict[int, int]:
    return dict(zip(*(x.tolist() for x in np.unique(shingles(hashes, SHINGLE_WORDS), return_counts=True)), strict=True))


def weighted_jaccard(a: dict[int, int], b: dict[int, int]) -> float:
    """Shared over total weight of two bags of shingles."""
    shared = sum(min(n, b.get(s, 0)) for s, n in a.items())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Ids, word hashes laid end to end, and edges of a batch's texts, many texts at a time."""
    ids: list[int] = []
    parts: list[np.ndarray] = []
    held = 0
    for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
        ids.append(doc_id.as_py())
        parts.append(words(text.as_py().lower())[0])
        held += len(parts[-1])
        if held >= _WORDS_AT_ONCE:
            yield ids, np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            ids, parts, held = [], [], 0
    if held:
        yield ids, np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, last_word, similarity``: each benchmark item that a document holds, at its best place.

    Words are counted from 0 and ``last_word`` is exclusive. Items are shipped
    in parts of ``ITEMS_AT_ONCE``, each of which meets all documents. Null or
    empty items and texts match nothing; equal rows give equal matches once.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    n_parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for part in range(n_parts):
        in_part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part
        rows = [(r["item_id"], words(r["text"].lower())[0]) for r in items.where(in_part).toLocalIterator()]
        shipped = spark.sparkContext.broadcast([r for r in rows if len(r[1])])

        def find(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shipped.value)
            for batch in batches:
                rows = [(ids[m[0]], *m[1:]) for ids, hashes, edges in _runs(batch) for m in index.matches(hashes, edges)]
                if rows:
                    yield pa.RecordBatch.from_pandas(
                        pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "last_word", "similarity"]),
                        preserve_index=False,
                    )

        schema = "doc_id long, item_id long, first_word long, last_word long, similarity double"
        matches = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)
        found = matches if found is None else found.union(matches)
    best = F.max(F.struct("similarity", "first_word", "last_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.first_word", "best.last_word", "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they are; null ids stay."""
    found = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(found, F.col("doc.doc_id") == F.col("id"), "left_anti").select("doc.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, so that neither trains a model tested on them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
