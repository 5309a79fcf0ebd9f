"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct n-grams of its lower-cased, space-collapsed
characters, hashed into a fixed table. Each feature is scaled by its naive
Bayes log-count ratio: how much more often toxic texts hold it than others. A
logistic regression is fitted on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.tables import read_table

NGRAM = 5
TABLE_BITS = 20
TRAIN_ROWS = 5_000
FOLDS = 5
_CHUNK = 1_000_000
_last_seen = np.zeros(1 << TABLE_BITS, np.int32)


def ngram_slots(text: str | None) -> np.ndarray:
    """Table slots of the text's distinct n-grams; a text with fewer characters has none."""
    chars = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le", "replace"), np.uint32)
    found = []
    for at in range(0, len(chars) - NGRAM + 1, _CHUNK):
        part = chars[at : at + _CHUNK + NGRAM - 1].astype(np.uint64)
        n = len(part) - NGRAM + 1
        h = np.zeros(n, np.uint64)
        for k in range(NGRAM):
            h = h * np.uint64(0x100000001B3) + part[k : k + n]
        slots = (h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
        # Of equal slots, only the one written last finds its own position.
        place = np.arange(n, dtype=np.int32)
        _last_seen[slots] = place
        found.append(slots[_last_seen[slots] == place])
    if not found:
        return np.empty(0, np.int32)
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


@dataclass
class Model:
    """Weights of all slots, with the log-count ratios multiplied in."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic, 0 to 1."""
        margin = float(self.weights[ngram_slots(text)].sum(dtype=np.float64)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit_rows(
    features: list[np.ndarray], toxic: np.ndarray, steps: int = 60, least_rows: int = 5, toxic_weight: float = 6.0
) -> Model:
    """Fit on a bounded set of rows; with labels of one kind only, every text scores that kind's smoothed share, without labels 0.25."""
    table = 1 << TABLE_BITS
    share = (toxic.sum() + 0.5) / (len(toxic) + 2.0)  # nothing learnt, nothing rejected
    rows = [i for i, f in enumerate(features) if len(f)]
    y = toxic[rows].astype(np.float32)
    if not 0 < y.sum() < len(y):
        return Model(np.zeros(table, np.float32), float(np.log(share / (1 - share))))
    slots = np.concatenate([features[i] for i in rows])
    lengths = np.array([len(features[i]) for i in rows])
    starts = np.cumsum(lengths) - lengths
    in_toxic = np.bincount(slots, np.repeat(y, lengths), table)
    in_all = np.bincount(slots, minlength=table)
    ratio = np.log((in_toxic + 1) / (y.sum() + 1)) - np.log((in_all - in_toxic + 1) / (len(y) - y.sum() + 1))
    scale = np.where(in_all >= least_rows, ratio, 0).astype(np.float32) / 20  # rare n-grams tell nothing
    importance = np.where(y > 0, toxic_weight, 1).astype(np.float32)
    importance /= importance.sum()

    weights = np.zeros(table + 1, np.float32)  # the bias is the last
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # Adam with weight decay
        margin = np.add.reduceat((weights[:-1] * scale)[slots], starts) + weights[-1]
        error = (1 / (1 + np.exp(-margin)) - y) * importance
        gradient = np.bincount(slots, np.repeat(error, lengths), table) * scale + 1e-4 * weights[:-1]
        gradient = np.append(gradient, error.sum()).astype(np.float32)
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(weights[:-1] * scale, float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: a fixed fifth by the checksum of the id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Model:
    """Fit on about ``train_rows`` labelled documents, drawn evenly by the hash of their id.

    ``labels`` holds ``doc_id, toxic``; held-out rows and null labels are not
    learnt from, and an id labelled twice counts once, as toxic if either says so.
    """
    usable = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    share = train_rows / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, share) * (1 << 30))))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = pa.array([ngram_slots(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), slots], ["toxic", "slots"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic: list[int] = []
        features: list[np.ndarray] = []
        for batch in batches:
            toxic += batch.column("toxic").to_pylist()
            features += [np.frombuffer(s.as_py(), np.int32) for s in batch.column("slots")]
        model = fit_rows(features, np.array(toxic, np.float32))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.astype(np.float32).tobytes()]), pa.array([model.bias])], ["weights", "bias"]
        )

    # The draw holds about `train_rows` ids at any size of the tables, so it is safe to broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")
    features = rows.mapInArrow(featurize, "toxic int, slots binary").repartition(1)
    found = features.mapInArrow(train, "weights binary, bias double").collect()
    if not found:
        return fit_rows([], np.empty(0, np.float32))
    return Model(np.frombuffer(found[0]["weights"], np.float32), found[0]["bias"])


def toxicity(spark: SparkSession, model: Model, text: Column) -> Column:
    """The model's score of a text column; a null text scores as an empty one."""
    shipped = spark.sparkContext.broadcast((model.weights, model.bias))
    return F.udf(lambda t: Model(*shipped.value).score(t), "double", useArrow=True)(text)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are."""
    row = docs.select(F.struct("*").alias("doc"), toxicity(docs.sparkSession, model, F.col("text")).alias("score"))
    return row.where(F.col("score") < threshold).select("doc.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels").select("doc_id", "toxic"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(spark, model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
