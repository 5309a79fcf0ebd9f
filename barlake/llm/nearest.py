"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random, and kept as one sign
bit per dimension together with a correction scalar, the inner product of the
rotated vector and its code. Packed bits then give an estimate of each inner
product with an error bound; only vectors whose bound reaches the k-th best
are ranked by their original values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.session import workspace
from barlake.sources.tables import read_table

BLOCK_ROWS = 8_192
QUERY_BITS = 6
# Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 3.0
INDEX_SCHEMA = "dim int, block int, ids binary, vectors binary, codes binary, corrections binary"


def rotation(dim: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, path: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Write blocks of codes, correction scalars and original vectors; every usable row is in one block."""
    rows = usable(vectors.select("vec_id", "embedding"))
    n_blocks = max(1, math.ceil(rows.count() / block_rows))
    blocked = rows.select(
        F.size("embedding").alias("dim"),
        F.pmod(F.xxhash64("vec_id", F.hash("embedding")), F.lit(n_blocks)).cast("int").alias("block"),
        "vec_id",
        F.col("embedding").cast("array<double>").alias("embedding"),
    )

    def encode(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(pdf["embedding"].to_numpy())
        turned = matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ rotation(key[0])
        return pd.DataFrame(
            {
                "dim": [key[0]],
                "block": [key[1]],
                "ids": [pdf["vec_id"].to_numpy(np.int64).tobytes()],
                "vectors": [matrix.tobytes()],
                "codes": [pack_bits(turned > 0).tobytes()],
                "corrections": [(np.abs(turned).sum(axis=1) / math.sqrt(key[0])).tobytes()],
            }
        )

    blocked.groupBy("dim", "block").applyInPandas(encode, INDEX_SCHEMA).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def pack_bits(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(signs, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def estimate(codes: np.ndarray, corrections: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of one rotated unit query with all coded vectors, and the error bound."""
    dim = len(query)
    low, step = query.min(), max(np.ptp(query) / (2**QUERY_BITS - 1), 1e-12)
    levels = np.rint((query - low) / step).astype(np.int64)
    dot = np.zeros(len(codes))  # the sum of the query's levels where the code's bit is set
    for bit in range(QUERY_BITS):
        plane = pack_bits((levels >> bit & 1).astype(bool)[None, :])
        dot += np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << bit
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    signed = 2 * (low * ones + step * dot) - (low * dim + step * levels.sum())
    rounding = np.abs(query - low - step * levels).sum() / math.sqrt(dim)
    spread = np.sqrt(np.maximum(0, 1 - corrections**2) / max(1, dim - 1))
    return signed / math.sqrt(dim) / corrections, (CONFIDENCE * spread + rounding) / corrections


def search_block(block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query_id, vec_ids, scores)`` of each query's ``k`` nearest in one block, ties to the smaller id."""
    dim = block["dim"]
    ids = np.frombuffer(block["ids"], np.int64)
    vectors = np.frombuffer(block["vectors"]).reshape(-1, dim)
    codes = np.frombuffer(block["codes"], np.uint64).reshape(len(ids), -1)
    corrections = np.frombuffer(block["corrections"])
    lengths = np.linalg.norm(vectors, axis=1)
    sizes = np.linalg.norm(queries, axis=1)
    turned = queries / sizes[:, None] @ rotation(dim)
    for query_id, query, size, unit in zip(query_ids, queries, sizes, turned, strict=True):
        cosine, error = estimate(codes, corrections, unit)
        others = ids != query_id
        floor, reach = (cosine - error) * lengths, np.where(others, (cosine + error) * lengths, -np.inf)
        n = int(others.sum())
        least = np.partition(floor[others], n - k)[n - k] if n > k else -np.inf
        near = np.flatnonzero(others & (reach >= least))
        scores = np.einsum("ij,j->i", vectors[near], query)
        best = np.lexsort((ids[near], -scores))[:k]
        yield query_id, ids[near][best], scores[best]


def search(index: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS // 4) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest indexed vectors of each query, its own id left out.

    ``queries`` holds ``vec_id, embedding``. Packed blocks of queries go to
    every block of vectors, and only ``k`` rows per query and block come back.
    Vectors of different lengths are not compared.
    """
    rows = usable(queries.select("vec_id", "embedding")).dropDuplicates(["vec_id"])
    n_parts = max(1, math.ceil(rows.count() / block_rows))

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(pdf["embedding"].to_numpy()).astype(np.float64)
        ids = pdf["vec_id"].to_numpy(np.int64)
        return pd.DataFrame({"dim": [key[0]], "query_ids": [ids.tobytes()], "queries": [matrix.tobytes()]})

    packed = (
        rows.select(F.size("embedding").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).alias("part"), "*")
        .groupBy("dim", "part")
        .applyInPandas(pack, "dim int, query_ids binary, queries binary")
    )
    blocks = index.select("dim", "block").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                query_ids = np.frombuffer(pair["query_ids"], np.int64)
                found = list(search_block(pair, query_ids, np.frombuffer(pair["queries"]).reshape(-1, pair["dim"]), k))
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                        "vec_id": np.concatenate([f[1] for f in found]),
                        "score": np.concatenate([f[2] for f in found]),
                    }
                )

    met = index.join(packed.join(blocks, "dim"), ["dim", "block"])
    near = met.mapInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings of every one whose id is divisible by ``every``, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    index = build_index(vectors, workspace(spark, "one-bit-index"))
    return search(index, vectors.where(F.col("vec_id") % every == 0), k)
