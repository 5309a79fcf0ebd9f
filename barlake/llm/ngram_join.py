"""Documents whose word shingles overlap: an exact Jaccard self-join and its groups.

Shingles are put in one global order, rare ones first. Two sets that are
similar enough share a shingle among the first quarter of either, so only
documents that meet there can link. They are compared in tiles, one for each
shared shingle and band of set sizes. Each set also has a bitmap in which
every shingle flips one hashed bit: the bits in which two bitmaps differ
bound the overlap from above, and only pairs within the bound have their
sorted shingle arrays intersected. Two sets may meet in many tiles, but are
compared only where they meet first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.components import components
from barlake.llm.text import mix, shingle_set
from barlake.session import workspace
from barlake.sources.tables import read_table

# Two sets link when 4 * shared >= 3 * union.
SHINGLE_WORDS = 5
ORDER_BITS = 20
FILTER_BITS = 26
LEAST_WORDS, SKETCH_WORDS = 8, 64
# How many of its earlier tiles a set remembers, so that a pair isn't compared again.
EARLIER_TILES = 8
_DIGEST = np.uint64(0x5DEECE66D1234567)
SET_SCHEMA = "doc_id long, set_id long, n_shingles int, sketch array<long>, bits array<long>, keys array<long>, last_small long"


def _table(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(values))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each of ``2**ORDER_BITS`` hash slots are, on a scale of 15 bits.

    All documents count. The table of counts has one size for any input.
    """
    size, parts = 1 << ORDER_BITS, 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in _slices(batches):
            found = [shingle_set(t.as_py(), SHINGLE_WORDS) for t in batch.column("text")]
            counts += np.bincount((np.concatenate(found) & np.uint64(size - 1)).astype(np.int64), minlength=size)
        blocks = [block.tobytes() for block in counts.reshape(parts, -1)]
        yield _table(part=np.arange(parts, dtype=np.int32), counts=pa.array(blocks, pa.binary()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, block in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(block.as_py(), np.int64)
        if sums:
            yield _table(part=np.array(list(sums), np.int32), counts=pa.array([s.tobytes() for s in sums.values()], pa.binary()))

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema).collect()
    counts = np.zeros(size)
    for row in rows:
        counts.reshape(parts, -1)[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return (np.log1p(counts) * (32767 / max(1.0, np.log1p(counts.max())))).astype(np.uint16)


def prefix_keys(shingles: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int]:
    """The first shingles in the global order: one more than may be missing from a linked set.

    A linked set that is no smaller shares more. The second value is the last
    key needed to meet those.
    """
    if not len(shingles):
        return shingles, 0
    slots = (shingles & np.uint64((1 << ORDER_BITS) - 1)).astype(np.int64)
    order = levels[slots].astype(np.uint64) << np.uint64(48) | mix(shingles) >> np.uint64(16)
    missing = len(order) // 4
    keys = np.sort(order if missing + 1 >= len(order) else np.partition(order, missing)[: missing + 1])
    return keys, int(keys[len(order) // 7])


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits flipped once by every shingle that hashes to them; at least two bits for each shingle."""
    size = max(LEAST_WORDS * 64, 2 << max(0, len(shingles) - 1).bit_length())
    flips = np.bincount((shingles >> np.uint64(24)).astype(np.int64) & (size - 1), minlength=size)
    return np.packbits((flips & 1).astype(bool)).view(np.uint64)


def sketch(bits: np.ndarray) -> np.ndarray:
    """A bitmap, if large folded to 4096 bits: parts laid on each other flip what all have flipped."""
    return np.bitwise_xor.reduce(bits.reshape(-1, min(len(bits), SKETCH_WORDS)), axis=0)


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A digest of each set, the same for equal sets."""
    return mix(np.array([mix(s ^ _DIGEST).sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)


def document_sets(docs: DataFrame, path: str) -> DataFrame:
    """Write and return each document's set: its digest, size, bitmap and first shingles."""
    spark = docs.sparkSession
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    levels = spark.sparkContext.broadcast(shingle_levels(rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [shingle_set(t.as_py(), SHINGLE_WORDS) for t in batch.column("text")]
            bitmaps = [bitmap(x) for x in sets]
            keys = [prefix_keys(s, levels.value) for s in sets]
            yield _table(
                doc_id=batch.column("doc_id"),
                set_id=set_ids(sets),
                n_shingles=np.array([len(s) for s in sets], np.int32),
                sketch=_lists([sketch(x) for x in bitmaps]),
                bits=_lists(bitmaps),
                keys=_lists([k for k, _ in keys]),
                last_small=np.array([last for _, last in keys], np.int64),
            )

    rows.mapInArrow(describe, SET_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def bit_table(slots: DataFrame) -> np.ndarray:
    """A table of ``2**FILTER_BITS`` bits, set at the given slots; its size does not depend on the data."""
    bits = slots.groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bits")
    )
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in bits.toLocalIterator():
        at = (row["bucket"] - 1) * 4096
        table[at : at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def key_members(sets: DataFrame, path: str) -> DataFrame:
    """Write and return ``key, set_id`` for the keys that different sets of like size share.

    Keys are dealt out and sorted by Spark, so a task only compares neighbours
    in a stream. Copies in one task are dealt once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.int64)
        for batch in batches:
            ids, first = np.unique(batch.column("set_id").to_numpy(), return_index=True)
            new = ~np.isin(ids, seen)
            seen = np.concatenate([seen, ids[new]])
            batch = batch.take(pa.array(first[new]))
            keys = batch.column("keys")
            n_keys = np.diff(keys.offsets.to_numpy())
            # A fourth of a size band to a level, so sets that may link are four levels apart at most.
            level = np.minimum(255, 4 * np.log(batch.column("n_shingles").to_numpy()) / math.log(4 / 3))
            yield _table(
                key=keys.flatten().to_numpy(),
                level=np.repeat(level.astype(np.int16), n_keys),
                set_id=np.repeat(batch.column("set_id").to_numpy(), n_keys),
            )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = {"key": np.empty(0, np.int64), "level": np.empty(0, np.int16), "set_id": np.empty(0, np.int64)}
        for batch in batches:
            rows = {c: np.concatenate([last[c], batch.column(c).to_numpy()]) for c in last}
            near = (np.diff(rows["key"]) == 0) & (np.diff(rows["set_id"]) != 0) & (np.diff(rows["level"]) <= 5)
            hit = np.append(near, False) | np.append(False, near)
            yield _table(key=rows["key"][hit], set_id=rows["set_id"][hit])
            last = {c: rows[c][-1:] for c in last}

    dealt = sets.select("set_id", "n_shingles", "keys").mapInArrow(deal, "key long, level short, set_id long")
    in_order = dealt.repartition("key").sortWithinPartitions("key", "level", "set_id")
    in_order.mapInArrow(match, "key long, set_id long").distinct().write.parquet(path)
    return sets.sparkSession.read.parquet(path)


def distinct_tiles(members: DataFrame, path: str) -> DataFrame:
    """``key, set_id, weight`` for the first of all keys that the very same sets share.

    Long near copies share thousands of keys. ``weight`` tells how many keys
    it stands for and how many sets share them.
    """
    n_sets = F.count(F.lit(1)).alias("n_sets")
    digests = [F.bit_xor(F.xxhash64("set_id", F.lit(seed))).alias(f"digest_{seed}") for seed in (1, 2)]
    same = members.groupBy("key").agg(n_sets, *digests).groupBy("n_sets", "digest_1", "digest_2")
    first = same.agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("n_keys"))
    weight = F.round(16 * F.col("n_keys") * F.log2("n_sets")).cast("long")
    members.join(first.select("key", weight.alias("weight")), "key").write.parquet(path)
    return members.sparkSession.read.parquet(path)


def bit_at(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the keys' bits are set, in the layout of Spark's bitmap functions."""
    slots = keys & ((1 << FILTER_BITS) - 1)
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def may_link(a: str, b: str, bits: str) -> Column:
    """Whether the sizes and bitmaps of two sets allow a link: each differing bit is a shingle that one of them lacks."""
    x, y = F.col(f"{a}.{bits}"), F.col(f"{b}.{bits}")
    half = F.least(F.size(x), F.size(y))  # sizes that may link differ by a factor of two at most
    x, y = (
        F.when(
            F.size(z) > half,
            F.zip_with(F.slice(z, F.lit(1), half), F.slice(z, half + 1, half), lambda p, q: p.bitwiseXOR(q)),
        ).otherwise(z)
        for z in (x, y)
    )
    differ = F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, n: s + n)
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (4 * n >= 3 * m) & (4 * m >= 3 * n) & (7 * differ <= n + m)


def exact_links(pairs: DataFrame, one: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """Those of the pairs ``a, b`` of set ids whose bitmaps allow a link and whose sorted shingle arrays overlap enough.

    ``one`` has a row for each set, with the ``holder`` whose text gives its shingles.
    """
    spark = docs.sparkSession
    for side in "ab":
        pairs = pairs.join(one.select(F.col("set_id").alias(side), F.struct("n_shingles", "bits").alias(f"{side}_set")), side)
    pairs.where(may_link("a_set", "b_set", "bits")).select("a", "b").write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    ids = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_id")
    holders = one.join(ids, "set_id").select(F.col("holder").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot"))
    wanted = spark.sparkContext.broadcast(bit_table(holders))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hits = np.flatnonzero(bit_at(wanted.value, batch.column("doc_id").to_numpy()))
            sets = [shingle_set(batch.column("text")[int(i)].as_py(), SHINGLE_WORDS) for i in hits]
            yield _table(set_id=set_ids(sets), shingles=_lists(sets))

    # The texts stay where they are read; the few documents that share a holder's bit do no harm.
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    found = rows.mapInArrow(arrays, "set_id long, shingles array<long>").join(ids, "set_id", "left_semi")
    found.write.parquet(f"{path}/arrays")
    found = spark.read.parquet(f"{path}/arrays").dropDuplicates(["set_id"])
    left = found.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = found.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    linked = pairs.join(left, "a").join(right, "b").where(7 * shared >= 3 * (F.size("x") + F.size("y")))
    linked.select("a", "b").write.parquet(f"{path}/links")
    return spark.read.parquet(f"{path}/links")


def similar_sets(sets: DataFrame, docs: DataFrame, work_dir: str) -> DataFrame:
    """``a, b``: links that connect all sets which links of the full join connect.

    First every set is compared with one holder of each key it has: the one
    whose shingles most sets share, which is most likely the text that the
    others were copied from. This joins groups of near copies without
    comparing all their pairs. Then the sets of each tile that are still in
    different groups are all compared.
    """
    spark = docs.sparkSession
    members = distinct_tiles(key_members(sets, f"{work_dir}/members"), f"{work_dir}/shared")
    shared = members.groupBy("set_id").agg(F.sum("weight").alias("weight"))
    holder = F.min(F.struct("doc_id", "n_shingles", "sketch", "bits", "last_small")).alias("s")
    one = sets.join(shared.select("set_id"), "set_id", "left_semi").groupBy("set_id").agg(holder).join(shared, "set_id")
    one.select("set_id", F.col("s.doc_id").alias("holder"), "s.*", (F.col("weight") / F.col("s.n_shingles")).alias("centre")).drop(
        "doc_id"
    ).write.parquet(f"{work_dir}/one")
    one = spark.read.parquet(f"{work_dir}/one")
    centres = members.join(one.select("set_id", "centre"), "set_id").groupBy("key").agg(F.max(F.struct("centre", "set_id")).alias("top"))
    near = members.join(centres, "key").select(F.col("set_id").alias("a"), F.col("top.set_id").alias("b")).where("a != b").distinct()
    links = exact_links(near, one, docs, f"{work_dir}/centres")

    groups = components(links, f"{work_dir}/groups")
    placed = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    before = Window.partitionBy("set_id").orderBy("key").rowsBetween(-EARLIER_TILES, -1)
    placed = placed.join(mixed.select("key"), "key").withColumn("earlier", F.collect_list("key").over(before))
    band = F.floor(F.log("n_shingles") / math.log(4 / 3)).cast("int")
    placed = placed.join(one.select("set_id", "n_shingles", "sketch", "last_small", band.alias("band")), "set_id")
    entry = F.struct("set_id", "component", "n_shingles", "earlier", "sketch")
    # Linked sets are in the same band or in adjoining ones; the smaller set also enters the next tile.
    larger = placed.select("key", F.col("band").alias("tile"), entry.alias("a"))
    smaller = placed.where(F.col("key") <= F.col("last_small"))
    smaller = smaller.select("key", F.explode(F.array("band", F.col("band") + 1)).alias("tile"), entry.alias("b"))
    in_order = F.struct("b.n_shingles", "b.set_id") < F.struct("a.n_shingles", "a.set_id")
    apart = F.col("a.component") != F.col("b.component")
    first = ~F.arrays_overlap("a.earlier", "b.earlier")
    met = larger.join(smaller, ["key", "tile"]).where(in_order & apart & first & may_link("a", "b", "sketch"))
    rest = met.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return known.union(exact_links(rest, one, docs, f"{work_dir}/tiles"))


def near_duplicate_groups(docs: DataFrame, work_dir: str) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach. Documents
    with equal sets are linked; one without words is linked with nothing, as
    is a null id, which gets null. Rows that share an id are one document.
    """
    sets = document_sets(docs, f"{work_dir}/sets")
    full = sets.where(F.col("n_shingles") > 0)
    links = similar_sets(full, docs, work_dir)
    groups = components(links, f"{work_dir}/components").withColumnRenamed("node", "set_id")
    lowest = full.groupBy("set_id").agg(F.min("doc_id").alias("lowest")).join(groups, "set_id", "left")
    lowest = lowest.withColumn("component", F.coalesce("component", "set_id"))
    named = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    by_set = lowest.join(named, "component").select("set_id", "component_id")
    return sets.join(by_set, "set_id", "left").select(
        "doc_id", F.col("n_shingles").cast("long"), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, work_dir: str) -> DataFrame:
    """One document of each group, that with the smallest id, with its columns as they are; null ids stay."""
    groups = near_duplicate_groups(docs, work_dir)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(later, F.col("doc.doc_id") == F.col("id"), "left_anti").select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, workspace(spark, "ngram-join"))
