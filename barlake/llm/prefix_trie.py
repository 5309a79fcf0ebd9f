"""A trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node. A node is known by two sums
of hashes over its turns and their places, so conversations of any length are
numbered and hashed without being gathered.

Totals over the subtree of each node come from a centroid decomposition of the
parent edges. In every round, each large component is split at the node that
halves it: the totals below that node are added to all nodes on the way from
it to the component's top, and the parts go on separately. Components of a
bounded size are then summed within tasks, many at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.ranking import ranked
from barlake.session import workspace
from barlake.sources.tables import read_table

STRETCH = 1024  # turns of a conversation that one window sees
COMPONENT = 1024  # turns below a component's top that one task may sum at once
MEMBERS = 4096  # conversation ids in one piece of text
ROOT = "root"
SUMS = ["n_leaves", "saved_tokens"]


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered_turns(conversations: DataFrame, path: str) -> DataFrame:
    """``conv_id, rank, total, said, n_bytes`` for every turn of ``conversations`` (``conv_id, turn, role, text``).

    ``rank`` is the turn's place from 0 and ``total`` the conversation's number
    of turns. The null turn comes first; turns with one number are in the order
    of role and text. A null role or text is empty. Rows without a ``conv_id``
    are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    said = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    turns = turns.withColumns({"said": said, "n_bytes": F.octet_length("text").cast("long")})
    return ranked(turns, "conv_id", ["turn", "role", "text"], path, leave=("turn", "role", "text"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, depth, said, n_bytes``) with ``node``, known by all turns up to this one, and ``parent``."""
    hashes = {f"h{k}": F.xxhash64(F.lit(k), "said", "depth") for k in (0, 1)}
    turns = turns.withColumns({**hashes, "stretch": F.floor((F.col("depth") - 1) / STRETCH)})
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    turns = turns.withColumns({f"s{k}": F.bit_xor(f"h{k}").over(so_far.rowsBetween(Window.unboundedPreceding, 0)) for k in (0, 1)})
    # Few conversations are longer than a stretch; theirs are carried on.
    whole = turns.where(F.col("depth") % STRETCH == 0).select("conv_id", F.col("stretch") + 1, "s0", "s1").toDF("conv_id", "stretch", "c0", "c1")
    before = Window.partitionBy("conv_id").orderBy("stretch")
    carried = whole.select("conv_id", "stretch", *[F.bit_xor(f"c{k}").over(before).alias(f"c{k}") for k in (0, 1)])
    turns = turns.join(carried, ["conv_id", "stretch"], "left")
    sums = [F.col(f"s{k}").bitwiseXOR(F.coalesce(f"c{k}", F.lit(0))) for k in (0, 1)]

    def name(parts: list[Column]) -> Column:
        return F.concat_ws("-", *[F.hex(p) for p in parts])

    above = name([s.bitwiseXOR(F.col(f"h{k}")) for k, s in enumerate(sums)])
    parent = F.when(F.col("depth") == 1, F.lit(ROOT)).otherwise(above)
    return turns.select("conv_id", "depth", "n_bytes", name(sums).alias("node"), parent.alias("parent"))


def _split_large(state: DataFrame, through: DataFrame, work_dir: str, limit: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split components at their centroids until none has more than ``limit`` turns below its top.

    Returns the nodes of the small components, and the centroids with their
    final totals.
    """
    small, done, n = [], [], 0
    while True:
        sizes = state.where(F.col("node") == F.col("top")).select("top", F.col("size").alias("whole"))
        small.append(state.join(sizes.where(F.col("whole") <= limit), "top", "left_semi"))
        large = sizes.where(F.col("whole") > limit)
        if large.isEmpty():
            return small, done
        large = _stored(state.join(large, "top"), f"{work_dir}/large-{n}")
        # Nodes with half of a component below them lie on one way down; the last one is the centroid.
        half = large.where(2 * F.col("size") >= F.col("whole"))
        last = F.max_by(F.struct("node", "conv_id", "depth", "size"), "depth").alias("c")
        centroids = _stored(half.groupBy("top").agg(last).select("top", "c.*"), f"{work_dir}/centroids-{n}")

        at = centroids.select("top", "node", F.col("depth").alias("cut"))
        below = through.join(at, "node").select("top", "conv_id", "cut")
        child = through.select("conv_id", (F.col("depth") - 1).alias("cut"), F.col("node").alias("child"))
        below = below.join(child, ["conv_id", "cut"], "left")
        parted = large.join(below, ["top", "conv_id"], "left")
        parted = _stored(parted.withColumn("under", F.coalesce(F.col("depth") - F.col("cut"), F.lit(-1))), f"{work_dir}/parted-{n}")
        cut_off = parted.where("under >= 0").groupBy("top").agg(*[F.sum(f"own_{c}").alias(f"cut_{c}") for c in SUMS])
        cut_off = _stored(cut_off.join(centroids, "top"), f"{work_dir}/cut-{n}")

        gained = {c: F.col(c) + F.coalesce(F.col(f"cut_{c}"), F.lit(0)) for c in SUMS}
        split = parted.where("under = 0").join(cut_off.select("top", *[f"cut_{c}" for c in SUMS]), "top")
        done.append(split.select("node", *[(gained[c] - F.col(f"own_{c}")).alias(c) for c in SUMS]))
        way = cut_off.select("top", "conv_id", "size", F.col("depth").alias("cut"), *[f"cut_{c}" for c in SUMS])
        way = through.join(way, "conv_id").where(F.col("depth") < F.col("cut"))
        way = way.select("top", "node", F.col("size").alias("cut_size"), *[f"cut_{c}" for c in SUMS])
        upper = parted.where("under < 0").join(way, ["top", "node"], "left")
        upper = upper.withColumns({**gained, "size": F.col("size") - F.coalesce("cut_size", F.lit(0))})
        lower = parted.where("under > 0").withColumn("top", F.col("child"))
        state = _stored(upper.select(*state.columns).union(lower.select(*state.columns)), f"{work_dir}/state-{n + 1}")
        n += 1


def _sum_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the own values of all nodes to those above them, within components that follow each other."""

    def summed(rows: pa.Table) -> pa.RecordBatch:
        nodes = rows.column("node").to_pylist()
        place = {node: i for i, node in enumerate(nodes)}
        # The top's parent is in another component.
        parent = np.array([place.get(p, -1) for p in rows.column("parent").to_pylist()])
        depth = rows.column("depth").to_numpy()
        own = np.stack([rows.column(f"own_{c}").to_numpy() for c in SUMS], axis=1)
        below = own.copy()
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            level = level[parent[level] >= 0]
            np.add.at(below, parent[level], below[level])
        totals = [pa.array(rows.column(c).to_numpy() + (below - own)[:, k]) for k, c in enumerate(SUMS)]
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), *totals], ["node", *SUMS])

    kept: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        kept = table if kept is None else pa.concat_tables([kept, table])
        top = kept.column("top").combine_chunks()
        first = int(np.argmax(np.asarray(top.to_pylist(), object) == top[-1].as_py())) if len(top) else 0
        if first > COMPONENT:  # whole components, up to the last one's first row
            yield summed(kept.slice(0, first))
            kept = kept.slice(first)
    if kept is not None and kept.num_rows:
        yield summed(kept)


def member_digests(members: DataFrame, work_dir: str) -> DataFrame:
    """``node, ends_sha256``: the digest of the ascending, comma-joined ``conv_id`` of each node.

    Ids are joined in pieces of a bounded length. A node with one piece is
    hashed in place; the pieces of the others stream through one hash each.
    """
    places = ranked(members.select("node", "conv_id"), "node", ["conv_id"], f"{work_dir}/members")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = places.groupBy("node", F.floor(F.col("rank") / MEMBERS).alias("piece"), "total").agg(ids.alias("ids"))
    pieces = _stored(pieces, f"{work_dir}/member-ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            out = []
            for name, text in zip(batch.column("node").to_pylist(), batch.column("ids"), strict=True):
                if name != node:
                    if node is not None:
                        out.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.string()) for k in (0, 1)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    many = pieces.where(F.col("total") > MEMBERS).repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    one = pieces.where(F.col("total") <= MEMBERS).select("node", F.sha2("ids", 256).alias("ends_sha256"))
    return one.union(many.mapInArrow(digest, "node string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, work_dir: str, limit: int = COMPONENT) -> DataFrame:
    """A row for each node of the trie of ``turns`` (``conv_id, depth, said, n_bytes``; depth from 1, no gaps).

    ``conversations`` has each ``conv_id`` once, with its number of turns in
    ``total``; those of none are members of the root alone. Columns:
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` and
    ``ends_sha256``. No conversations give no rows, not even a root.
    """
    sha_of_nothing = hashlib.sha256(b"").hexdigest()
    lengths = conversations.select("conv_id", "total")
    through = _stored(_prefixes(turns).join(lengths, "conv_id"), f"{work_dir}/prefixes")
    summary = [
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("total") - F.col("depth") + 1).alias("size"),
    ]
    nodes = through.groupBy("node", "parent", "depth").agg(*summary, F.max("n_bytes").alias("n_bytes"))
    top = lengths.withColumn("depth", F.lit(0).cast("long")).groupBy("depth").agg(*summary)
    root = top.select(F.lit(ROOT), F.lit(None).cast("string"), "depth", "conv_id", "n_convs", "size", F.lit(0).cast("long"))
    nodes = _stored(nodes.union(root), f"{work_dir}/nodes")
    children = nodes.where(F.col("parent").isNotNull()).groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])
    own = {
        "own_n_leaves": (F.col("n_children") == 0).cast("long"),
        "own_saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes"),
    }
    nodes = _stored(nodes.withColumns(own), f"{work_dir}/tree")

    state = nodes.select("node", "parent", "depth", "conv_id", "size", *own, *[F.col(f"own_{c}").alias(c) for c in SUMS])
    state = _stored(state.withColumn("top", F.lit(ROOT)), f"{work_dir}/state-0")
    small, done = _split_large(state, _with_root(through, lengths), work_dir, limit)
    totals = None
    for part in small:
        part = part.repartition("top").sortWithinPartitions("top").mapInArrow(_sum_small, "node string, n_leaves long, saved_tokens long")
        totals = part if totals is None else totals.union(part)
    for part in done:
        totals = totals.union(part)

    ends = through.where(F.col("depth") == F.col("total")).select("node", "conv_id")
    ends = ends.union(lengths.where(F.col("total") == 0).select(F.lit(ROOT), "conv_id"))
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(named, "parent", "left").join(totals, "node").join(member_digests(ends, work_dir), "node", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *SUMS,
        F.coalesce("ends_sha256", F.lit(sha_of_nothing)).alias("ends_sha256"),
    )


def _with_root(through: DataFrame, lengths: DataFrame) -> DataFrame:
    """``conv_id, depth, node`` for every node that a conversation passes, the root included."""
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"))
    return through.select("conv_id", "depth", "node").union(roots)


def with_borrowed_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations in groups of five ids, each opened with the first turns of its group's first one.

    Conversation ``c`` takes ``crc32(c) % 9`` turns from there, or all if there
    are fewer, in place of as many of its own. ``turns`` is as
    ``numbered_turns`` gives it. Returns the new turns and conversations.
    """
    conversations = turns.groupBy("conv_id").agg(F.max("total").alias("own"))
    taken = F.crc32(F.col("conv_id").cast("string")) % 9
    source = F.col("conv_id") - F.col("conv_id") % 5
    sizes = conversations.select(F.col("conv_id").alias("source"), F.col("own").alias("lent"))
    openings = conversations.select("conv_id", "own", taken.alias("taken"), source.alias("source")).join(sizes, "source", "left")
    openings = openings.withColumn("lent", F.least("taken", F.coalesce("lent", F.lit(0))))

    lent = turns.where(F.col("rank") < 8).select(F.col("conv_id").alias("source"), "rank", "said", "n_bytes")
    opened = openings.join(lent, "source").where(F.col("rank") < F.col("lent"))
    kept = turns.where(F.col("rank") >= taken).join(openings.select("conv_id", "taken", "lent"), "conv_id")
    new = opened.select("conv_id", (F.col("rank") + 1).alias("depth"), "said", "n_bytes").union(
        kept.select("conv_id", (F.col("rank") - F.col("taken") + F.col("lent") + 1).alias("depth"), "said", "n_bytes")
    )
    total = F.col("lent") + F.greatest(F.col("own") - F.col("taken"), F.lit(0))
    return new, openings.select("conv_id", total.alias("total"))


def shared_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, once each is opened with turns that its group shares."""
    folder = workspace(spark, "prefix-trie")
    turns = numbered_turns(read_table(spark, tables_dir, "conversations"), f"{folder}/turns")
    turns, conversations = with_borrowed_openings(_stored(turns, f"{folder}/numbered"))
    return prefix_trie(turns, _stored(conversations, f"{folder}/conversations"), folder)
