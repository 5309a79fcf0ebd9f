"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, in order, on one branch for each value of a column. Every
eight neighbours become the digest of their digests until one is left, the
branch's subroot; the subroots form the trunk in the same way, up to the root.

A branch is cut into aligned blocks of 512 nodes. A block keeps each level as
one text of its nodes' hex digests: a parent is the digest of a fixed-width
part of the level below, and the siblings of a node are the parts beside it.
The blocks' tops are the nodes of the next pass, so a pass shrinks the table
by 512, and no task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.ranking import ranked
from barlake.session import workspace
from barlake.sources.tables import read_table

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
DIGEST = 64
STEPS = "array<struct<left:binary,right:binary>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _part(level: Column, first: Column, n: Column) -> Column:
    """``n`` digests of a level from node ``first`` on, or as many as there are."""
    return F.substring(level, (first * DIGEST + 1).cast("int"), (n * DIGEST).cast("int"))


def _parents(level: Column) -> Column:
    """The next level of a block: the digest of every run of eight nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FANOUT * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_part(level, i * FANOUT, F.lit(FANOUT)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, path: str) -> DataFrame:
    """Write and return blocks of ``nodes`` (``branch, rank, total, node``; ``node.digest`` is the hex digest)."""
    in_order = F.array_sort(F.collect_list(F.struct("rank", "node")))
    blocks = nodes.groupBy("branch", F.floor(F.col("rank") / BLOCK).alias("block"), "total").agg(in_order.alias("nodes"))
    # A branch of more than one block needs all levels, a smaller one as many as leave one node.
    height = F.lit(BLOCK_LEVELS)
    for k in reversed(range(BLOCK_LEVELS)):
        height = F.when(F.col("total") <= FANOUT**k, F.lit(k)).otherwise(height)
    blocks = blocks.select("branch", "block", "total", height.alias("height"), F.col("nodes.node").alias("nodes"))
    blocks = blocks.withColumn("level0", F.array_join("nodes.digest", "").cast("binary"))
    for k in range(1, BLOCK_LEVELS + 1):
        below = F.col(f"level{k - 1}")
        blocks = blocks.withColumn(f"level{k}", F.when(F.col("height") >= k, _parents(below)))
    top = F.coalesce(*[F.col(f"level{k}") for k in reversed(range(BLOCK_LEVELS + 1))])
    blocks.withColumn("top", top.cast("string")).write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _steps(at: Column) -> Column:
    """The siblings left and right of the block's node ``at`` and of its ancestors, up to the root's children."""
    steps = []
    for k in range(BLOCK_LEVELS):
        here = F.floor(at / FANOUT**k)
        start = F.floor(here / FANOUT) * FANOUT
        level = F.col(f"level{k}")
        steps.append(
            F.struct(
                _part(level, start, here - start).alias("left"),
                _part(level, here + 1, start + FANOUT - 1 - here).alias("right"),
            )
        )
    return F.concat(F.slice(F.array(*steps), F.lit(1), F.col("height")), F.col("above"))


def _grow(nodes: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every pass, from the leaves up, and each branch's ``subroot``."""
    passes = []
    while True:
        passes.append(_blocks(nodes, f"{path}-{len(passes)}"))
        blocks = passes[-1]
        if blocks.where(F.col("total") > BLOCK).isEmpty():
            return passes, blocks.select("branch", F.col("top").alias("subroot"))
        nodes = blocks.select(
            "branch",
            F.col("block").alias("rank"),
            F.ceil(F.col("total") / BLOCK).alias("total"),
            F.struct(F.col("top").alias("digest")).alias("node"),
        )


def _with_siblings_above(passes: list[DataFrame], crown: DataFrame) -> DataFrame:
    """The lowest blocks, each with ``above``: the siblings on its way to the root.

    ``crown`` has a row for each branch, with the siblings above its subroot
    in ``above`` and columns that the blocks take over.
    """
    known = crown.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(passes[1:]):
        here = blocks.join(known, ["branch", "block"])
        ways = F.transform("nodes", lambda _, at: F.struct((F.col("block") * BLOCK + at).alias("block"), _steps(at).alias("above")))
        kept = [c for c in crown.columns if c != "above"]
        known = here.select(*kept, F.explode(ways).alias("way")).select(*kept, "way.block", "way.above")
    return passes[0].join(known, ["branch", "block"])


def audited(rows: DataFrame, work_dir: str) -> DataFrame:
    """Build the manifest of ``rows`` and check a copy of them against it.

    ``rows`` has ``id``, ``branch``, ``leaf`` (the row's digest) and ``claim``
    (the digest of the row as the copy has it). The result has the id and leaf
    with ``subroot``, ``root``, ``proof_sha256`` (the digest of the siblings
    from the leaf to the root), ``folded_root`` (the root as the claim and the
    siblings give it) and ``verified``, whether that is the root.

    A branch holds its rows by id, the null id first; rows that share an id are
    ordered by their digests, and repeated rows are leaves of their own. The
    null branch comes first, the others in the order of their UTF-8 bytes. An
    empty table has no root and gives no rows.
    """
    # Never null, and in the same order: the null branch is the empty text.
    branch = F.coalesce(F.concat(F.lit("="), F.col("branch").cast("string")), F.lit(""))
    rows.select("id", branch.alias("branch"), "leaf", "claim").write.parquet(f"{work_dir}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{work_dir}/leaves")
    places = ranked(leaves, "branch", ["id", "leaf", "claim"], f"{work_dir}/ordered")
    node = F.struct("id", F.col("leaf").alias("digest"), "claim")
    passes, subroots = _grow(places.select("branch", "rank", "total", node.alias("node")), f"{work_dir}/branches")

    trunk = ranked(subroots.withColumn("trunk", F.lit("")), "trunk", ["branch"], f"{work_dir}/subroots")
    node = F.struct(F.col("subroot").alias("digest"), F.col("branch").alias("of"))
    trunk = trunk.select(F.col("trunk").alias("branch"), "rank", "total", node.alias("node"))
    trunk_passes, root = _grow(trunk, f"{work_dir}/trunk")
    root = root.select("branch", F.col("subroot").alias("root"), F.array().cast(STEPS).alias("above"))

    def placed(node: Column, at: Column) -> Column:
        return F.struct(node.of.alias("branch"), node.digest.alias("subroot"), _steps(at).alias("above"))

    crown = _with_siblings_above(trunk_passes, root).select("root", F.explode(F.transform("nodes", placed)).alias("s"))

    def checked(leaf: Column, at: Column) -> Column:
        steps = _steps(at)
        siblings = F.aggregate(steps, F.lit(b""), lambda text, s: F.concat(text, s.left, s.right))
        fold = F.aggregate(steps, leaf.claim, lambda below, s: F.sha2(F.concat(s.left, below.cast("binary"), s.right), 256))
        return F.struct(leaf.id.alias("id"), leaf.digest.alias("leaf"), F.sha2(siblings, 256).alias("proof"), fold.alias("folded"))

    blocks = _with_siblings_above(passes, crown.select("s.*", "root"))
    found = blocks.select("subroot", "root", F.explode(F.transform("nodes", checked)).alias("r"))
    return found.select(
        "r.id",
        "r.leaf",
        "subroot",
        "root",
        F.col("r.proof").alias("proof_sha256"),
        F.col("r.folded").alias("folded_root"),
        (F.col("r.folded") == F.col("root")).alias("verified"),
    )


def audit_lower_cased_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check a copy of the documents, in which a third of the texts lost their capitals, against the manifest."""
    docs = read_table(spark, tables_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    digest = row_digest(*rest, F.col("text"))
    copy = F.when(altered, row_digest(*rest, F.translate("text", capitals, capitals.lower()))).otherwise(digest)
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("branch"), digest.alias("leaf"), copy.alias("claim"))
    return audited(rows, workspace(spark, "manifest")).withColumnRenamed("id", "doc_id")
