"""Pack tokenized documents into as few sequences of a fixed length as possible.

Lengths are whole numbers up to the sequence length, so the documents of each
length are counted, and the packing is planned on these counts alone, whatever
the number of documents. Large lengths are put in groups of equal numbers of
documents and rounded up to the longest in the group. A linear programme over
these few sizes gives configurations, which say how many documents of each
group share a sequence. The documents themselves then take the places of the
rounded ones, and the small documents go where they fit best.

The plan is a short table of runs: so many documents of one length, from such
a rank on, go to consecutive sequences. Every document looks up its run.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.session import workspace
from barlake.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
GROUPS = 48
# Shares of a sequence up to which a document may count as small.
SMALL = (1 / 8, 1 / 4, 1 / 2)
PIECE_SCHEMA = "piece int, start long, length int, ids_crc32 long, task int, at long"


# ---- tokens


# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """The ids that a byte-level BPE tokenizer's JSON definition gives a text, special tokens included.

    A fast encoder of the same vocabulary does the work. It gives up on very
    long runs of white space; those texts go to the tokenizer's own library.
    """

    def __init__(self, definition: str):
        self.fast = fast_encoding(definition)
        self.definition = definition
        self.exact = None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if self.exact is None:
                from tokenizers import Tokenizer

                self.exact = Tokenizer.from_str(self.definition)
                self.exact.no_truncation()
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


def fast_encoding(definition: str):
    """An encoder with the vocabulary of a byte-level BPE tokenizer's JSON definition."""
    import tiktoken

    parts = json.loads(definition)
    model, split = parts["model"], parts["pre_tokenizer"]
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    plain = split == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if model["type"] != "BPE" or parts["normalizer"] or not plain or merged != sorted(merged):
        raise ValueError("not a byte-level BPE tokenizer whose ids follow its merges")
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


_encoders: dict[str, TextEncoder] = {}


def _encoder(digest: str, definition) -> TextEncoder:
    """The worker's encoder for a broadcast tokenizer file; it keeps the last one."""
    if digest not in _encoders:
        _encoders.clear()
        _encoders[digest] = TextEncoder(definition.value)
    return _encoders[digest]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document (columns ``id, text``), numbered within their length and task by ``at``.

    A document is its ids and ``end_id``. One longer than ``capacity`` is cut
    so that every piece but the first is full.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    digest = hashlib.sha256(definition.encode()).hexdigest()
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(digest, shipped), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            owners, rows = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), end_id).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    owners.append(i)
                    rows.append((k, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, seen[b - a]))
                    seen[b - a] += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)]
            names = [name.split()[0] for name in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owners, pa.int64())), *arrays], ["id", *names])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(cut, f"id {id_type}, {PIECE_SCHEMA}")


# ---- the plan


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How many pieces of each size to put in a sequence, and in how many sequences, at the least number of these.

    Solves the linear programme by adding the configuration that pays most at
    the current prices until none pays, and rounds down.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    used = demand / np.diag(patterns)
    order = np.argsort(sizes, kind="stable")
    sorted_sizes = sizes[order]
    fitting = np.searchsorted(sorted_sizes, np.arange(capacity + 1), "right")
    for _ in range(40 * len(sizes)):
        inverse = np.linalg.inv(patterns)
        prices = inverse.sum(axis=0)[order]
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sorted_sizes[0]), capacity + 1):
            options = prices[: fitting[room]] + worth[room - sorted_sizes[: fitting[room]]]
            k = int(np.argmax(options))
            if options[k] > 0:
                worth[room], last[room] = options[k], k
        if worth[capacity] <= 1 + 1e-6:
            break
        pattern, room = np.zeros(len(sizes)), capacity
        while room > 0 and last[room] >= 0:
            pattern[order[last[room]]] += 1
            room -= int(sorted_sizes[last[room]])
        change = inverse @ pattern
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = np.where(change > 1e-9, used / change, np.inf)
        out = int(np.argmin(steps))
        step = steps[out]
        used = np.maximum(used - step * change, 0)
        patterns[:, out], used[out] = pattern, step
    return [(p.astype(int), int(n + 1e-6)) for p, n in zip(patterns.T, used, strict=True) if n >= 1]


class Plan:
    """Runs of pieces in sequences: ``length, first rank, number, first sequence, offset``.

    ``counts`` has the number of pieces of each length; those above ``small``
    of the capacity are placed by configurations of ``groups`` rounded lengths.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int, small: float):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.left = dict(counts)  # pieces of each length without a place; they are taken by rank
        self.counts = dict(counts)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: first sequence, number
        self._place_large([n for n in counts if n > small * capacity], groups)
        for length in sorted(self.left, reverse=True):
            self._place_best(length)

    def _put(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.counts[length] - self.left[length], n, sequence, offset))
        self.left[length] -= n

    def _place_large(self, lengths: list[int], groups: int) -> None:
        """Fill configurations of rounded lengths with pieces, the longest of each group first."""
        total = sum(self.counts[n] for n in lengths)
        size = -(-total // groups) if total else 1
        queues: list[list[list[int]]] = [[]]
        space = size
        for length in sorted(lengths, reverse=True):
            n = self.counts[length]
            while n:
                if not space:
                    queues.append([])
                    space = size
                queues[-1].append([length, min(n, space)])
                space, n = space - min(n, space), n - min(n, space)
        if not total:
            return
        sizes = np.array([q[0][0] for q in queues])
        for pattern, times in configurations(sizes, np.array([sum(n for _, n in q) for q in queues]), self.capacity):
            slots = [self._take(queues[g], times) for g in np.repeat(np.arange(len(sizes)), pattern)]
            while slots and slots[0]:
                n = min(slot[0][1] for slot in slots)
                offset = 0
                for slot in slots:
                    length = slot[0][0]
                    self._put(length, n, self.sequences, offset)
                    offset += length
                    slot[0][1] -= n
                    if not slot[0][1]:
                        slot.pop(0)
                self.room[self.capacity - offset].append((self.sequences, n))
                self.sequences += n

    @staticmethod
    def _take(queue: list[list[int]], n: int) -> list[list[int]]:
        taken = []
        while n:
            step = min(n, queue[0][1])
            taken.append([queue[0][0], step])
            queue[0][1] -= step
            n -= step
            if not queue[0][1]:
                queue.pop(0)
        return taken

    def _place_best(self, length: int) -> None:
        """Put all pieces of a length where the least room is left, in new sequences if none has room."""
        while self.left[length]:
            room = min((r for r, found in self.room.items() if r >= length and found), default=None)
            if room is None:
                room = self.capacity
                n = -(-self.left[length] // (room // length))
                self.room[room].append((self.sequences, n))
                self.sequences += n
            first, n = self.room[room].pop()
            each = min(room // length, self.left[length])
            filled = min(n, self.left[length] // each)
            for k in range(each):
                self._put(length, filled, first, self.capacity - room + k * length)
            self.room[room - each * length].append((first, filled))
            if n > filled:
                self.room[room].append((first + filled, n - filled))


def best_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The plan with the fewest sequences among several bounds between small and large lengths.

    Rounding pays where a few large pieces fill a sequence; where one does,
    or small pieces are rare, a higher bound wastes less.
    """
    return min((Plan(counts, capacity, GROUPS, small) for small in SMALL), key=lambda plan: plan.sequences)


def pack(docs: DataFrame, tokenizer_path: str, work_dir: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The place of every piece of every document (columns ``id, text``) in sequences of ``capacity`` tokens.

    Returns ``id, piece, start, length, ids_crc32, sequence_id, offset``. A null
    text counts as empty and is its end id alone; repeated rows and null ids
    are documents of their own. An empty table needs no sequence.
    """
    spark = docs.sparkSession
    token_pieces(docs, tokenizer_path, capacity, end_id).write.parquet(f"{work_dir}/pieces")
    pieces = spark.read.parquet(f"{work_dir}/pieces")
    per_task = pieces.groupBy(F.col("task").alias("_task"), F.col("length").alias("_length")).agg(F.count(F.lit(1)).alias("_n"))
    per_task.write.parquet(f"{work_dir}/counts")
    per_task = spark.read.parquet(f"{work_dir}/counts")
    # One row for each length at most, whatever the number of documents.
    counts = {r["_length"]: r["n"] for r in per_task.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    runs = np.array(sorted(best_plan(counts, capacity).runs), np.int64).reshape(-1, 5)
    plan = spark.sparkContext.broadcast(runs)

    earlier = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_task.select("_task", "_length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranks = pieces.join(shifts, (F.col("task") == F.col("_task")) & (F.col("length") == F.col("_length")))
    ranks = ranks.select("id", "piece", "start", "length", "ids_crc32", (F.col("at") + F.col("_before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        starts = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            run = np.searchsorted(starts, (length << 48) + rank, "right") - 1
            sequence = runs[run, 3] + rank - runs[run, 1]
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(runs[run, 4])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length int, ids_crc32 long, sequence_id long, offset long"
    return ranks.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    packed = pack(docs, f"{folder}/{TOKENIZER_FILE}", workspace(spark, "packing"))
    return packed.withColumnRenamed("id", "doc_id").withColumn("length", F.col("length").cast("long"))
