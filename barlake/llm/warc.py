"""Web archives: writing pages as WARC records and reading them back in splits.

Every record is a gzip member of its own, so a reader can start anywhere in a
file: it looks for the gzip magic bytes, keeps a candidate only if the member
decodes to a WARC header, and reads the records that begin inside its byte
range. Payloads that repeat are written once; the others are revisit records
that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import workspace
from barlake.sources import storage
from barlake.sources.tables import read_table

SPLIT_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string,"
    " payload_bytes long, payload_digest string, payload binary"
)
_READ = 1 << 20


def _open_store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as the cluster's settings resolve it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str, level: int = 6
) -> bytes:
    """One gzip member: a response, or a revisit without payload if ``refers_to`` names another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s+", "%20", uri) if uri else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": REVISIT if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> None:
    """Write ``record_id, target_uri, payload, refers_to`` rows as ``part-N.warc.gz`` files, one per partition.

    A task writes under a name of its own and renames the file when it is
    whole, so a task that runs again replaces its file. An empty partition
    leaves no file, and an empty table an empty folder. ``record_id`` must be
    a URI; a null payload is empty.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = qualified(records.sparkSession, folder)
    storage.make_dir(records.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(folder)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}.warc.gz"
        draft, out, n = f"{base}/_draft-{task.taskAttemptId()}-{name}", None, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "target_uri", "payload", "refers_to")), strict=True):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(draft, compression=None)
                record_id, uri, payload, refers_to = (v.as_py() for v in row)
                out.write(format_record(record_id, uri, payload or b"", refers_to, date))
                n += 1
        if out is not None:
            out.close()
            store.move(draft, f"{base}/{name}")
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    rows = records.select("record_id", "target_uri", "payload", "refers_to")
    rows.mapInArrow(write, "n long").agg(F.sum("n")).collect()


def _next_member(file, size: int, start: int, end: int) -> int | None:
    """Where the first WARC member at or after ``start`` begins, if that is before ``end``."""
    at, tail = start, b""
    while at - len(tail) < end:
        file.seek(at)
        chunk = tail + file.read(min(_READ, size - at))
        offset, at = at - len(tail), at + len(chunk) - len(tail)
        found = chunk.find(MAGIC)
        while found >= 0 and offset + found < end:
            file.seek(offset + found)
            try:
                if zlib.decompressobj(31).decompress(file.read(4096), 16).startswith(b"WARC/"):
                    return offset + found
            except zlib.error:
                pass
            found = chunk.find(MAGIC, found + 1)
        if at >= size:
            return None
        tail = chunk[-2:]
    return None


def read_members(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """The decoded members that begin in ``[start, end)``, each read to its end."""
    at = _next_member(file, size, start, end)
    while at is not None and at < end:
        file.seek(at)
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            chunk = file.read(_READ // 16)
            if not chunk:
                raise EOFError(f"the member at byte {at} is cut off")
            at += len(chunk)
            parts.append(unpacker.decompress(chunk))
        at -= len(unpacker.unused_data)
        yield b"".join(parts)
        if at >= size:
            return
        file.seek(at)
        if file.read(3) != MAGIC:  # padding between members
            at = _next_member(file, size, at, end)


def parse_record(member: bytes) -> tuple:
    """A record's fields in the order of ``RECORD_SCHEMA``."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    if kind == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        n_bytes, digest, payload = int(length[1]) if length else None, fields["WARC-Payload-Digest"].split(":")[-1], None
    else:
        n_bytes, digest = len(payload), payload_digest(payload)
    refers_to = fields.get("WARC-Refers-To")
    return (
        fields["WARC-Record-ID"].strip("<>"), kind, fields.get("WARC-Target-URI"),
        refers_to.strip("<>") if refers_to else None, n_bytes, digest, payload,
    )


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """All records of the ``*.warc.gz`` files below ``folder``, with the columns of ``RECORD_SCHEMA``.

    Files are read in ranges of ``split_bytes``, each by its own task. Lengths
    and digests are those of the payload as read; a revisit has no payload and
    reports what its headers state. Without ``payloads`` that column is null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)))
    splits = files.load(folder).select("path", "length", starts.alias("start"))
    schema = pa.schema(
        [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in
         (c.split() for c in RECORD_SCHEMA.split(","))]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = _open_store(split["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for member in read_members(file, split["length"], split["start"], split["start"] + split_bytes):
                        record = parse_record(member)
                        rows.append(record if payloads else (*record[:-1], None))
                        held += len(member) if payloads else 1_000
                        if held > 16 << 20:
                            yield _batch(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, schema)

    return splits.repartition(max(1, splits.count())).mapInArrow(scan, RECORD_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def mark_revisits(pages: DataFrame, payload: Column, least_bytes: int = 0) -> DataFrame:
    """``page_id, refers_to`` of the pages whose payload a page with a smaller id has too."""
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n_bytes"))
    digests = digests.where(F.col("n_bytes") >= least_bytes)
    groups = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = digests.join(groups, "digest").where(F.col("page_id") != F.col("refers_to"))
    return later.select("page_id", "refers_to").distinct()


def archive_pages(spark: SparkSession, tables_dir: str, revisit_from_bytes: int = 0) -> DataFrame:
    """Archive all web pages, read the archives back and list their records."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    revisits = mark_revisits(pages, payload, revisit_from_bytes)
    name = "urn:page:"
    records = pages.join(revisits, "page_id", "left").select(
        F.concat(F.lit(name), F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        payload.alias("payload"),
        F.concat(F.lit(name), F.col("refers_to")).alias("refers_to"),
    )
    folder = workspace(spark, "warc")
    write_archives(records, folder)

    def page(record: str) -> Column:
        return F.substring_index(record, ":", -1).cast("long")

    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
