"""Small file-system helpers over Hadoop's FileSystem API.

They touch metadata only (listing, existence, modification times) and work
on any Hadoop-compatible store that the cluster's paths name. Listing many
files goes through Spark's own parallel file listing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the data files below ``path``, recursively, skipping hidden ones."""
    if not exists(spark, path):
        return []
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(path)
        .select("path")
    )
    names = [r[0] for r in found.collect()]
    return sorted(p for p in names if not p.rsplit("/", 1)[-1].startswith(("_", ".")))


def mean_file_bytes(spark: SparkSession, path: str) -> float:
    """The mean size of the files below ``path`` (0 if there are none)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return 0.0
    found = fs.getContentSummary(p)
    return found.getLength() / max(found.getFileCount(), 1)


def publish_in_order(spark: SparkSession, paths: list[str], start_ms: int, step_ms: int = 1000) -> None:
    """Give files strictly rising modification times, in list order.

    Spark's file stream source takes new files in modification-time order,
    so this fixes the order in which a stream reads files that one parallel
    job wrote at once.
    """
    if not paths:
        return
    jvm = spark.sparkContext._jvm
    fs, _ = _fs_and_path(spark, paths[0])
    for i, path in enumerate(paths):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(path), start_ms + i * step_ms, -1)
    last = fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(paths[-1])).getModificationTime()
    if abs(last - (start_ms + (len(paths) - 1) * step_ms)) >= 1000:
        raise RuntimeError(f"{paths[-1]}: this store keeps no set modification times, so a stream would read files in any order")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (a metadata operation), creating ``dst``'s folder."""
    jvm = spark.sparkContext._jvm
    fs, s = _fs_and_path(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    fs.rename(s, d)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, unless they exist."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
