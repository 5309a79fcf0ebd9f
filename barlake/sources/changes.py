"""The versioned gold table, kept as Parquet change rows partitioned by version.

A commit writes only the rows it changes, into its own ``version=N`` folder,
so reading an old version prunes the later folders away. A table may start
from an existing change log (``base``), which it reads but never rewrites;
new versions follow the base's newest version. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlake.operators import versions
from barlake.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, GOLD_COLUMNS
from barlake.session import setting
from barlake.sources import storage

# A task that writes several versions keeps a file of each open, up to this many. Each file buffers one row group.
OPEN_FILES = 64
ROW_GROUP_BYTES = 8 * 1024 * 1024


def normalize_changes(df: DataFrame) -> DataFrame:
    """Change rows with the table's columns and types; absent columns are NULL."""
    cols = []
    for field in CHANGE_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class ChangeTable:
    """A gold table with numbered versions."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        if isinstance(base, str):
            base = spark.read.parquet(base)
        self.base = normalize_changes(base) if base is not None else None
        self._base_latest: int | None = None
        self._own: list[int] | None = None
        self._written: dict[tuple, list[Column]] = {}

    # ---- reading -------------------------------------------------------
    def own_versions(self) -> list[int]:
        """Versions committed to this table's own folder.

        The folder is listed once; as the table's only writer, this object
        keeps the list current as it commits.
        """
        if self._own is None:
            out = []
            for name in storage.list_dirs(self.spark, self.path):
                if name.startswith("version=") and storage.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name.split("=", 1)[1]))
            self._own = sorted(out)
        return self._own

    def changes(self) -> DataFrame:
        """All change rows: the base log, then this table's own versions."""
        parts = []
        if self.base is not None:
            parts.append(self.base)
        if self.own_versions():
            parts.append(self.own_changes())
        if not parts:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def own_changes(self) -> DataFrame:
        """Change rows of this table's own finished versions."""
        if not self.own_versions():
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        # Versions finish in order, so an unfinished one is above all finished ones.
        own = self.spark.read.schema(CHANGE_SCHEMA).option("basePath", self.path).parquet(self.path)
        return own.where(F.col("version") <= self.own_versions()[-1]).select(*CHANGE_COLUMNS)

    def latest_version(self) -> int:
        """The newest version, or -1 for an empty table."""
        own = self.own_versions()
        if own:
            return own[-1]
        if self.base is None:
            return -1
        if self._base_latest is None:
            value = self.base.agg(F.max("version")).first()[0]
            self._base_latest = -1 if value is None else int(value)
        return self._base_latest

    def as_of(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (the newest when ``None``); unknown versions fail."""
        latest = self.latest_version()
        v = latest if version is None else versions.check_version(version, latest)
        return versions.snapshot(self.changes(), v)

    def current(self) -> DataFrame:
        return self.as_of(None)

    def history(self) -> DataFrame:
        return versions.history(self.changes())

    # ---- writing -------------------------------------------------------
    def _check_unfinished(self, version: int) -> None:
        if storage.exists(self.spark, f"{self.path}/version={version}/_SUCCESS"):
            raise RuntimeError(f"version {version} of {self.path} exists; another writer has committed it")

    def _columns(self, operation: str, stream_id: str | None, change_type: str | None) -> list[Column]:
        """The columns of a commit but for its batch, built once: a stream commits the same ones with each small batch."""
        key = (operation, stream_id, change_type)
        if key not in self._written:
            self._written[key] = [
                F.current_timestamp().alias("committed_at"),
                F.lit(operation).alias("operation"),
                (F.col("change_type") if change_type is None else F.lit(change_type)).alias("change_type"),
                *[F.col(c).cast(CHANGE_SCHEMA[c].dataType).alias(c) for c in GOLD_COLUMNS],
                F.lit(stream_id).cast("string").alias("stream_id"),
            ]
        return self._written[key]

    def commit(
        self,
        rows: DataFrame,
        operation: str,
        batch_id: int | None = None,
        stream_id: str | None = None,
        change_type: str | None = None,
    ) -> int | None:
        """Commit change rows as the next version: gold columns, plus ``change_type`` unless one is given for all.

        Returns the new version, or ``None`` when ``rows`` is empty, in which
        case no version is added. A retried commit overwrites an unfinished
        attempt at the same version; a finished version is never overwritten.
        """
        version = self.latest_version() + 1
        self._check_unfinished(version)
        target = f"{self.path}/version={version}"
        batch = F.lit(batch_id).cast("long").alias("batch_id")
        out = rows.select(*self._columns(operation, stream_id, change_type), batch)
        written = Observation()
        out.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(target)
        if not written.get["n"]:
            storage.remove_own(self.spark, target)
            return None
        self.own_versions().append(version)
        return version

    def commit_many(self, rows: DataFrame, operation: str, versions_in_order: list[int]) -> list[int]:
        """Commit change rows that carry their own ``version`` as several versions in one job.

        ``versions_in_order`` lists the versions the rows hold; they must follow
        the newest version without gaps. Each version folder gets its own
        commit marker once the job has written all of them, and commit times
        rise by a millisecond per version. Tasks write the versions side by
        side, so they need not sort their rows by version first.
        """
        if not versions_in_order:
            return []
        first = self.latest_version() + 1
        if versions_in_order != list(range(first, first + len(versions_in_order))):
            raise ValueError("versions must follow the newest version without gaps")
        for v in versions_in_order:
            self._check_unfinished(v)
        offset_us = (F.col("version") - F.lit(first)) * F.lit(1000)
        out = rows.select(
            F.col("version").cast("long"),
            F.timestamp_micros(F.unix_micros(F.current_timestamp()) + offset_us).alias("committed_at"),
            F.lit(operation).alias("operation"),
            F.col("change_type"),
            *[F.col(c).cast(CHANGE_SCHEMA[c].dataType).alias(c) for c in GOLD_COLUMNS],
            F.lit(None).cast("long").alias("batch_id"),
            F.lit(None).cast("string").alias("stream_id"),
        )
        # A retry replaces the folders that an unfinished attempt left.
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
            writer.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("version").parquet(self.path)
        for v in versions_in_order:
            storage.touch(self.spark, f"{self.path}/version={v}/_SUCCESS")
            self.own_versions().append(v)
        return versions_in_order

    def last_batch_id(self, stream_id: str) -> int | None:
        """The newest micro-batch that the stream has committed to any of this table's own versions."""
        if not self.own_versions():
            return None
        return self.own_changes().where(F.col("stream_id") == stream_id).agg(F.max("batch_id")).first()[0]
