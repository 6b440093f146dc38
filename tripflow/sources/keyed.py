"""The keyed leader table.

A keyed table holds one current row per primary key; writing a key again
replaces its row, so repeated writes are harmless and nothing is ever deleted.
Against Cassandra that is the store's own upsert. Offline, the table is a log of
write batches under one folder, each batch in its own sub-folder that a retry of
the same batch overwrites; reading applies last-write-wins per key. Every so many
batches the latest writes are kept as a snapshot beside the log, and reading takes the
newest snapshot and the batches written since.

The version of a write orders its columns from most to least significant (a
write time, then optional tie-breakers). Among writes with an equal version the
larger value wins and a NULL value beats any number, as Cassandra resolves
writes that carry the same timestamp. Against Cassandra only the key and value
columns are written: each micro-batch is reduced to its last write per key, and
batches land in processing order under the store's own write timestamps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.operators.aggregate import latest_by_key
from tripflow.sources.endpoints import Endpoint


@dataclass(frozen=True)
class KeyedTable:
    """Where the table lives, its key and value columns, and the version order."""

    endpoint: Endpoint
    keys: tuple[str, ...] = ("max_date", "bike_id")
    values: tuple[str, ...] = ("max_duration",)
    version: tuple[str, ...] = ("write_time",)
    schema: StructType | None = None
    #: Batches of one writer after which a new snapshot is written.
    compact_every: int = 100

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.values]


def _latest_writes(writes: DataFrame, table: KeyedTable) -> DataFrame:
    order = [F.col(v).desc_nulls_last() for v in table.version]
    order += [F.col(v).desc_nulls_first() for v in table.values]
    return latest_by_key(writes, list(table.keys), order)


def current_rows(writes: DataFrame, table: KeyedTable) -> DataFrame:
    """The table's current rows from a log of its writes: per key, the write with
    the greatest version; on equal versions the larger value, NULL first."""
    return _latest_writes(writes, table).select(*table.columns)


def _paths(spark: SparkSession, path: str, pattern: str) -> DataFrame | None:
    """(file, *groups of ``pattern``) for the Parquet files below ``path``; None without any folder."""
    try:
        files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return files.where(F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).alias("folder"), F.regexp_extract("path", pattern, 2).alias("writer"),
        F.regexp_extract("path", pattern, 3).cast("long").alias("number"),
    ).distinct()


def _snapshots(table: KeyedTable) -> str:
    return f"{table.endpoint.path.rstrip('/')}-snapshots"


def _newest_snapshot(spark: SparkSession, table: KeyedTable) -> str | None:
    """The folder of the newest snapshot. What a snapshot covers is written last, so one
    without that is unfinished and passed over."""
    found = _paths(spark, _snapshots(table), r"^(.*/snapshot=()([0-9]+))/covers/[^/]+$")
    newest = None if found is None else found.orderBy(F.desc("number")).first()
    return None if newest is None else newest.folder


def _log_since(spark: SparkSession, table: KeyedTable, snapshot: str | None) -> DataFrame:
    """(folder, writer, number) of the write batches that the snapshot doesn't cover."""
    batches = _paths(spark, table.endpoint.path, r"^(.*/batch=([^/]*)([0-9]{12}))/[^/]+$")
    if batches is None:
        return spark.createDataFrame([], "folder string, writer string, number long")
    if snapshot is None:
        return batches
    covered = spark.read.parquet(f"{snapshot}/covers")
    return batches.join(covered, "writer", "left").where("through IS NULL OR number > through").drop("through")


def _writes(spark: SparkSession, table: KeyedTable, snapshot: str | None, batches: DataFrame) -> DataFrame | None:
    folders = [row.folder for row in batches.select("folder").collect()]
    if snapshot is not None:
        folders.append(f"{snapshot}/rows")
    return spark.read.options(**table.endpoint.options).parquet(*folders) if folders else None


def compact(spark: SparkSession, table: KeyedTable) -> None:
    """Keep the latest write of each key as a new snapshot.

    Nothing is deleted: readers that began before go on with what they found. A snapshot
    covers, for each writer, its batches up to a number, so that batches written meanwhile,
    by this or other writers, count as newer.
    """
    snapshot = _newest_snapshot(spark, table)
    batches = _log_since(spark, table, snapshot).persist()
    writes = _writes(spark, table, snapshot, batches)
    if writes is not None and not batches.isEmpty():
        number = 0 if snapshot is None else int(snapshot.rsplit("=", 1)[1]) + 1
        folder = f"{_snapshots(table)}/snapshot={number}"
        _latest_writes(writes, table).write.mode("overwrite").parquet(f"{folder}/rows")
        covered = batches.select("writer", F.col("number").alias("through"))
        if snapshot is not None:
            covered = covered.unionByName(spark.read.parquet(f"{snapshot}/covers"))
        covered.groupBy("writer").agg(F.max("through").alias("through")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/covers")
    batches.unpersist()


def scan_keyed_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Full scan of the table's current rows.

    An offline table that was never written is empty; that needs ``schema``, the
    schema of the current rows. Of one with snapshots, the newest is read, and the
    batches that it doesn't cover.
    """
    ep = table.endpoint
    if not ep.is_files:
        return spark.read.format(ep.format).options(**ep.options).load().select(*table.columns)
    snapshot = _newest_snapshot(spark, table)
    if snapshot is not None:
        return current_rows(_writes(spark, table, snapshot, _log_since(spark, table, snapshot)), table)
    try:
        writes = spark.read.options(**ep.options).option("recursiveFileLookup", "true").parquet(ep.path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND" and table.schema is not None:
            return spark.createDataFrame([], table.schema)
        raise
    return current_rows(writes, table)


def write_batch(batch: DataFrame, table: KeyedTable, batch_id: int, unique_keys: bool = False,
                writer: str = "") -> None:
    """Upsert one batch of rows carrying the key, value and version columns.

    The batch is first reduced to its last write per key, so one key is written
    once per batch; ``unique_keys`` skips that step for batches that already hold
    one row per key. Offline the batch lands in ``batch=<writer><id>`` and a retried
    batch replaces its own files only; every ``table.compact_every`` batches a snapshot
    follows.
    """
    rows = batch.select(*table.columns, *table.version)
    latest = rows if unique_keys else _latest_writes(rows, table)
    ep = table.endpoint
    if not ep.is_files:
        latest.select(*table.columns).write.format(ep.format).options(**ep.options).mode("append").save()
        return
    latest.write.mode("overwrite").parquet(f"{ep.path}/batch={writer}{batch_id:012d}")
    if (batch_id + 1) % table.compact_every == 0:
        compact(batch.sparkSession, table)
