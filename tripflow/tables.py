"""Locating input tables: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import LEADER_WRITE_SCHEMA, TOPIC_SCHEMA, TRIP_LINE_SCHEMA, TRIP_SCHEMA
from tripflow.sources.files import scan_parquet


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips, read under the declared schema (columns bound by name)."""
    return scan_parquet(spark, table_path(tables_dir, "trips"), TRIP_SCHEMA)


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV trip files as lines: (file_name, arrived, line_no, value)."""
    return scan_parquet(spark, table_path(tables_dir, "trip_lines"), TRIP_LINE_SCHEMA)


def topic_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A recorded message topic: (topic_partition, msg_offset, msg_ts, value)."""
    return scan_parquet(spark, table_path(tables_dir, name), TOPIC_SCHEMA)


def leader_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write made to the keyed leader table."""
    return scan_parquet(spark, table_path(tables_dir, "leader_writes"), LEADER_WRITE_SCHEMA)
