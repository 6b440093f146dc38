"""Jobs over raw CSV trip files: daily leaders written as CSV (DataFrame and SQL
forms) and the typed conversion of all eleven columns to Parquet.

Files are read under the declared 11-column schema with the header skipped; the
scan is permissive (see :mod:`tripflow.sources.files`). The files may be given as
a folder of CSV files or as a table of their lines; both parse identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow import tables
from tripflow.operators.aggregate import exact_sum_sql
from tripflow.operators.transform import run_sql
from tripflow.plans.leaders import daily_leaders
from tripflow.schemas import LEADER_TEXT_BIKE_SCHEMA, TRIP_SCHEMA, TRIP_TEXT_BIKE_SCHEMA
from tripflow.sources.files import csv_from_lines, scan_csv, write_csv, write_parquet
from tripflow.workspace import new_folder

LEADER_CSV_FILES = 10

# One statement over the view ``trips``: per-(UTC day, bike) totals in a derived
# table, ranked within the day; NULL days and NULL totals never lead.
DAILY_LEADERS_STATEMENT = f"""
SELECT max_date, bike_id,
       CAST(CASE WHEN total >= 2147483647 THEN 2147483647
                 WHEN total <= -2147483648 THEN -2147483648
                 ELSE CAST(total AS INT) END AS INT) AS max_duration
FROM (
  SELECT ride_day AS max_date, bike_id, total,
         rank() OVER (PARTITION BY ride_day ORDER BY total DESC) AS day_rank
  FROM (
    SELECT date_from_unix_date(CAST(floor(unix_seconds(start_date) / 86400) AS INT)) AS ride_day, bike_id,
           {exact_sum_sql('duration')} AS total
    FROM trips
    GROUP BY ride_day, bike_id
  ) AS totals
  WHERE ride_day IS NOT NULL AND total IS NOT NULL
) AS ranked
WHERE day_rank = 1
"""


def trip_files_from_lines(lines: DataFrame, bike_id_text: bool = False) -> DataFrame:
    """Typed trips from a table of CSV lines (``bike_id`` INT, or STRING as typed)."""
    return csv_from_lines(lines, TRIP_TEXT_BIKE_SCHEMA if bike_id_text else TRIP_SCHEMA)


def daily_leaders_csv(trips: DataFrame, out: str, files: int = LEADER_CSV_FILES) -> None:
    """Write daily leaders (ties kept) as CSV with a header in at most ``files``
    files, replacing earlier output in ``out``."""
    write_csv(daily_leaders(trips), out, files=files, mode="overwrite")


def daily_leaders_sql(spark: SparkSession, trips: DataFrame, out: str, files: int = LEADER_CSV_FILES) -> None:
    """The same leaders through one SQL statement over the view ``trips``."""
    write_csv(run_sql(spark, DAILY_LEADERS_STATEMENT, trips=trips), out, files=files, mode="overwrite")


def convert_trips_csv_to_parquet(trips: DataFrame, out: str, files: int | None = None) -> None:
    """Store typed trips as Parquet, compacted into ``files`` files if that is given.

    One file means one writer task, which suits small inputs only.
    Fails rather than overwrite an existing folder.
    """
    write_parquet(trips, out, files=files)


def read_leader_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv(spark, path, LEADER_TEXT_BIKE_SCHEMA)


def daily_leaders_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaders of the raw trip files written as CSV; returns the written rows."""
    out = new_folder(spark, "leaders-csv")
    daily_leaders_csv(trip_files_from_lines(tables.trip_lines(spark, tables_dir), bike_id_text=True), out)
    return read_leader_csv(spark, out)


def daily_leaders_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL form of :func:`daily_leaders_csv_job`."""
    out = new_folder(spark, "leaders-sql")
    daily_leaders_sql(spark, trip_files_from_lines(tables.trip_lines(spark, tables_dir), bike_id_text=True), out)
    return read_leader_csv(spark, out)


def convert_trips_csv_to_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the raw trip files to one Parquet file; returns the stored trips."""
    out = new_folder(spark, "trips-parquet")
    convert_trips_csv_to_parquet(trip_files_from_lines(tables.trip_lines(spark, tables_dir)), out, files=1)
    return spark.read.schema(TRIP_SCHEMA).parquet(out)


def daily_leaders_from_parquet_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the raw trip files to Parquet and rank the bikes from what was written."""
    out = new_folder(spark, "trips-parquet")
    convert_trips_csv_to_parquet(trip_files_from_lines(tables.trip_lines(spark, tables_dir)), out)
    return daily_leaders(spark.read.schema(TRIP_SCHEMA).parquet(out))
