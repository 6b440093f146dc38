"""Daily leaders from typed trips: which bike was ridden longest each day.

Day is the UTC calendar date of ``start_date``; a trip over midnight counts for
its start day. Totals are sums of non-NULL durations per (day, bike), every
repeated row counting again. A NULL bike is an ordinary group and can lead;
rows with a NULL day and groups with a NULL total take no part in ranking.
Ties are judged on the exact totals before the total is truncated to an INT.

Plan shape: one scan of three columns, a partial and a final hash aggregate
(exchange on day and bike), then a rank window on day whose top-rank filter
becomes a partial group limit before the second exchange, so only each task's
tied leaders per day cross it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import tables
from tripflow.functions.numeric import truncate_to_int
from tripflow.functions.text import join_fields
from tripflow.operators.aggregate import daily_totals, group_argmax, group_max, rows_at_group_max
from tripflow.sources.files import write_lines
from tripflow.workspace import new_folder


def daily_leaders(trips: DataFrame) -> DataFrame:
    """Every bike whose daily total equals its day's largest total.

    Columns: max_date DATE, bike_id (the input's type), max_duration INT
    (truncated toward zero, clamped to the 32-bit range).
    """
    totals = daily_totals(trips, day="max_date", total="total")
    top = rows_at_group_max(totals, "max_date", "total")
    return top.select("max_date", "bike_id", truncate_to_int("total").alias("max_duration"))


def daily_single_leader(trips: DataFrame) -> DataFrame:
    """Exactly one bike per day: the largest total, ties to the lowest bike_id in
    that column's own order (numeric for INT, text order for STRING), NULL last."""
    totals = daily_totals(trips, day="max_date", total="total").where(
        F.col("max_date").isNotNull() & F.col("total").isNotNull()
    )
    top = group_argmax(totals, "max_date", "total", "bike_id")
    return top.select("max_date", "bike_id", truncate_to_int("total").alias("max_duration"))


def daily_max_total(trips: DataFrame) -> DataFrame:
    """The largest per-bike total of each day, the NULL day included; not truncated."""
    totals = daily_totals(trips, day="max_date", total="total")
    return group_max(totals, "max_date", "total", "max_duration")


def leader_text_lines(leaders: DataFrame) -> DataFrame:
    """Leader rows as unquoted 'yyyy-MM-dd,bike,total' lines (NULL as empty text)."""
    return leaders.select(join_fields(["max_date", "bike_id", "max_duration"]).alias("value"))


def daily_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily leaders of the trips table, all ties kept."""
    return daily_leaders(tables.trips(spark, tables_dir))


def daily_bike_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total duration per (UTC start day, bike): ride_day, bike_id, total_duration."""
    return daily_totals(tables.trips(spark, tables_dir))


def daily_max_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest per-bike total per day: max_date, max_duration DOUBLE."""
    return daily_max_total(tables.trips(spark, tables_dir))


def daily_single_leader_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leader per day with the lowest-bike tie rule."""
    return daily_single_leader(tables.trips(spark, tables_dir))


def daily_leader_text_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily leaders as text lines without a header and read them back."""
    out = new_folder(spark, "leader-lines")
    write_lines(leader_text_lines(daily_leaders(tables.trips(spark, tables_dir))), out)
    return spark.read.text(out)


# DuckDB statements of what the jobs above return, over a view ``trips``.
_TOTALS_SQL = """
  SELECT CAST(timezone('UTC', start_date) AS DATE) AS ride_day, bike_id,
         sum(CAST(duration AS DOUBLE)) AS total
  FROM trips GROUP BY ALL
"""
_INT_CLAMP = "CAST(trunc(greatest(least(total, 2147483647), -2147483648)) AS INTEGER)"

DAILY_LEADERS_SQL = f"""
WITH totals AS ({_TOTALS_SQL})
SELECT ride_day AS max_date, bike_id, {_INT_CLAMP} AS max_duration
FROM totals
WHERE ride_day IS NOT NULL AND total IS NOT NULL
QUALIFY total = max(total) OVER (PARTITION BY ride_day)
"""

DAILY_BIKE_TOTALS_SQL = f"""
WITH totals AS ({_TOTALS_SQL})
SELECT ride_day, bike_id, total AS total_duration FROM totals
"""

DAILY_MAX_TOTAL_SQL = f"""
WITH totals AS ({_TOTALS_SQL})
SELECT ride_day AS max_date, max(total) AS max_duration FROM totals GROUP BY ride_day
"""

DAILY_SINGLE_LEADER_SQL = f"""
WITH totals AS ({_TOTALS_SQL})
SELECT ride_day AS max_date, bike_id, {_INT_CLAMP} AS max_duration
FROM totals
WHERE ride_day IS NOT NULL AND total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ride_day ORDER BY total DESC, bike_id ASC NULLS LAST) = 1
"""

DAILY_LEADER_TEXT_LINES_SQL = f"""
WITH totals AS ({_TOTALS_SQL}),
leaders AS (
  SELECT ride_day, bike_id, {_INT_CLAMP} AS max_duration
  FROM totals
  WHERE ride_day IS NOT NULL AND total IS NOT NULL
  QUALIFY total = max(total) OVER (PARTITION BY ride_day)
)
SELECT strftime(ride_day, '%Y-%m-%d') || ',' || coalesce(CAST(bike_id AS VARCHAR), '') || ','
       || CAST(max_duration AS VARCHAR) AS value
FROM leaders
"""
