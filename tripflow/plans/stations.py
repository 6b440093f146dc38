"""Stations over time: their names, the bikes to carry between them overnight, and how many
bikes will leave them.

Station ids and names are exact text. All days and months are UTC.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import tables
from tripflow.functions.time import day_of

# Days whose departures the forecast learns from, counted back from its first day.
LEARNED_DAYS = 56
TEST_DAYS, FUTURE_DAYS = 28, 7


def station_name_history(trips: DataFrame) -> DataFrame:
    """The name each station bore, in which months.

    Both ends of a trip name a station; a month's name is the one seen most often, on a tie
    the first in code-point order, and lasts until a month with another. Ends without an id,
    name or date don't count; repeated rows count again. One row per unbroken run of months:
    station_id, name, from_month, to_month (NULL for a station's latest run).
    """
    def sighting(end: str) -> Column:
        return F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("name"),
                        F.trunc(day_of(f"{end}_date"), "month").alias("month"))

    seen = trips.select(F.inline(F.array(sighting("start"), sighting("end")))).where(
        "station_id IS NOT NULL AND name IS NOT NULL AND month IS NOT NULL")
    names = (seen.groupBy("station_id", "month", "name").agg(F.count("*").alias("n"))
             .groupBy("station_id", "month").agg(F.min(F.struct((-F.col("n")).alias("rarity"), "name")).alias("usual"))
             .select("station_id", "month", F.col("usual.name").alias("name")))
    by_month = Window.partitionBy("station_id").orderBy("month")
    runs = names.withColumn("last", F.lag("name").over(by_month)).where("last IS NULL OR last <> name")
    return runs.select("station_id", "name", F.col("month").alias("from_month"),
                       F.add_months(F.lead("month").over(by_month), -1).alias("to_month"))


def nightly_rebalancing_plan(trips: DataFrame) -> DataFrame:
    """How many bikes to carry between which stations each night, so that every station opens
    with as many as it had that morning.

    A trip moves a bike on the day it ends. Stations with bikes to spare are lined up, most
    first, and so are those that lack bikes; ties go by id. The nth spare bike goes to the
    nth missing one. Rows without a bike, station or time take no part, and repeated rows are
    one trip. Columns: ride_day, from_station_id, to_station_id, bikes.

    Each station covers a stretch of its line. Where a stretch begins on either line, a new
    pair of stations begins, so one pass along the day's stretches gives the plan.
    """
    columns = ["bike_id", "start_date", "start_station_id", "end_date", "end_station_id"]
    moved = trips.select(*columns).where(" AND ".join(f"{c} IS NOT NULL" for c in columns)).distinct()

    def end(station: str, change: int) -> Column:
        return F.struct(F.col(station).alias("station_id"), F.lit(change).alias("change"))

    surplus = (
        moved.select(day_of("end_date").alias("ride_day"), F.inline(F.array(end("start_station_id", -1), end("end_station_id", 1))))
        .groupBy("ride_day", "station_id").agg(F.sum("change").alias("surplus")).where("surplus <> 0")
        .withColumn("spare", F.col("surplus") > 0).withColumn("bikes", F.abs("surplus"))
    )
    line = Window.partitionBy("ride_day", "spare").orderBy(F.desc("bikes"), "station_id").rowsBetween(Window.unboundedPreceding, 0)
    stretches = surplus.withColumn("until", F.sum("bikes").over(line)).withColumn("since", F.col("until") - F.col("bikes"))
    begins = stretches.groupBy("ride_day", "since").agg(
        F.max(F.when(F.col("spare"), F.col("station_id"))).alias("giver"),
        F.max(F.when(~F.col("spare"), F.col("station_id"))).alias("taker"), F.max("until").alias("until"))
    along = Window.partitionBy("ride_day").orderBy("since")
    # The last stretches of both lines end at the same bike, the day's last.
    return begins.select(
        "ride_day", F.last("giver", ignorenulls=True).over(along).alias("from_station_id"),
        F.last("taker", ignorenulls=True).over(along).alias("to_station_id"),
        (F.coalesce(F.lead("since").over(along), F.col("until")) - F.col("since")).alias("bikes"))


def _expected(departures: DataFrame, first: str, days: int) -> DataFrame:
    """Forecasts for each of the ``days`` days from the date ``first``, learned from the
    :data:`LEARNED_DAYS` before it: a station's daily mean, times how busy the whole network
    is on that day of the week. Columns: ride_day, station_id, forecast."""
    start = F.to_date(F.lit(first))
    learned = departures.where((F.col("ride_day") < start) & (F.col("ride_day") >= F.date_sub(start, LEARNED_DAYS)))
    level = learned.groupBy("station_id").agg((F.sum("departures") / LEARNED_DAYS).alias("level"))
    week = {r.weekday: r.n for r in learned.groupBy(F.dayofweek("ride_day").alias("weekday")).agg(F.sum("departures").alias("n")).collect()}
    mean = sum(week.values()) / 7 or 1.0
    rhythm = F.array(*[F.lit(week.get(weekday, 0) / mean) for weekday in range(1, 8)])
    return departures.select("station_id").distinct().join(level, "station_id", "left").select(
        "station_id", F.coalesce("level", F.lit(0.0)).alias("level"),
        F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("ride_day"),
    ).select("ride_day", "station_id", (F.col("level") * F.get(rhythm, F.dayofweek("ride_day") - 1)).alias("forecast"))


def station_demand_forecast(trips: DataFrame) -> DataFrame:
    """Bikes expected to leave each station on each of the next seven days, and on the last 28
    days beside those that did leave.

    Forecasts for the last 28 days are learned only from trips before them, those for the
    coming days from all. Stations without a departure before the last 28 days are left out,
    as are trips without a start or start station. Columns: ride_day, station_id, departures
    (NULL for coming days), forecast.
    """
    departures = (trips.select(day_of("start_date").alias("ride_day"), F.col("start_station_id").alias("station_id"))
                  .where("ride_day IS NOT NULL AND station_id IS NOT NULL")
                  .groupBy("ride_day", "station_id").agg(F.count("*").alias("departures")))
    last = departures.agg(F.max("ride_day")).first()[0]
    if last is None:
        return departures.withColumn("forecast", F.lit(0.0))
    tested, coming = last - timedelta(days=TEST_DAYS - 1), last + timedelta(days=1)
    known = departures.where(F.col("ride_day") < F.lit(tested)).select("station_id").distinct()
    departures = departures.join(known, "station_id", "left_semi")
    past = _expected(departures, str(tested), TEST_DAYS).join(departures, ["ride_day", "station_id"], "left").select(
        "ride_day", "station_id", F.coalesce("departures", F.lit(0)).alias("departures"), "forecast")
    future = _expected(departures, str(coming), FUTURE_DAYS).select(
        "ride_day", "station_id", F.lit(None).cast("long").alias("departures"), "forecast")
    return past.unionByName(future)


def station_name_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names by month, so that renamed and misspelt stations can be reported as one."""
    return station_name_history(tables.trips(spark, tables_dir))


def nightly_rebalancing_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The van's load between every two stations, night by night."""
    return nightly_rebalancing_plan(tables.trips(spark, tables_dir))


def station_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures to expect next week, with four weeks of proof."""
    return station_demand_forecast(tables.trips(spark, tables_dir))


# DuckDB statements of what the jobs return, over a view ``trips``.
STATION_NAME_HISTORY_SQL = """
WITH seen AS (
  SELECT start_station_id AS id, start_station_name AS name, date_trunc('month', timezone('UTC', start_date)) AS m FROM trips
  UNION ALL
  SELECT end_station_id, end_station_name, date_trunc('month', timezone('UTC', end_date)) FROM trips
), usual AS (
  SELECT id, m, name FROM seen WHERE id IS NOT NULL AND name IS NOT NULL AND m IS NOT NULL GROUP BY id, m, name
  QUALIFY row_number() OVER (PARTITION BY id, m ORDER BY count(*) DESC, name) = 1
), runs AS (
  SELECT * FROM usual QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY id ORDER BY m)
)
SELECT id AS station_id, name, CAST(m AS DATE) AS from_month,
       CAST(lead(m) OVER (PARTITION BY id ORDER BY m) - INTERVAL 1 MONTH AS DATE) AS to_month
FROM runs
"""

# Bike by bike: the nth spare one is matched with the nth missing one.
NIGHTLY_REBALANCING_PLAN_SQL = """
WITH moved AS (
  SELECT DISTINCT bike_id, start_date, start_station_id AS s, end_date, end_station_id AS e FROM trips
  WHERE bike_id IS NOT NULL AND start_date IS NOT NULL AND start_station_id IS NOT NULL
    AND end_date IS NOT NULL AND end_station_id IS NOT NULL
), surplus AS (
  SELECT day, id, sum(change)::BIGINT AS n FROM (
    SELECT CAST(timezone('UTC', end_date) AS DATE) AS day, s AS id, -1 AS change FROM moved
    UNION ALL SELECT CAST(timezone('UTC', end_date) AS DATE), e, 1 FROM moved)
  GROUP BY ALL
), bikes AS (
  SELECT day, id, n > 0 AS spare, row_number() OVER (PARTITION BY day, n > 0 ORDER BY abs(n) DESC, id) AS nth
  FROM (SELECT day, id, n, unnest(range(abs(n))) FROM surplus WHERE n <> 0)
)
SELECT a.day AS ride_day, a.id AS from_station_id, b.id AS to_station_id, count(*) AS bikes
FROM bikes a JOIN bikes b ON a.day = b.day AND a.nth = b.nth AND a.spare AND NOT b.spare
GROUP BY ALL
"""
