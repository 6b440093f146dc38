"""Where the bikes are: bikes in use, bikes moved between stations, station balance, travel
times, impossible trips and ridership, all from typed trips.

Every job works on UTC days and compares station ids as exact text. Windows run within a
day, so neither a busy bike nor a busy station gathers its whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import tables
from tripflow.functions.time import MICROS_PER_DAY, day_number, day_of
from tripflow.operators.aggregate import SUM_PARTS, rounded_sum, sum_parts


def daily_peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """For each day on which a trip starts, the most bikes in use at one moment, and when first.

    A trip has its bike in use from start_date up to, not including, end_date; trips that
    began on earlier days count too. Trips without a bike or either time, and those that
    don't end after their start, take no part. A bike with several trips under way counts
    once. Columns: ride_day, peak_bikes, peak_at.

    Trips are cut at midnight. Within a day, each piece adds only the time that the bike's
    earlier pieces don't cover; then one sweep over the day's starts and ends counts bikes.
    """
    used = (
        trips.where("bike_id IS NOT NULL AND end_date > start_date")
        .select("bike_id", F.unix_micros("start_date").alias("start"), F.unix_micros("end_date").alias("end"))
        .distinct()
    )
    # No day after the last start is reported, so endless trips need no pieces there.
    last_start = trips.where("bike_id IS NOT NULL AND end_date > start_date").agg(F.max(F.unix_micros("start_date"))).first()[0]
    first_day, last_day = day_number(F.col("start")), day_number(F.col("end") - 1)
    reported = F.least(last_day, day_number(F.lit(last_start or 0).cast("long")))
    midnight = F.col("day") * MICROS_PER_DAY
    pieces = (
        used.select("bike_id", "start", "end", F.explode(F.sequence(first_day, reported)).alias("day"))
        .select("bike_id", "day", (F.col("start") >= midnight).alias("begins"), F.greatest("start", midnight).alias("start"),
                F.least("end", midnight + MICROS_PER_DAY).alias("end"))
    )
    earlier = Window.partitionBy("day", "bike_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.col("start"))
    added = pieces.select("day", "begins", F.greatest("start", covered).alias("start"), "end", (F.col("end") > covered).alias("adds"))

    def event(at: Column, change: Column, begins: Column) -> Column:
        return F.struct(at.alias("at"), change.alias("change"), begins.alias("begins"))

    events = added.select("day", F.inline(F.array(
        event(F.col("start"), F.col("adds").cast("long"), F.col("begins")),
        event(F.col("end"), -F.col("adds").cast("long"), F.lit(False)),
    )))
    moments = events.groupBy("day", "at").agg(F.sum("change").alias("change"), F.max("begins").alias("begins"))
    in_use = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    peaks = moments.withColumn("in_use", in_use).groupBy("day").agg(
        F.max(F.struct("in_use", (-F.col("at")).alias("before"))).alias("peak"), F.max("begins").alias("begins")
    )
    return peaks.where("begins").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("ride_day"), F.col("peak.in_use").alias("peak_bikes"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Trips, median and 95th percentile of the duration for each pair of stations.

    A route has a direction. Both percentiles are durations that occur on the route: the
    smallest that at least that share of its trips don't exceed. Trips without either
    station or a duration, or with NaN, take no part; repeated rows count again. Columns:
    start_station_id, end_station_id, trips, median_duration, p95_duration.

    Trips are counted per distinct duration before they are ranked, so that a busy route
    is as long as its durations are various, not as its trips are many.
    """
    route = ["start_station_id", "end_station_id"]
    timed = trips.where("start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration IS NOT NULL AND NOT isnan(duration)")
    counts = timed.groupBy(*route, "duration").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*route).orderBy("duration"))
    total = F.sum("n").over(Window.partitionBy(*route))
    ranked = counts.select(*route, "duration", "n", so_far.alias("so_far"), total.alias("total"))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("duration")))

    return ranked.groupBy(*route).agg(
        F.sum("n").alias("trips"), percentile(50).alias("median_duration"), percentile(95).alias("p95_duration")
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Every time a bike was moved without a rider: its next trip starts at another station
    than its last one ended at, and not before that end.

    A bike's trips follow by start_date, end_date, start_station_id and end_station_id.
    Rows that lack one of these or the bike take no part, and repeated rows are one trip.
    Columns: bike_id, from_station_id, left_at, to_station_id, taken_at.

    Neighbours are found within each day of a bike; only its first and last trip of a day
    are then compared across days.
    """
    columns = ["start_date", "end_date", "start_station_id", "end_station_id"]
    known = trips.select("bike_id", F.struct(*columns).alias("trip")).where(
        " AND ".join(["bike_id IS NOT NULL", *[f"trip.{c} IS NOT NULL" for c in columns]])
    )
    single = known.distinct().withColumn("day", day_of("trip.start_date"))
    within = Window.partitionBy("bike_id", "day").orderBy("trip")
    same_day = single.select("bike_id", F.lag("trip").over(within).alias("last"), F.col("trip").alias("next"))
    ends = single.groupBy("bike_id", "day").agg(F.min("trip").alias("next"), F.max("trip").alias("final"))
    across = ends.select("bike_id", F.lag("final").over(Window.partitionBy("bike_id").orderBy("day")).alias("last"), "next")
    return (
        same_day.unionByName(across)
        .where("last.end_station_id <> next.start_station_id AND next.start_date >= last.end_date")
        .select("bike_id", F.col("last.end_station_id").alias("from_station_id"), F.col("last.end_date").alias("left_at"),
                F.col("next.start_station_id").alias("to_station_id"), F.col("next.start_date").alias("taken_at"))
    )


def daily_station_flow(trips: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per day.

    A trip is a departure on the day it starts, if start_date and start_station_id are
    known, and separately an arrival on the day it ends, if end_date and end_station_id
    are. Repeated rows count again. Columns: ride_day, station_id, departures, arrivals,
    net_change (arrivals minus departures).
    """
    def event(time: str, station: str, leaves: int) -> Column:
        return F.struct(day_of(time).alias("ride_day"), F.col(station).alias("station_id"), F.lit(leaves).alias("leaves"))

    events = trips.select(F.inline(F.array(event("start_date", "start_station_id", 1), event("end_date", "end_station_id", 0))))
    departures, arrivals = F.sum("leaves"), F.sum(1 - F.col("leaves"))
    return events.where("ride_day IS NOT NULL AND station_id IS NOT NULL").groupBy("ride_day", "station_id").agg(
        departures.alias("departures"), arrivals.alias("arrivals"), (arrivals - departures).alias("net_change")
    )


def double_booked_trips(trips: DataFrame) -> DataFrame:
    """Trips that start while the same bike is still out on an earlier one.

    A bike's trips follow by start_date and end_date. Rows without a bike or either time, and
    those that don't end after their start, take no part; repeated rows are one trip.
    Columns: bike_id, start_date, end_date, busy_until (the latest end of any earlier trip).

    Ends are compared within each day of a bike, and the latest end of each day is carried
    into the next ones.
    """
    single = (trips.where("bike_id IS NOT NULL AND end_date > start_date").select("bike_id", "start_date", "end_date").distinct()
              .withColumn("day", day_of("start_date")))
    past = Window.partitionBy("bike_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = single.groupBy("bike_id", "day").agg(F.max("end_date").alias("latest")).select(
        "bike_id", "day", F.max("latest").over(past).alias("carried"))
    earlier = Window.partitionBy("bike_id", "day").orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    same_day = single.withColumn("same_day", F.max("end_date").over(earlier))
    return same_day.join(carried, ["bike_id", "day"]).select(
        "bike_id", "start_date", "end_date", F.greatest("same_day", "carried").alias("busy_until")
    ).where("busy_until > start_date")


def monthly_ridership_report(trips: DataFrame) -> DataFrame:
    """Trips, different bikes and exact riding time per month and rider type, with subtotals.

    In a subtotal, what it covers is NULL: rider_type in a month's, month in a rider type's,
    both overall. Rider types ignore case and outer spaces; without one it is 'unknown'.
    Trips without a start take no part; durations that are NULL or NaN add nothing. Columns:
    month, rider_type, trips, bikes, total_duration.

    Trips are first added up per bike, so that only those sums are repeated for subtotals.
    """
    rider = F.lower(F.trim("subscription_type"))
    per_bike = trips.where("start_date IS NOT NULL").select(
        F.trunc(day_of("start_date"), "month").alias("month"), F.when(rider != "", rider).otherwise("unknown").alias("rider_type"),
        "bike_id", F.nanvl("duration", F.lit(None).cast("float")).alias("duration"),
    ).groupBy("month", "rider_type", "bike_id").agg(F.count("*").alias("n"), *sum_parts("duration"))
    return per_bike.cube("month", "rider_type").agg(
        F.sum("n").alias("trips"), F.count_distinct("bike_id").alias("bikes"), *[F.sum(part).alias(part) for part in SUM_PARTS]
    ).select("month", "rider_type", "trips", "bikes", F.coalesce(rounded_sum(), F.lit(0.0)).alias("total_duration"))


def daily_peak_bikes_in_use_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily peak of bikes in use, to size the fleet."""
    return daily_peak_bikes_in_use(tables.trips(spark, tables_dir))


def route_travel_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual and worst travel times of every route."""
    return route_travel_times(tables.trips(spark, tables_dir))


def bike_relocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every relocation of every bike."""
    return bike_relocations(tables.trips(spark, tables_dir))


def daily_station_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per station and day, to plan which docks to fill or clear."""
    return daily_station_flow(tables.trips(spark, tables_dir))


def double_booked_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impossible trips, which inflate the daily leaders."""
    return double_booked_trips(tables.trips(spark, tables_dir))


def monthly_ridership_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the scheme is used, month by month and by whom."""
    return monthly_ridership_report(tables.trips(spark, tables_dir))


# DuckDB statements of what the jobs above return, over a view ``trips``.
# The most bikes in use are always reached as some trip starts, or at midnight.
DAILY_PEAK_BIKES_IN_USE_SQL = """
WITH used AS (
  SELECT DISTINCT bike_id, timezone('UTC', start_date) AS s, timezone('UTC', end_date) AS e FROM trips
  WHERE bike_id IS NOT NULL AND end_date > start_date
), moments AS (
  SELECT DISTINCT s AS t FROM used UNION SELECT DISTINCT date_trunc('day', s) FROM used
), counted AS (
  SELECT t, count(DISTINCT bike_id) AS n FROM moments JOIN used ON s <= t AND e > t GROUP BY t
)
SELECT CAST(t AS DATE) AS ride_day, max(n) AS peak_bikes, min(t) FILTER (n = top) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY CAST(t AS DATE)) AS top FROM counted)
GROUP BY ALL
"""

ROUTE_TRAVEL_TIMES_SQL = """
SELECT start_station_id, end_station_id, count(*) AS trips,
       quantile_disc(duration, 0.5) AS median_duration, quantile_disc(duration, 0.95) AS p95_duration
FROM trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration IS NOT NULL AND NOT isnan(duration)
GROUP BY ALL
"""

BIKE_RELOCATIONS_SQL = """
WITH single AS (
  SELECT DISTINCT bike_id, start_date, end_date, start_station_id, end_station_id FROM trips
  WHERE bike_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
), paired AS (
  SELECT bike_id, lag(end_station_id) OVER w AS from_station_id, timezone('UTC', lag(end_date) OVER w) AS left_at,
         start_station_id AS to_station_id, timezone('UTC', start_date) AS taken_at
  FROM single
  WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, end_date, start_station_id, end_station_id)
)
SELECT * FROM paired WHERE from_station_id <> to_station_id AND taken_at >= left_at
"""

DAILY_STATION_FLOW_SQL = """
WITH events AS (
  SELECT CAST(timezone('UTC', start_date) AS DATE) AS ride_day, start_station_id AS station_id, 1 AS departs FROM trips
  UNION ALL
  SELECT CAST(timezone('UTC', end_date) AS DATE), end_station_id, 0 FROM trips
)
SELECT ride_day, station_id, sum(departs)::BIGINT AS departures, sum(1 - departs)::BIGINT AS arrivals,
       sum(1 - 2 * departs)::BIGINT AS net_change
FROM events WHERE ride_day IS NOT NULL AND station_id IS NOT NULL
GROUP BY ALL
"""

DOUBLE_BOOKED_TRIPS_SQL = """
SELECT bike_id, timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date,
       timezone('UTC', busy) AS busy_until
FROM (
  SELECT *, max(end_date) OVER (PARTITION BY bike_id ORDER BY start_date, end_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy
  FROM (SELECT DISTINCT bike_id, start_date, end_date FROM trips WHERE bike_id IS NOT NULL AND end_date > start_date)
)
WHERE busy > start_date
"""

MONTHLY_RIDERSHIP_REPORT_SQL = """
WITH rides AS (
  SELECT CAST(date_trunc('month', timezone('UTC', start_date)) AS DATE) AS month,
         coalesce(nullif(lower(trim(subscription_type)), ''), 'unknown') AS rider_type, bike_id,
         CASE WHEN NOT isnan(duration) THEN CAST(duration AS DOUBLE) END AS duration
  FROM trips WHERE start_date IS NOT NULL
)
SELECT month, rider_type, count(*) AS trips, count(DISTINCT bike_id) AS bikes, coalesce(fsum(duration), 0) AS total_duration
FROM rides GROUP BY CUBE (month, rider_type)
"""
