"""When leaders changed: in the keyed table, and while late trips kept arriving.

Both jobs follow one value per bike through the moments ("steps") at which a day changed,
and need the day's largest value after each step. They take it from the segment tree that
the incremental leaders use, so work grows with the changes, not with bikes times moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import tables
from tripflow.functions.time import day_of
from tripflow.operators.aggregate import sum_parts
from tripflow.plans.inbox import largest_after_each_step, running_totals, spans_by_node, tree_levels
from tripflow.plans.messages import TRIP_FIELDS_SQL, decode_messages
from tripflow.schemas import TRIP_TEXT_BIKE_SCHEMA


def _numbered(changes: DataFrame, time: str) -> tuple[DataFrame, int]:
    """The moments (ride_day, ``time``) of ``changes``, numbered from 1 within each day, and
    the largest such number."""
    moments = changes.select("ride_day", time).distinct().withColumn(
        "step", F.row_number().over(Window.partitionBy("ride_day").orderBy(time)))
    return moments, moments.agg(F.max("step")).first()[0] or 0


def leader_history(writes: DataFrame) -> DataFrame:
    """Which bike the keyed leader table showed as each day's leader, from when until when.

    A key (max_date, bike_id) holds its latest write; of writes at the same time the larger
    value wins, and NULL beats any number. A day's leader is the row with the largest value,
    on a tie the lowest bike; with only NULLs the day has none. One row per unbroken period
    with the same bike and value: max_date, shown_from, shown_until (NULL while it lasts),
    bike_id, max_duration. Writes without a date, bike or time take no part.
    """
    known = writes.where("max_date IS NOT NULL AND bike_id IS NOT NULL AND write_time IS NOT NULL")
    values = known.groupBy(F.col("max_date").alias("ride_day"), "bike_id", "write_time").agg(
        F.when(F.count("max_duration") == F.count("*"), F.max("max_duration")).alias("value"))
    moments, last = _numbered(values, "write_time")
    levels = tree_levels(last)
    until = F.lead("step").over(Window.partitionBy("ride_day", "bike_id").orderBy("step"))
    held = values.join(moments, ["ride_day", "write_time"]).select(
        "ride_day", "bike_id", F.col("step").alias("start"), F.coalesce(until, F.lit(last + 1)).alias("end"),
        F.when(F.col("value").isNotNull(), F.struct("value", (-F.col("bike_id").cast("long")).alias("before"))).alias("total"),
    ).where(F.col("total").isNotNull())
    largest = largest_after_each_step(spans_by_node(held, levels), moments, levels)
    by_time = Window.partitionBy("ride_day").orderBy("step")
    changes = (
        moments.join(largest, ["ride_day", "step"], "left")
        .withColumn("shown_before", F.lag("day_max").over(by_time))
        .where(~F.col("day_max").eqNullSafe(F.col("shown_before")))
    )
    return changes.withColumn("shown_until", F.lead("write_time").over(by_time)).where(F.col("day_max").isNotNull()).select(
        F.col("ride_day").alias("max_date"), F.col("write_time").alias("shown_from"), "shown_until",
        (-F.col("day_max.before")).cast("int").alias("bike_id"), F.col("day_max.value").alias("max_duration"))


def leader_settling_times(messages: DataFrame) -> DataFrame:
    """For each day with leaders, when the set of leading bikes last changed as trip messages
    arrived, how often it had changed, and when the day's last trip arrived.

    Leaders are judged on exact totals, all ties kept, a NULL bike allowed; messages of the
    same time arrive together. A total that only grows is no change. Messages without a day
    or a duration take no part. Columns: max_date, settled_at, lead_changes (the first
    leaders not included), complete_at.

    The sets before and after a moment are equal if both are as large as what they share.
    Shared are leaders that rode at that moment and lead both times and, if the largest
    total stayed the same, all leaders that did not ride.
    """
    rides = decode_messages(messages, TRIP_TEXT_BIKE_SCHEMA, keep=("msg_ts",)).select(
        day_of("start_date").alias("ride_day"), "bike_id", "msg_ts", "duration"
    ).where("ride_day IS NOT NULL AND duration IS NOT NULL")
    partials = rides.groupBy("ride_day", "bike_id", "msg_ts").agg(*sum_parts("duration"))
    moments, last = _numbered(partials, "msg_ts")
    levels = tree_levels(last)
    totals = running_totals(partials.join(moments, ["ride_day", "msg_ts"]), last)

    # The largest total after each step, and how many bikes have it.
    node = ["ride_day", "level", "node"]
    at_node = spans_by_node(totals, levels).groupBy(*node, "total").agg(F.count("*").alias("bikes"))
    top_of_node = at_node.groupBy(*node).agg(F.max(F.struct("total", "bikes")).alias("top"))
    paths = moments.select("ride_day", "step", "msg_ts", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")).withColumn(
        "node", F.expr("shiftright(step, level)"))
    after = (
        paths.join(top_of_node, node).groupBy("ride_day", "step", "msg_ts", F.col("top.total").alias("total"))
        .agg(F.sum("top.bikes").alias("bikes"))
        .groupBy("ride_day", "step", "msg_ts").agg(F.max(F.struct("total", "bikes")).alias("now"))
        .withColumn("past", F.lag("now").over(Window.partitionBy("ride_day").orderBy("step")))
    )
    rode = totals.select("ride_day", F.col("start").alias("step"), F.col("total").alias("new"),
                         F.lag("total").over(Window.partitionBy("ride_day", "bike_id").orderBy("start")).alias("old"))
    led = F.coalesce(F.col("old") == F.col("past.total"), F.lit(False))
    leads = F.col("new") == F.col("now.total")
    moves = after.join(rode, ["ride_day", "step"]).groupBy("ride_day", "step", "msg_ts", "now", "past").agg(
        F.count_if(led).alias("led"), F.count_if(led & leads).alias("stayed"))
    resting = F.when(F.col("now.total") == F.col("past.total"), F.col("past.bikes") - F.col("led")).otherwise(0)
    shared = F.col("stayed") + resting
    same = F.coalesce((shared == F.col("now.bikes")) & (shared == F.col("past.bikes")), F.lit(False))
    return moves.groupBy(F.col("ride_day").alias("max_date")).agg(
        F.max(F.when(~same, F.col("msg_ts"))).alias("settled_at"), (F.count_if(~same) - 1).alias("lead_changes"),
        F.max("msg_ts").alias("complete_at"))


def leader_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What dashboards on the keyed leader table displayed over time."""
    return leader_history(tables.leader_writes(spark, tables_dir))


def leader_settling_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long to wait for late trips before a day's leaders can be published."""
    return leader_settling_times(tables.topic_table(spark, tables_dir, "trip_messages"))


# DuckDB statements of what the jobs return. They list every bike at every moment of a day.
LEADER_HISTORY_SQL = """
WITH vals AS (
  SELECT max_date, bike_id, timezone('UTC', write_time) AS t,
         CASE WHEN count(max_duration) = count(*) THEN max(max_duration) END AS v
  FROM leader_writes GROUP BY ALL
), moments AS (
  SELECT DISTINCT max_date, t FROM vals
), standing AS (
  SELECT m.max_date, m.t, w.bike_id, arg_max({'v': w.v}, w.t).v AS v
  FROM moments m JOIN vals w ON w.max_date = m.max_date AND w.t <= m.t GROUP BY ALL
), leader AS (
  SELECT max_date, t, first(bike_id ORDER BY v DESC, bike_id) FILTER (v IS NOT NULL) AS bike_id, max(v) AS v
  FROM standing GROUP BY ALL
), changes AS (
  SELECT * FROM leader
  WINDOW w AS (PARTITION BY max_date ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR (bike_id, v) IS DISTINCT FROM (lag(bike_id) OVER w, lag(v) OVER w)
)
SELECT max_date, shown_from, shown_until, bike_id, v AS max_duration
FROM (SELECT *, t AS shown_from, lead(t) OVER (PARTITION BY max_date ORDER BY t) AS shown_until FROM changes)
WHERE v IS NOT NULL
"""

LEADER_SETTLING_TIMES_SQL = f"""
WITH decoded AS ({TRIP_FIELDS_SQL}), rides AS (
  SELECT CAST(timezone('UTC', start_date) AS DATE) AS d, bike_id, timezone('UTC', msg_ts) AS t, CAST(duration AS DOUBLE) AS s
  FROM decoded JOIN (SELECT topic_partition, msg_offset, msg_ts FROM trip_messages) USING (topic_partition, msg_offset)
  WHERE start_date IS NOT NULL AND duration IS NOT NULL
), moments AS (
  SELECT DISTINCT d, t FROM rides
), standing AS (
  SELECT m.d, m.t, r.bike_id, sum(r.s) AS total FROM moments m JOIN rides r ON r.d = m.d AND r.t <= m.t GROUP BY ALL
), leaders AS (
  SELECT d, t, list(coalesce(bike_id, 'no bike') ORDER BY bike_id) AS bikes
  FROM (SELECT * FROM standing QUALIFY total = max(total) OVER (PARTITION BY d, t)) GROUP BY ALL
), changes AS (
  SELECT d, t, lag(bikes) OVER (PARTITION BY d ORDER BY t) IS DISTINCT FROM bikes AS changed FROM leaders
)
SELECT d AS max_date, max(t) FILTER (changed) AS settled_at, count(*) FILTER (changed) - 1 AS lead_changes, max(t) AS complete_at
FROM changes GROUP BY ALL
"""
