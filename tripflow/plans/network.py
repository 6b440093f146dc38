"""The stations as a network, in which every trip is a link from its start to its end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import tables
from tripflow.workspace import new_folder

# How often a walk through the network follows a trip; otherwise it starts anew at any station.
FOLLOWED = 0.85
# Steps between two looks at how much the weights still move.
STEPS = 5
# Largest error of a weight, all of which are at least 1.
TOLERANCE = 1e-8


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hops(trips: DataFrame) -> DataFrame:
    """Columns origin, station, share: of the trips from ``origin``, those that end at
    ``station``. Every station also has a hop to itself, of share 0 if no trip makes it."""
    routes = (trips.select(F.col("start_station_id").alias("origin"), F.col("end_station_id").alias("station"))
              .where("origin IS NOT NULL AND station IS NOT NULL").groupBy("origin", "station").agg(F.count("*").alias("trips")))
    routes = _written(routes, "station-routes")
    itself = routes.select(F.explode(F.array("origin", "station")).alias("origin")).distinct().select(
        "origin", F.col("origin").alias("station"), F.lit(0).cast("long").alias("trips"))
    leaving = routes.groupBy("origin").agg(F.sum("trips").alias("leaving"))
    return (routes.unionByName(itself).groupBy("origin", "station").agg(F.sum("trips").alias("trips"))
            .join(leaving, "origin", "left")
            .select("origin", "station", F.coalesce(F.col("trips") / F.col("leaving"), F.lit(0.0)).alias("share")))


def station_importance(trips: DataFrame) -> DataFrame:
    """How much of the network's riding leads to each station, directly or through others.

    Think of an endless walk: from a station it mostly (:data:`FOLLOWED`) follows one of the
    trips that start there, and otherwise, or where none does, goes on from any station. A
    station's importance is the share of steps that the walk spends there. Trips without a
    start or end station don't count; repeated rows count again. One row per station:
    station_id, importance. The values add up to 1.

    The shares are proportional to weights w with w = 1 + FOLLOWED * (the weights that trips
    bring in). This is applied again and again to a table of one row per station. Trips are
    read once and counted per route.
    """
    hops = _written(_hops(trips), "station-hops")
    itself = F.col("origin") == F.col("station")
    weights = hops.where(itself).select(F.col("station").alias("origin"), F.lit(1.0).alias("weight"))
    while True:
        for _ in range(STEPS):
            weights = hops.join(weights, "origin").groupBy("station").agg(
                (1 + FOLLOWED * F.sum(F.col("share") * F.col("weight"))).alias("weight"),
                F.max(F.when(itself, F.col("weight"))).alias("before"),
            ).withColumnRenamed("station", "origin")
        weights = _written(weights, "station-weights")
        stations, before, total, moved = weights.agg(
            F.count("*"), F.sum("before"), F.sum("weight"), F.sum(F.abs(F.col("weight") - F.col("before")))).first()
        # Later steps move the weights by at most FOLLOWED times as much as the step before.
        if not stations or moved * FOLLOWED / (1 - FOLLOWED) <= TOLERANCE:
            break
        # Scaled so that the sum of all weights is right at once, and only their shares still move.
        scale = stations / (stations + before - total)
        weights = weights.select("origin", (1 + scale * (F.col("weight") - 1)).alias("weight"))
    if not stations:
        return weights.select(F.col("origin").alias("station_id"), F.col("weight").alias("importance"))
    least = (1 - FOLLOWED) / stations
    return weights.select(F.col("origin").alias("station_id"), F.greatest(F.col("weight") / total, F.lit(least)).alias("importance"))


def station_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations by how much riding leads to them, to decide where docks matter most."""
    return station_importance(tables.trips(spark, tables_dir))
