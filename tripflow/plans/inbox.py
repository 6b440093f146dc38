"""Streaming jobs: trip CSV files arriving in an inbox folder, and the trip topic.

* :func:`publish_trip_files` parses each new file once and publishes every row as
  a JSON message (file inbox to topic).
* :func:`archive_trip_messages` replays the topic into a document collection.
* :func:`tail_trip_messages` replays the topic and shows each decoded micro-batch.
* :func:`streaming_daily_totals` keeps running (day, bike) totals in state.
* :func:`incremental_daily_leaders` recomputes, file by file, the leaders of the
  days each file touches and upserts them into the keyed table.

Each keeps its progress in its own checkpoint, so a restart neither repeats nor
skips a file or message.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from tripflow.functions.numeric import truncate_to_int
from tripflow.functions.time import day_of
from tripflow.operators.aggregate import SUM_PARTS, daily_totals, rounded_sum, sum_parts
from tripflow.plans.messages import decode_trip_messages, recorded_topic, trip_messages
from tripflow.schemas import DAILY_TOTAL_SCHEMA, LEADER_SCHEMA, TRIP_SCHEMA, TRIP_TEXT_BIKE_SCHEMA
from tripflow.sources.endpoints import Endpoint, file_store, file_table
from tripflow.sources.keyed import KeyedTable, scan_keyed_table, write_batch
from tripflow.sources.stores import read_documents
from tripflow.streaming.sinks import append_documents_stream, for_each_batch, preview_stream, publish_stream, run_stream, writer_id
from tripflow.streaming.sources import stream_csv, stream_topic
from tripflow.workspace import new_folder


def publish_trip_files(
    spark: SparkSession, inbox: str, topic: Endpoint, checkpoint: str, until: str | float | None = "available"
) -> None:
    """Publish every row of every new CSV file in ``inbox`` as a JSON trip message
    (bike ids as text, NULL columns left out, timestamps in UTC milliseconds)."""
    stream = stream_csv(spark, inbox, TRIP_TEXT_BIKE_SCHEMA)
    run_stream(publish_stream(trip_messages(stream), topic, checkpoint), until)


def archive_trip_messages(
    spark: SparkSession,
    topic: Endpoint,
    collection: Endpoint,
    checkpoint: str,
    until: str | float | None = "available",
) -> None:
    """Append one document per trip message, decoded, from the earliest offset."""
    stream = decode_trip_messages(stream_topic(spark, topic, "earliest"))
    run_stream(append_documents_stream(stream, collection, checkpoint), until)


def tail_trip_messages(
    spark: SparkSession,
    topic: Endpoint,
    checkpoint: str,
    shown: Endpoint,
    until: str | float | None = "available",
) -> None:
    """Replay the topic from the start and show each decoded micro-batch, cells untruncated,
    as lines of text in its own folder under ``shown``. The tasks write the lines."""
    stream = decode_trip_messages(stream_topic(spark, topic, "earliest"))
    run_stream(preview_stream(stream, shown, checkpoint), until)


def running_totals_table(endpoint: Endpoint) -> KeyedTable:
    """Running totals keyed by (ride_day, bike_id), versioned by micro-batch."""
    return KeyedTable(endpoint, keys=("ride_day", "bike_id"), values=("total_duration",), version=("write_batch",),
                      schema=DAILY_TOTAL_SCHEMA)


def streaming_daily_totals(
    spark: SparkSession, inbox: str, totals: KeyedTable, checkpoint: str, until: str | float | None = "available"
) -> None:
    """Running total duration per (UTC start day, bike) over arriving trip files.

    The aggregation state lives in the checkpoint; each micro-batch upserts the
    groups it changed. No watermark is set, so late files count fully.
    """
    running = daily_totals(stream_csv(spark, inbox, TRIP_SCHEMA))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("write_batch", F.lit(batch_id)), totals, batch_id)

    writer = running.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    run_stream(writer, until)


# Month snapshots of running (day, bike) totals, as parts of exact sums, stored under the incremental job's
# totals folder as ride_month=<month>/batch=<micro-batch> (both from folder names).
MONTH_TOTALS_SCHEMA = StructType(
    [
        StructField("ride_day", DateType(), True),
        StructField("bike_id", IntegerType(), True),
        StructField("units", DecimalType(38, 0), True),
        StructField("finer", DoubleType(), True),
        StructField("beside", DoubleType(), True),
        StructField("batch", LongType(), True),
        StructField("ride_month", DateType(), True),
    ]
)


def incremental_leader_table(endpoint: Endpoint) -> KeyedTable:
    """The keyed leader table written file by file, versioned by micro-batch."""
    return KeyedTable(endpoint, version=("write_batch",), schema=LEADER_SCHEMA)


def latest_snapshots(spark: SparkSession, totals: str, months: list[str], before: int) -> list[str]:
    """Folders of the newest snapshot of each month written by a batch before ``before``."""
    pattern = f"{totals}/ride_month={{{','.join(months)}}}/batch=*"
    try:
        files = spark.read.schema(MONTH_TOTALS_SCHEMA).option("basePath", totals).parquet(pattern).inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    newest: dict[str, int] = {}
    for f in files:
        batch = int(f.split("/batch=", 1)[1].split("/", 1)[0])
        month = f.split("/ride_month=", 1)[1].split("/", 1)[0]
        if batch < before and batch > newest.get(month, -1):
            newest[month] = batch
    return [f"{totals}/ride_month={m}/batch={b}" for m, b in sorted(newest.items())]


def _covering_nodes(start: Column, end: Column, levels: int) -> Column:
    """The canonical segment-tree nodes (level, node) that exactly cover the steps
    [start, end): at most two per level, so O(log n) rows per range."""
    nodes = []
    for level in range(levels + 1):
        lo = F.shiftright(start + F.lit((1 << level) - 1), level)
        hi = F.shiftright(end, level)
        nodes.append(F.when((lo < hi) & (lo % 2 == 1), F.struct(F.lit(level).alias("level"), lo.alias("node"))))
        nodes.append(F.when((lo < hi) & (hi % 2 == 1), F.struct(F.lit(level).alias("level"), (hi - 1).alias("node"))))
    return F.filter(F.array(*nodes), lambda n: n.isNotNull())


def _path_nodes(step: Column, levels: int) -> Column:
    """The nodes (level, node) on the path from a step's leaf to the root."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright(step, level).alias("node"))
                     for level in range(levels + 1)])


def running_totals(partials: DataFrame, last: int) -> DataFrame:
    """How long each bike's running total of a day stays what it is.

    ``partials`` holds the parts of one sum per (ride_day, bike_id, step), steps running to
    at most ``last``. One row per span of steps [start, end) with a total: ride_day,
    bike_id, start, end, total.
    """
    by_bike = Window.partitionBy("ride_day", "bike_id").orderBy("step")
    so_far = by_bike.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return partials.select(
        "ride_day", "bike_id", F.col("step").alias("start"), F.coalesce(F.lead("step").over(by_bike), F.lit(last + 1)).alias("end"),
        *[F.sum(part).over(so_far).cast(partials.schema[part].dataType).alias(part) for part in SUM_PARTS],
    ).select("ride_day", "bike_id", "start", "end", rounded_sum().alias("total")).where(F.col("total").isNotNull())


def tree_levels(last: int) -> int:
    """Levels of a segment tree over the steps 0 to ``last``."""
    return max(1, (last + 1).bit_length())


def spans_by_node(spans: DataFrame, levels: int) -> DataFrame:
    """The spans of :func:`running_totals`, once for each tree node that they are made of."""
    return spans.select("ride_day", "bike_id", "start", "total",
                        F.explode(_covering_nodes(F.col("start"), F.col("end"), levels)).alias("n")) \
        .select("ride_day", "bike_id", "start", "total", "n.level", "n.node")


def largest_after_each_step(by_node: DataFrame, steps: DataFrame, levels: int) -> DataFrame:
    """The day's largest running total (``day_max``) after each (ride_day, step) of ``steps``."""
    node_max = by_node.groupBy("ride_day", "level", "node").agg(F.max("total").alias("node_max"))
    return (steps.select("ride_day", "step", F.explode(_path_nodes(F.col("step"), levels)).alias("n"))
            .select("ride_day", "step", "n.level", "n.node")
            .join(node_max, ["ride_day", "level", "node"])
            .groupBy("ride_day", "step").agg(F.max("node_max").alias("day_max")))


def leaders_after_each_file(partials: DataFrame, files: int) -> DataFrame:
    """Each day's leaders as they stand after every file that touches the day,
    reduced to the last value written per (day, bike).

    ``partials`` holds the parts of one sum per (ride_day, bike_id, step), ``step`` being
    the file's place (1..``files``) in arrival order among those that touch the day; step 0
    holds the running totals before the first of these files. A bike's running total is
    constant between the files that touch it, which gives one interval of steps per
    (bike, touch). A day's largest total after step i is then a range maximum over
    the intervals alive at i, and a bike led during an interval exactly when the
    smallest of those maxima over the interval's query steps equals its total.
    Both range queries go through a segment tree over the steps, so every interval
    and step emits O(log files) rows: no pairs of bikes and steps are formed.
    Returns max_date, bike_id and max_duration (the total when last a leader).
    """
    levels = tree_levels(files)
    spans = spans_by_node(running_totals(partials, files), levels)
    day_max = largest_after_each_step(spans, partials.where("step > 0").select("ride_day", "step").distinct(), levels)
    node_min = (day_max.select("ride_day", "day_max", F.explode(_path_nodes(F.col("step"), levels)).alias("n"))
                .select("ride_day", "day_max", "n.level", "n.node")
                .groupBy("ride_day", "level", "node").agg(F.min("day_max").alias("node_min")))
    led = (spans.join(node_min, ["ride_day", "level", "node"])
           .groupBy("ride_day", "bike_id", "start", "total").agg(F.min("node_min").alias("lowest_max"))
           .where(F.col("lowest_max") == F.col("total")))
    last = Window.partitionBy("ride_day", "bike_id").orderBy(F.col("start").desc())
    return led.withColumn("__r", F.row_number().over(last)).where(F.col("__r") == 1).select(
        F.col("ride_day").alias("max_date"), "bike_id", truncate_to_int("total").alias("max_duration"))


def incremental_daily_leaders(
    spark: SparkSession,
    inbox: str,
    table: KeyedTable,
    rejects: str,
    totals: str,
    checkpoint: str,
    until: str | float | None = "available",
    max_files_per_trigger: int | None = None,
) -> None:
    """Take arriving trip files one at a time, in order of arrival (modification
    time, then file name); after each, recompute the leaders of every day the file
    has rows for and upsert them into ``table``.

    A micro-batch may hold many files: :func:`leaders_after_each_file` gives, in
    one pass, exactly the writes that taking its files one by one would make.
    Running totals live under ``totals`` as month snapshots: a micro-batch merges
    the newest earlier snapshot of each month it touches with its files' totals
    and writes that month's new snapshot, so it reads one folder per touched
    month however many files came before; a replayed micro-batch ignores its own
    earlier snapshot. Leaders with a NULL bike go to ``rejects``. Nothing is
    deleted: a former leader keeps the value it had when last written.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        # One pass over the files: totals per (file, day, bike). The files that touch a day
        # are then numbered within it, in arrival order.
        per_file = (batch.groupBy("__file", "__mtime", day_of("start_date").alias("ride_day"), "bike_id")
                    .agg(*sum_parts("duration"))
                    .where(F.col("ride_day").isNotNull()))
        order = per_file.select("ride_day", "__mtime", "__file").distinct().withColumn(
            "step", F.row_number().over(Window.partitionBy("ride_day").orderBy("__mtime", "__file")))
        partials = (per_file.join(order, ["ride_day", "__mtime", "__file"])
                    .select("ride_day", "bike_id", "step", *SUM_PARTS)
                    .withColumn("ride_month", F.trunc("ride_day", "month")).persist())
        leaders = None
        try:
            summary = partials.agg(F.collect_set(F.col("ride_month").cast("string")).alias("months"),
                                   F.max("step").alias("files")).first()
            if summary is None or not summary.months:
                return
            months, files = sorted(summary.months), int(summary.files)
            known = partials
            prior_files = latest_snapshots(spark, totals, months, batch_id)
            if prior_files:
                earlier = spark.read.schema(MONTH_TOTALS_SCHEMA).option("basePath", totals).parquet(*prior_files)
                known = partials.unionByName(earlier.drop("batch").withColumn("step", F.lit(0)))
            snapshot = known.groupBy("ride_month", "ride_day", "bike_id").agg(
                *[F.sum(part).cast(MONTH_TOTALS_SCHEMA[part].dataType).alias(part) for part in SUM_PARTS])
            (snapshot.withColumn("batch", F.lit(batch_id).cast("long")).repartition("ride_month", "ride_day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ride_month", "batch").parquet(totals))
            touched = known.join(partials.select("ride_day").distinct(), "ride_day", "left_semi")
            leaders = leaders_after_each_file(touched, files)
            leaders = leaders.persist()
            leaders.where(F.col("bike_id").isNull()).write.mode("overwrite").parquet(
                f"{rejects}/batch={writer_id(checkpoint)}{batch_id:012d}")
            good = leaders.where(F.col("bike_id").isNotNull()).withColumn("write_batch", F.lit(batch_id))
            write_batch(good, table, batch_id, unique_keys=True)
        finally:
            partials.unpersist()
            if leaders is not None:
                leaders.unpersist()

    files = stream_csv(spark, inbox, TRIP_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    arrived = F.col("arrived") if "arrived" in files.columns else F.col("_metadata.file_modification_time")
    files = files.select("*", F.col("_metadata.file_path").alias("__file"), arrived.alias("__mtime"))
    run_stream(for_each_batch(files, step, checkpoint), until)


def archive_trip_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the recorded trip topic into a new collection; returns its documents."""
    root = new_folder(spark, "trip-archive")
    collection = file_store(f"{root}/collection")
    archive_trip_messages(spark, recorded_topic(tables_dir, "trip_messages"), collection, f"{root}/checkpoint")
    return read_documents(spark, collection, TRIP_TEXT_BIKE_SCHEMA)


def tail_trip_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay and show the recorded trip topic; returns every decoded row."""
    root = new_folder(spark, "trip-tail")
    shown = file_store(f"{root}/shown")
    tail_trip_messages(spark, recorded_topic(tables_dir, "trip_messages"), f"{root}/checkpoint", shown)
    return read_documents(spark, shown, TRIP_TEXT_BIKE_SCHEMA)


class InboxFolders:
    """Fresh topic, stores and checkpoints for one run over an inbox."""

    def __init__(self, spark: SparkSession, name: str):
        root = new_folder(spark, name)
        self.root = root
        self.topic = Endpoint("parquet", f"{root}/topic")
        self.collection = file_store(f"{root}/collection")
        self.table = incremental_leader_table(file_table(f"{root}/table"))
        self.totals = running_totals_table(file_table(f"{root}/totals"))
        self.month_totals = f"{root}/month-totals"
        self.rejects = f"{root}/rejects"
        self.checkpoint = f"{root}/checkpoint"
        self.archive_checkpoint = f"{root}/archive-checkpoint"


def read_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Current rows of a keyed table written by these jobs."""
    return scan_keyed_table(spark, table)
