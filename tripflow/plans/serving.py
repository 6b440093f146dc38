"""The serving chain: leader messages into the keyed table, the keyed table into
the search index, and checks of the keyed table against the trips.

The keyed table's key is (max_date, bike_id), so tied bikes coexist, a replayed
message rewrites the same row, and a day's former leader stays until it is
written again. A stored row's version is its message's (msg_ts, msg_offset,
topic_partition), so the table ends the same whatever the batching or replay.
Rows that cannot be stored (a NULL key, or a total outside the 32-bit range) go
to a rejects folder beside the table, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tripflow import tables
from tripflow.plans.csv_files import convert_trips_csv_to_parquet, trip_files_from_lines
from tripflow.plans.leaders import DAILY_LEADERS_SQL, daily_leaders
from tripflow.plans.messages import decode_messages, leader_reject_reason, publish_daily_leaders, recorded_topic
from tripflow.schemas import LEADER_MESSAGE_SCHEMA, LEADER_SCHEMA, TRIP_SCHEMA
from tripflow.sources.endpoints import Endpoint, file_store, file_table, file_topic
from tripflow.sources.keyed import KeyedTable, scan_keyed_table, write_batch
from tripflow.sources.stores import read_documents, replace_index
from tripflow.streaming.sinks import for_each_batch, run_stream, writer_id
from tripflow.streaming.sources import stream_topic
from tripflow.workspace import new_folder

LEADER_COLUMNS = [f.name for f in LEADER_SCHEMA.fields]
REJECT_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType(), True),
        StructField("msg_offset", LongType(), True),
        StructField("value", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)
MESSAGE_VERSION = ("write_time", "write_offset", "write_partition")


def leader_table(endpoint: Endpoint) -> KeyedTable:
    """The keyed leader table as written by :func:`store_leader_messages`."""
    return KeyedTable(endpoint, version=MESSAGE_VERSION, schema=LEADER_SCHEMA)


def leader_write_log(endpoint: Endpoint) -> KeyedTable:
    """A keyed leader table given as a log of writes versioned by ``write_time``."""
    return KeyedTable(endpoint, version=("write_time",), schema=LEADER_SCHEMA)


def store_leader_batch(batch: DataFrame, batch_id: int, table: KeyedTable, rejects: str, writer: str = "") -> None:
    """Decode one micro-batch of leader messages, set aside rejects, upsert the rest."""
    decoded = decode_messages(batch, LEADER_MESSAGE_SCHEMA, keep=("topic_partition", "msg_offset", "msg_ts", "value"))
    marked = decoded.withColumn("reason", leader_reject_reason(decoded)).persist()
    try:
        (marked.where(F.col("reason").isNotNull())
         .select("topic_partition", "msg_offset", F.col("value").cast("string").alias("value"), "reason")
         .write.mode("overwrite").parquet(f"{rejects}/batch={writer}{batch_id:012d}"))
        good = marked.where(F.col("reason").isNull()).select(
            "max_date", "bike_id", F.col("max_duration").cast("int").alias("max_duration"),
            F.col("msg_ts").alias("write_time"), F.col("msg_offset").alias("write_offset"),
            F.col("topic_partition").alias("write_partition"),
        )
        write_batch(good, table, batch_id, writer=writer)
    finally:
        marked.unpersist()


def store_leader_messages(
    spark: SparkSession,
    topic: Endpoint,
    table: KeyedTable,
    rejects: str,
    checkpoint: str,
    starting: str = "earliest",
    until: str | float | None = "available",
    max_per_trigger: int | None = None,
) -> None:
    """Stream leader messages into the keyed table; progress is kept in
    ``checkpoint`` so a restart resumes without storing anything twice.
    ``max_per_trigger`` bounds a micro-batch (offsets on Kafka, files offline)."""
    stream = stream_topic(spark, topic, starting, max_per_trigger, checkpoint)
    writer = for_each_batch(stream, lambda b, i: store_leader_batch(b, i, table, rejects, writer_id(checkpoint)), checkpoint)
    run_stream(writer, until)


def export_leader_table(spark: SparkSession, table: KeyedTable, index: Endpoint) -> None:
    """Replace the index's contents with the table's current rows, unchanged."""
    replace_index(scan_keyed_table(spark, table), index)


def stale_leader_rows(current: DataFrame) -> DataFrame:
    """Current rows that are no longer their day's leader: another row of the same
    day has a larger total, or the row's own total is NULL."""
    day_max = F.max("max_duration").over(Window.partitionBy("max_date"))
    stale = current.where("max_date IS NOT NULL").withColumn("__day_max", day_max).where(
        F.col("max_duration").isNull() | (F.col("__day_max") > F.col("max_duration"))
    )
    return stale.select(*LEADER_COLUMNS)


def reconcile_leader_table(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys whose presence or total differs between the stored and computed leaders.

    status is 'missing' (computed only), 'stale' (stored only) or 'changed'.
    """
    s = stored.select("max_date", "bike_id", F.col("max_duration").alias("stored_duration"),
                      F.lit(True).alias("__stored"))
    c = computed.where(F.col("bike_id").isNotNull()).select(
        "max_date", "bike_id", F.col("max_duration").alias("computed_duration"), F.lit(True).alias("__computed"))
    both = s.join(c, ["max_date", "bike_id"], "full_outer")
    status = (
        F.when(F.col("__computed").isNull(), F.lit("stale"))
        .when(F.col("__stored").isNull(), F.lit("missing"))
        .when(~F.col("stored_duration").eqNullSafe(F.col("computed_duration")), F.lit("changed"))
    )
    return both.select("max_date", "bike_id", status.alias("status"), "stored_duration", "computed_duration") \
        .where(F.col("status").isNotNull())


def serve_daily_leaders(
    spark: SparkSession,
    trips: DataFrame,
    topic: Endpoint,
    table: KeyedTable,
    rejects: str,
    index: Endpoint,
    checkpoint: str,
) -> None:
    """Trips to leader messages, drained into the keyed table, exported to the index."""
    publish_daily_leaders(trips, topic)
    store_leader_messages(spark, topic, table, rejects, checkpoint)
    export_leader_table(spark, table, index)


class ServingFolders:
    """Fresh topic, table, rejects, index and checkpoint folders for one run."""

    def __init__(self, spark: SparkSession, name: str):
        root = new_folder(spark, name)
        self.root = root
        self.topic = file_topic(f"{root}/topic")
        self.table = leader_table(file_table(f"{root}/table"))
        self.rejects = f"{root}/rejects"
        self.index = file_store(f"{root}/index")
        self.checkpoint = f"{root}/checkpoint"


def read_index(spark: SparkSession, index: Endpoint) -> DataFrame:
    return read_documents(spark, index, LEADER_SCHEMA)


def _store_job(spark: SparkSession, tables_dir: str, starting: str, until: str | float) -> DataFrame:
    run = ServingFolders(spark, "leader-store")
    store_leader_messages(spark, recorded_topic(tables_dir, "leader_messages"), run.table, run.rejects,
                          run.checkpoint, starting=starting, until=until)
    return scan_keyed_table(spark, run.table)


def store_leader_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the leader topic from its earliest offset into a new keyed table."""
    return _store_job(spark, tables_dir, "earliest", "available")


def store_leader_messages_from_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leader store started at the topic's latest position: only messages
    produced after it starts are stored."""
    return _store_job(spark, tables_dir, "latest", "available")


def store_leader_messages_timed_job(spark: SparkSession, tables_dir: str, seconds: float = 60.0) -> DataFrame:
    """The leader store run for a fixed time, then stopped, drained or not."""
    return _store_job(spark, tables_dir, "earliest", seconds)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """The messages a store run set aside: topic_partition, msg_offset, value, reason."""
    return spark.read.schema(REJECT_SCHEMA).option("recursiveFileLookup", "true").parquet(rejects)


def leader_message_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the leader topic into a new keyed table; returns the rejects written
    beside it."""
    run = ServingFolders(spark, "leader-rejects")
    store_leader_messages(spark, recorded_topic(tables_dir, "leader_messages"), run.table, run.rejects,
                          run.checkpoint)
    return read_rejects(spark, run.rejects)


def recorded_leader_table(tables_dir: str) -> KeyedTable:
    """The keyed leader table given by its write log ``leader_writes``."""
    return leader_write_log(file_table(tables.table_path(tables_dir, "leader_writes")))


def export_leader_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the keyed table's current rows to a new index; returns the index."""
    index = file_store(new_folder(spark, "leader-index"))
    export_leader_table(spark, recorded_leader_table(tables_dir), index)
    return read_index(spark, index)


def stale_leader_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_leader_rows(scan_keyed_table(spark, recorded_leader_table(tables_dir)))


def reconcile_leader_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = scan_keyed_table(spark, recorded_leader_table(tables_dir))
    return reconcile_leader_table(stored, daily_leaders(tables.trips(spark, tables_dir)))


def serve_daily_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain from the trips table; returns the index afterwards."""
    run = ServingFolders(spark, "serve")
    serve_daily_leaders(spark, tables.trips(spark, tables_dir), run.topic, run.table, run.rejects, run.index,
                        run.checkpoint)
    return read_index(spark, run.index)


def serve_daily_leaders_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip files to one Parquet file, then the whole chain from that file."""
    run = ServingFolders(spark, "serve-csv")
    parquet = f"{run.root}/trips-parquet"
    convert_trips_csv_to_parquet(trip_files_from_lines(tables.trip_lines(spark, tables_dir)), parquet, files=1)
    trips = spark.read.schema(TRIP_SCHEMA).parquet(parquet)
    serve_daily_leaders(spark, trips, run.topic, run.table, run.rejects, run.index, run.checkpoint)
    return read_index(spark, run.index)


# DuckDB statements over a view ``leader_writes`` (and ``trips``).
CURRENT_LEADER_ROWS_SQL = """
SELECT max_date, bike_id, max_duration FROM leader_writes
QUALIFY row_number() OVER (PARTITION BY max_date, bike_id
                           ORDER BY write_time DESC, max_duration DESC NULLS FIRST) = 1
"""

EXPORT_LEADER_TABLE_SQL = CURRENT_LEADER_ROWS_SQL

STALE_LEADER_ROWS_SQL = f"""
WITH cur AS ({CURRENT_LEADER_ROWS_SQL})
SELECT max_date, bike_id, max_duration FROM cur
WHERE max_duration IS NULL
   OR max_duration < (SELECT max(m.max_duration) FROM cur m WHERE m.max_date = cur.max_date)
"""

STORE_LEADER_MESSAGES_SQL = r"""
WITH m AS (
  SELECT topic_partition, msg_offset, msg_ts, decode(value) AS v FROM leader_messages
), d AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM m
), f AS (
  SELECT topic_partition, msg_offset, msg_ts,
    CAST(CASE WHEN json_type(obj, '$.max_date') = 'VARCHAR'
              THEN try_strptime(json_extract_string(obj, '$.max_date'), '%Y-%m-%d') END AS DATE) AS max_date,
    CASE WHEN json_type(obj, '$.bike_id') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(obj, '$.bike_id') AS INTEGER) END AS bike_id,
    CASE WHEN json_type(obj, '$.max_duration') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(obj, '$.max_duration') AS BIGINT) END AS max_duration
  FROM d
)
SELECT max_date, bike_id, CAST(max_duration AS INTEGER) AS max_duration
FROM f
WHERE max_date IS NOT NULL AND bike_id IS NOT NULL
  AND (max_duration IS NULL OR max_duration BETWEEN -2147483648 AND 2147483647)
QUALIFY row_number() OVER (PARTITION BY max_date, bike_id
                           ORDER BY msg_ts DESC, msg_offset DESC, topic_partition DESC,
                                    max_duration DESC NULLS FIRST) = 1
"""

SERVE_DAILY_LEADERS_SQL = f"""
SELECT * FROM ({DAILY_LEADERS_SQL}) WHERE bike_id IS NOT NULL
"""

RECONCILE_LEADER_TABLE_SQL = f"""
WITH stored AS ({CURRENT_LEADER_ROWS_SQL}),
computed AS ({SERVE_DAILY_LEADERS_SQL})
SELECT coalesce(s.max_date, c.max_date) AS max_date, coalesce(s.bike_id, c.bike_id) AS bike_id,
       CASE WHEN c.bike_id IS NULL THEN 'stale' WHEN s.bike_id IS NULL THEN 'missing' ELSE 'changed' END AS status,
       s.max_duration AS stored_duration, c.max_duration AS computed_duration
FROM stored s FULL OUTER JOIN computed c ON s.max_date = c.max_date AND s.bike_id = c.bike_id
WHERE s.bike_id IS NULL OR c.bike_id IS NULL OR s.max_duration IS DISTINCT FROM c.max_duration
"""
