"""Jobs over message topics: decoding trip and leader messages, setting aside
what cannot be used, and publishing leaders and trips as JSON.

Decoding is UTF-8 then JSON under a declared schema. Every message yields one
row: missing, null, mistyped or invalid fields are NULL, unknown fields are
ignored, and anything that is not a JSON object yields NULL for every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow import tables
from tripflow.functions.json import decode_json, decode_utf8, encode_json
from tripflow.functions.numeric import INT_MAX, INT_MIN
from tripflow.operators.transform import flatten_struct
from tripflow.plans.leaders import daily_leaders
from tripflow.schemas import LEADER_MESSAGE_SCHEMA, TRIP_COLUMNS, TRIP_TEXT_BIKE_SCHEMA
from tripflow.sources.endpoints import Endpoint, file_topic
from tripflow.sources.topic import publish_batch, read_topic
from tripflow.workspace import new_folder

LEADER_MESSAGE_FIELDS = ("max_date", "bike_id", "max_duration")


def decode_messages(messages: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: the ``keep`` columns, then the decoded fields."""
    data = decode_json(decode_utf8("value"), schema).alias("__m")
    return flatten_struct(messages.select(*keep, data), "__m", keep)


def decode_trip_messages(messages: DataFrame) -> DataFrame:
    """Trip messages as the 11 trip columns, ``bike_id`` as text."""
    return decode_messages(messages, TRIP_TEXT_BIKE_SCHEMA)


def decode_leader_messages(messages: DataFrame) -> DataFrame:
    """Leader messages as (topic_partition, msg_offset, max_date, bike_id, max_duration BIGINT)."""
    return decode_messages(messages, LEADER_MESSAGE_SCHEMA, keep=("topic_partition", "msg_offset"))


def leader_reject_reason(decoded: DataFrame):
    """Why a decoded leader row cannot be stored, or NULL when it can."""
    d = F.col("max_duration")
    return (
        F.when(F.col("max_date").isNull() | F.col("bike_id").isNull(), F.lit("missing_key"))
        .when(d.isNotNull() & ((d < F.lit(INT_MIN)) | (d > F.lit(INT_MAX))), F.lit("out_of_range"))
    )


def leader_message_rejects(messages: DataFrame) -> DataFrame:
    """Leader messages the keyed table cannot store: topic_partition, msg_offset,
    value (the text), reason."""
    decoded = decode_messages(messages, LEADER_MESSAGE_SCHEMA, keep=("topic_partition", "msg_offset", "value"))
    return decoded.select(
        "topic_partition", "msg_offset", decode_utf8("value").alias("value"),
        leader_reject_reason(decoded).alias("reason"),
    ).where(F.col("reason").isNotNull())


def empty_trip_messages(messages: DataFrame) -> DataFrame:
    """Trip messages that decode to nothing: every one of the 11 fields NULL."""
    decoded = decode_messages(messages, TRIP_TEXT_BIKE_SCHEMA, keep=("topic_partition", "msg_offset", "value"))
    nothing = F.lit(True)
    for c in TRIP_COLUMNS:
        nothing = nothing & F.col(c).isNull()
    return decoded.where(nothing).select("topic_partition", "msg_offset", decode_utf8("value").alias("value"))


def leader_messages(leaders: DataFrame) -> DataFrame:
    """Leader rows as JSON objects {max_date, bike_id, max_duration}, NULLs left out."""
    return leaders.select(encode_json(leaders, LEADER_MESSAGE_FIELDS).alias("value"))


def trip_messages(trips: DataFrame) -> DataFrame:
    """Trips as JSON objects of the 11 columns in order, NULLs left out."""
    return trips.select(encode_json(trips, TRIP_COLUMNS).alias("value"))


def publish_daily_leaders(trips: DataFrame, topic: Endpoint) -> None:
    """Compute daily leaders and append one JSON message per leader row."""
    publish_batch(leader_messages(daily_leaders(trips)), topic)


def publish_trips(trips: DataFrame, topic: Endpoint) -> None:
    """Append one JSON message per trip row; a rerun publishes everything again."""
    publish_batch(trip_messages(trips), topic)


def recorded_topic(tables_dir: str, name: str) -> Endpoint:
    """A recorded topic table ``<tables_dir>/<name>.parquet``, one file or a folder of files, as
    a file topic."""
    return file_topic(tables.table_path(tables_dir, name))


def message_text(spark: SparkSession, topic: Endpoint) -> DataFrame:
    return read_topic(spark, topic).select(decode_utf8("value").alias("value"))


def decode_leader_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_leader_messages(tables.topic_table(spark, tables_dir, "leader_messages"))


def quarantine_trip_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return empty_trip_messages(tables.topic_table(spark, tables_dir, "trip_messages"))


def daily_leaders_from_trip_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily leaders (ties kept, bike ids as text) of the decoded trip topic."""
    return daily_leaders(decode_trip_messages(tables.topic_table(spark, tables_dir, "trip_messages")))


def publish_daily_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trips' daily leaders to a new topic; returns the message texts."""
    topic = file_topic(new_folder(spark, "leader-topic"))
    publish_daily_leaders(tables.trips(spark, tables_dir), topic)
    return message_text(spark, topic)


def publish_trips_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every trip to a new topic; returns the message texts."""
    topic = file_topic(new_folder(spark, "trip-topic"))
    publish_trips(tables.trips(spark, tables_dir), topic)
    return message_text(spark, topic)


# DuckDB statement: rejects decided from the JSON text (json_valid objects only).
LEADER_MESSAGE_REJECTS_SQL = r"""
WITH m AS (
  SELECT topic_partition, msg_offset, decode(value) AS v FROM leader_messages
), d AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM m
), f AS (
  SELECT topic_partition, msg_offset, v,
    CASE WHEN json_type(obj, '$.max_date') = 'VARCHAR'
         THEN try_strptime(json_extract_string(obj, '$.max_date'), '%Y-%m-%d') END AS max_date,
    CASE WHEN json_type(obj, '$.bike_id') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(obj, '$.bike_id') AS INTEGER) END AS bike_id,
    CASE WHEN json_type(obj, '$.max_duration') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(obj, '$.max_duration') AS BIGINT) END AS max_duration
  FROM d
)
SELECT topic_partition, msg_offset, v AS value,
  CASE WHEN max_date IS NULL OR bike_id IS NULL THEN 'missing_key' ELSE 'out_of_range' END AS reason
FROM f
WHERE max_date IS NULL OR bike_id IS NULL OR max_duration NOT BETWEEN -2147483648 AND 2147483647
"""


# DuckDB statement: leader messages decoded field by field from the JSON text.
DECODE_LEADER_MESSAGES_SQL = r"""
WITH m AS (
  SELECT topic_partition, msg_offset, decode(value) AS v FROM leader_messages
), d AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM m
)
SELECT topic_partition, msg_offset,
  CAST(CASE WHEN json_type(obj, '$.max_date') = 'VARCHAR'
            THEN try_strptime(json_extract_string(obj, '$.max_date'), '%Y-%m-%d') END AS DATE) AS max_date,
  CASE WHEN json_type(obj, '$.bike_id') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(json_extract_string(obj, '$.bike_id') AS INTEGER) END AS bike_id,
  CASE WHEN json_type(obj, '$.max_duration') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(json_extract_string(obj, '$.max_duration') AS BIGINT) END AS max_duration
FROM d
"""

# DuckDB: trip messages as the 11 trip columns, bike_id as text.
TRIP_FIELDS_SQL = r"""
  WITH m AS (
    SELECT topic_partition, msg_offset, decode(value) AS v FROM trip_messages
  ), d AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM m
  )
  SELECT topic_partition, msg_offset, v,
    CASE WHEN json_type(obj, '$.id') <> 'NULL' THEN json_extract_string(obj, '$.id') END AS id,
    CASE WHEN json_type(obj, '$.duration') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(obj, '$.duration') AS FLOAT) END AS duration,
    CASE WHEN json_type(obj, '$.start_date') = 'VARCHAR'
         THEN try_cast(json_extract_string(obj, '$.start_date') AS TIMESTAMPTZ) END AS start_date,
    CASE WHEN json_type(obj, '$.start_station_name') <> 'NULL'
         THEN json_extract_string(obj, '$.start_station_name') END AS start_station_name,
    CASE WHEN json_type(obj, '$.start_station_id') <> 'NULL'
         THEN json_extract_string(obj, '$.start_station_id') END AS start_station_id,
    CASE WHEN json_type(obj, '$.end_date') = 'VARCHAR'
         THEN try_cast(json_extract_string(obj, '$.end_date') AS TIMESTAMPTZ) END AS end_date,
    CASE WHEN json_type(obj, '$.end_station_name') <> 'NULL'
         THEN json_extract_string(obj, '$.end_station_name') END AS end_station_name,
    CASE WHEN json_type(obj, '$.end_station_id') <> 'NULL'
         THEN json_extract_string(obj, '$.end_station_id') END AS end_station_id,
    CASE WHEN json_type(obj, '$.bike_id') <> 'NULL' THEN json_extract_string(obj, '$.bike_id') END AS bike_id,
    CASE WHEN json_type(obj, '$.subscription_type') <> 'NULL'
         THEN json_extract_string(obj, '$.subscription_type') END AS subscription_type,
    CASE WHEN json_type(obj, '$.zip_code') <> 'NULL' THEN json_extract_string(obj, '$.zip_code') END AS zip_code
  FROM d
"""

QUARANTINE_TRIP_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, v AS value FROM ({TRIP_FIELDS_SQL})
WHERE id IS NULL AND duration IS NULL AND start_date IS NULL AND start_station_name IS NULL
  AND start_station_id IS NULL AND end_date IS NULL AND end_station_name IS NULL AND end_station_id IS NULL
  AND bike_id IS NULL AND subscription_type IS NULL AND zip_code IS NULL
"""

DAILY_LEADERS_FROM_TRIP_MESSAGES_SQL = f"""
WITH trips AS ({TRIP_FIELDS_SQL}),
totals AS (
  SELECT CAST(timezone('UTC', start_date) AS DATE) AS ride_day, bike_id,
         sum(CAST(duration AS DOUBLE)) AS total
  FROM trips GROUP BY ALL
)
SELECT ride_day AS max_date, bike_id,
       CAST(trunc(greatest(least(total, 2147483647), -2147483648)) AS INTEGER) AS max_duration
FROM totals
WHERE ride_day IS NOT NULL AND total IS NOT NULL
QUALIFY total = max(total) OVER (PARTITION BY ride_day)
"""

DECODED_TRIP_MESSAGES_SQL = f"""
SELECT id, duration, timezone('UTC', start_date) AS start_date, start_station_name, start_station_id,
       timezone('UTC', end_date) AS end_date, end_station_name, end_station_id, bike_id, subscription_type,
       zip_code
FROM ({TRIP_FIELDS_SQL})
"""

# DuckDB: the last message of each trip id, as the 11 trip columns.
STORE_TRIP_MESSAGES_BY_ID_SQL = f"""
WITH decoded AS ({TRIP_FIELDS_SQL})
SELECT id, duration, timezone('UTC', start_date) AS start_date, start_station_name, start_station_id,
       timezone('UTC', end_date) AS end_date, end_station_name, end_station_id, bike_id, subscription_type,
       zip_code
FROM decoded JOIN (SELECT topic_partition, msg_offset, msg_ts FROM trip_messages) USING (topic_partition, msg_offset)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_ts DESC, msg_offset DESC, topic_partition DESC) = 1
"""
