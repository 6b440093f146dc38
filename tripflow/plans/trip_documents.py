"""The trip topic as a collection that holds each trip once.

A message sent again, or a correction of a trip, replaces the whole document of its trip
id: a field that the later message lacks is NULL. Which message is later is decided by its
(msg_ts, msg_offset, topic_partition), so the collection ends the same however the stream
is cut into batches, and whatever is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.messages import decode_messages, recorded_topic
from tripflow.schemas import TRIP_COLUMNS, TRIP_TEXT_BIKE_SCHEMA
from tripflow.sources.endpoints import Endpoint, file_table
from tripflow.sources.keyed import KeyedTable, scan_keyed_table, write_batch
from tripflow.streaming.sinks import for_each_batch, run_stream, writer_id
from tripflow.streaming.sources import stream_topic
from tripflow.workspace import new_folder

MESSAGE_POSITION = ("msg_ts", "msg_offset", "topic_partition")


def trip_collection(endpoint: Endpoint, compact_every: int = 100) -> KeyedTable:
    """The collection, keyed by trip id. For a MongoDB endpoint, set its ``idFieldList`` to
    ``id`` and its ``operationType`` to ``replace``."""
    return KeyedTable(endpoint, keys=("id",), values=TRIP_COLUMNS[1:], version=MESSAGE_POSITION,
                      schema=TRIP_TEXT_BIKE_SCHEMA, compact_every=compact_every)


def store_trip_batch(batch: DataFrame, batch_id: int, collection: KeyedTable, rejects: str, writer: str) -> None:
    """Decode one micro-batch, set aside messages without a trip id, and store the others."""
    decoded = decode_messages(batch, TRIP_TEXT_BIKE_SCHEMA, keep=(*MESSAGE_POSITION, "value"))
    (decoded.where("id IS NULL").select("topic_partition", "msg_offset", F.col("value").cast("string").alias("value"))
     .write.mode("overwrite").parquet(f"{rejects}/batch={writer}{batch_id:012d}"))
    write_batch(decoded.where("id IS NOT NULL"), collection, batch_id, writer=writer)


def store_trip_messages_by_id(
    spark: SparkSession,
    topic: Endpoint,
    collection: KeyedTable,
    rejects: str,
    checkpoint: str,
    until: str | float | None = "available",
    max_per_trigger: int | None = None,
) -> None:
    """Replay the topic from its earliest offset into ``collection``, one document per trip id.

    Ids are exact text. Messages without one go to ``rejects`` with their position.
    Progress is kept in ``checkpoint``, from which a restart resumes.
    """
    stream = stream_topic(spark, topic, "earliest", max_per_trigger)
    writer = writer_id(checkpoint)
    run_stream(for_each_batch(stream, lambda b, i: store_trip_batch(b, i, collection, rejects, writer), checkpoint), until)


def store_trip_messages_by_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded trip topic stored in a new collection; returns its documents."""
    root = new_folder(spark, "trips-by-id")
    collection = trip_collection(file_table(f"{root}/collection"))
    store_trip_messages_by_id(spark, recorded_topic(tables_dir, "trip_messages"), collection, f"{root}/rejects", f"{root}/checkpoint")
    return scan_keyed_table(spark, collection).select(*TRIP_COLUMNS)
