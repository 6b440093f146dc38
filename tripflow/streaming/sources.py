"""Streaming sources: a CSV file inbox and a message topic."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.time import CSV_TIMESTAMP_FORMAT
from tripflow.schemas import TOPIC_SCHEMA
from tripflow.sources.endpoints import Endpoint
from tripflow.sources.files import csv_options, numbers_as_text, typed_numbers
from tripflow.sources.topic import from_kafka_columns


#: Files count however old they are; by default Spark passes over files that are a week
#: older than the newest.
ANY_AGE = "36500d"


def stream_csv(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each CSV file that lands in ``inbox`` is read once, oldest first, parsed as
    the batch CSV scan parses it (header skipped per file, declared schema). Folders
    named ``column=value`` add columns."""
    reader = spark.readStream.schema(numbers_as_text(schema)).options(
        header="true", maxFileAge=ANY_AGE, **csv_options(timestamp_format)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(inbox)
    return rows.select(*typed_numbers(schema), *[c for c in rows.columns if c not in schema.names])


def _first_start(spark: SparkSession, checkpoint: str | None) -> datetime:
    """When the stream with this checkpoint first started; now, if it never did."""
    now = datetime.now(timezone.utc)
    if checkpoint is None:
        return now
    path = f"{checkpoint.rstrip('/')}-started"
    spark.createDataFrame([(now.isoformat(),)], "started string").write.mode("ignore").text(path)
    return datetime.fromisoformat(spark.read.text(path).first()[0])


def stream_topic(
    spark: SparkSession,
    topic: Endpoint,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Subscribe to a topic from its ``earliest`` or ``latest`` offset.

    Rows are (topic_partition, msg_offset, msg_ts, value). A file topic has no
    broker-side position, so ``latest`` keeps the messages produced after the
    stream was first defined for ``checkpoint``, beside which that time is kept.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if topic.format == "kafka":
        opts = {k: v for k, v in topic.options.items() if k != "topic"}
        opts.setdefault("subscribe", topic.options["topic"])
        opts["startingOffsets"] = starting
        if max_per_trigger is not None:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return from_kafka_columns(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(TOPIC_SCHEMA).options(
        maxFileAge=ANY_AGE, recursiveFileLookup="true", **topic.options
    )
    if max_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    rows = reader.parquet(topic.path)
    if starting == "latest":
        rows = rows.where(F.col("msg_ts") > F.lit(_first_start(spark, checkpoint)))
    return rows
