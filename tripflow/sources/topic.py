"""Message topics, batch side.

A topic row is (topic_partition, msg_offset, msg_ts, value); only ``value`` carries
data and messages have no key. On Kafka the columns come from the connector's
partition, offset and timestamp; a file topic stores them as Parquet. Publishing
appends: a rerun publishes every row again, as a Kafka producer would.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import TOPIC_SCHEMA
from tripflow.sources.endpoints import Endpoint

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka connector rows to topic rows."""
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value"),
    )


def read_topic(spark: SparkSession, topic: Endpoint) -> DataFrame:
    """Every message currently in the topic, as a batch."""
    if topic.format == "kafka":
        opts = {k: v for k, v in topic.options.items() if k != "topic"}
        opts.setdefault("subscribe", topic.options["topic"])
        opts.setdefault("startingOffsets", "earliest")
        return from_kafka_columns(spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(TOPIC_SCHEMA).options(recursiveFileLookup="true", **topic.options).parquet(topic.path)


def _publishes(spark: SparkSession, path: str) -> DataFrame:
    """(first_offset, folder) of every publish to a file topic, read from the names of its
    folders; -1 for files that came another way."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(path)
    first = F.regexp_extract("path", r"/from=([0-9]+)/[^/]+$", 1)
    return files.select(
        F.when(first != "", first.cast("long")).otherwise(-1).alias("first_offset"),
        F.regexp_extract("path", r"^(.*)/[^/]+$", 1).alias("folder"),
    )


def _next_offset(spark: SparkSession, path: str, batch: str | None) -> int:
    """First unused offset of a file topic (0 for a new topic), or the one that an unfinished
    publish of ``batch`` began with. Reads the messages of the last publish only."""
    try:
        publishes = _publishes(spark, path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    if batch is not None:
        begun = publishes.where(F.col("folder").contains(f"/{batch}/from=")).agg(F.max("first_offset")).first()[0]
        if begun is not None:
            return begun
    last = publishes.agg(F.max(F.struct("first_offset", "folder")).alias("p")).select("p.*").first()
    if last.first_offset is None:
        return 0
    used = spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(
        last.folder if last.first_offset >= 0 else path
    )
    highest = used.agg(F.max("msg_offset")).first()[0]
    return max(last.first_offset, 0) if highest is None else highest + 1


def _is_complete(spark: SparkSession, folders: str) -> bool:
    """Whether a write to one of these folders ended well: Spark then leaves a marker file."""
    marker = spark.read.format("binaryFile").option("pathGlobFilter", "_SUCCESS")
    try:
        return not marker.load(f"{folders}/_SUCCESS").select("path").isEmpty()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def publish_batch(messages: DataFrame, topic: Endpoint, partitions: int = 1, batch: str | None = None) -> None:
    """Append one keyless message per row of ``messages`` (a ``value`` column,
    string or binary).

    A file topic assigns each message a topic partition and an offset that is
    unique and increasing within it (with gaps, as on Kafka), and stamps the
    publish time. Each publish has a folder named for its first offset, so that the next
    one finds its own without reading the topic. With ``batch``, that folder lies in one of
    this name, and a batch that is already complete there isn't published again.
    """
    value = messages.select(F.col("value").cast("binary").alias("value"))
    if topic.format == "kafka":
        value.write.format("kafka").options(**topic.options).save()
        return
    spark = messages.sparkSession
    if batch is not None and _is_complete(spark, f"{topic.path}/{batch}/from=*"):
        return
    base = _next_offset(spark, topic.path, batch)
    rows = value.select(
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("topic_partition"),
        (F.monotonically_increasing_id() + F.lit(base)).alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"),
        F.col("value"),
    )
    if batch is None:
        rows.write.mode("append").parquet(f"{topic.path}/from={base}")
    else:
        rows.write.mode("overwrite").parquet(f"{topic.path}/{batch}/from={base}")
