"""Endpoints: where a store lives and how Spark reaches it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source format plus its options.

    ``path`` is set for file-backed stores. Connection settings (hosts,
    credentials) are the caller's and travel in ``options``.
    """

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_files(self) -> bool:
        return self.format in ("parquet", "json", "csv", "text", "orc")

    def with_options(self, **opts: str) -> Endpoint:
        return Endpoint(self.format, self.path, {**self.options, **opts})


def kafka_topic(topic: str, bootstrap_servers: str, **options: str) -> Endpoint:
    """A Kafka topic (needs the spark-sql-kafka package on the classpath)."""
    return Endpoint("kafka", None, {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **options})


def file_topic(path: str) -> Endpoint:
    """A topic kept as Parquet files of (topic_partition, msg_offset, msg_ts, value)."""
    return Endpoint("parquet", path)


def cassandra_table(keyspace: str, table: str, **options: str) -> Endpoint:
    """A Cassandra table (needs the Spark Cassandra connector)."""
    return Endpoint("org.apache.spark.sql.cassandra", None, {"keyspace": keyspace, "table": table, **options})


def file_table(path: str) -> Endpoint:
    """A keyed table kept as Parquet write batches under ``path``."""
    return Endpoint("parquet", path)


def elasticsearch_index(index: str, **options: str) -> Endpoint:
    """An Elasticsearch index (needs the elasticsearch-spark connector)."""
    return Endpoint("es", None, {"es.resource": index, **options})


def mongodb_collection(database: str, collection: str, **options: str) -> Endpoint:
    """A MongoDB collection (needs the MongoDB Spark connector, 10.x option names)."""
    return Endpoint("mongodb", None, {"database": database, "collection": collection, **options})


def file_store(path: str) -> Endpoint:
    """An index or collection kept as JSON lines under ``path``."""
    return Endpoint("json", path)
