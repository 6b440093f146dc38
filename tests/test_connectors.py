"""Connector endpoints are wired by format and options only: the connectors are
not on this classpath, so each read must fail naming its data source."""

import pytest

from tripflow.sources.endpoints import (
    cassandra_table,
    elasticsearch_index,
    kafka_topic,
    mongodb_collection,
)
from tripflow.sources.keyed import KeyedTable, scan_keyed_table
from tripflow.sources.stores import read_documents
from tripflow.sources.topic import read_topic
from tripflow.schemas import LEADER_SCHEMA
from tripflow.streaming import stream_topic


def test_endpoint_options():
    topic = kafka_topic("bike_topic", "broker:9092", **{"kafka.security.protocol": "SSL"})
    assert topic.format == "kafka" and topic.options["topic"] == "bike_topic"
    assert topic.options["kafka.bootstrap.servers"] == "broker:9092"
    table = cassandra_table("bikes", "max_duration_bike")
    assert table.format == "org.apache.spark.sql.cassandra" and table.options == {
        "keyspace": "bikes", "table": "max_duration_bike"}
    assert elasticsearch_index("bikes").options == {"es.resource": "bikes"}
    assert mongodb_collection("db", "trips").options == {"database": "db", "collection": "trips"}
    assert not topic.is_files and topic.with_options(x="1").options["x"] == "1"


@pytest.mark.parametrize("read", [
    lambda spark: read_topic(spark, kafka_topic("t", "broker:9092")),
    lambda spark: stream_topic(spark, kafka_topic("t", "broker:9092"), "latest"),
    lambda spark: scan_keyed_table(spark, KeyedTable(cassandra_table("ks", "t"))),
    lambda spark: read_documents(spark, elasticsearch_index("i"), LEADER_SCHEMA),
    lambda spark: read_documents(spark, mongodb_collection("d", "c"), LEADER_SCHEMA),
], ids=["kafka", "kafka-stream", "cassandra", "es", "mongodb"])
def test_live_connectors_are_missing_here(spark, read):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND|Failed to find data source"):
        read(spark)


def test_stream_start_position_is_checked(spark):
    with pytest.raises(ValueError):
        stream_topic(spark, kafka_topic("t", "b:9092"), "middle")
