from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import duckdb_rows, lines_frame, same_rows
from tests.fixtures import CLEAN_LINES, DIRTY_LINES
from tripflow.plans import messages
from tripflow.plans.leaders import daily_leaders
from tripflow.schemas import TOPIC_SCHEMA, TRIP_SCHEMA
from tripflow.sources.endpoints import file_topic
from tripflow.sources.files import csv_from_lines
from tripflow.sources.topic import read_topic

# Invented leader message values and what decoding must make of them.
LEADER_VALUES = [
    ('{"max_date":"2021-03-01","bike_id":9,"max_duration":600}', (date(2021, 3, 1), 9, 600), None),
    ('{"max_date":"2021-03-02","bike_id":9,"extra":1}', (date(2021, 3, 2), 9, None), None),
    ('{"max_date":"2021-03-01","bike_id":"9","max_duration":600}', (date(2021, 3, 1), None, 600), "missing_key"),
    ('{"id":"1","bike_id":"9","duration":300.0}', (None, None, None), "missing_key"),
    ("not json", (None, None, None), "missing_key"),
    ('{"max_date":"2021-03-03","bike_id":4,"max_duration":3000000000}', (date(2021, 3, 3), 4, 3000000000),
     "out_of_range"),
    ('{"max_date":"2024-02-30","bike_id":4,"max_duration":5}', (None, 4, 5), "missing_key"),
]


def topic_rows(spark, values):
    ts = datetime(2021, 3, 10)
    return spark.createDataFrame(
        [(0, i, ts, v.encode("utf-8")) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_decode_leader_messages(spark):
    got = messages.decode_leader_messages(topic_rows(spark, [v for v, _, _ in LEADER_VALUES])).collect()
    assert [tuple(r)[2:] for r in sorted(got, key=lambda r: r.msg_offset)] == [e for _, e, _ in LEADER_VALUES]


def test_leader_rejects(spark):
    got = messages.leader_message_rejects(topic_rows(spark, [v for v, _, _ in LEADER_VALUES])).collect()
    expected = [(0, i, v, reason) for i, (v, _, reason) in enumerate(LEADER_VALUES) if reason]
    assert same_rows(got, expected)


def test_empty_trip_messages(spark):
    # Invented trip-topic values: a trip, leader-shaped, junk and an empty object.
    values = ['{"id":"1","duration":5.0}', '{"bike_id":9}', "", "{}", "null", "[1,2]", '{"id":"2",', '{"x":1}']
    got = messages.empty_trip_messages(topic_rows(spark, values)).collect()
    assert sorted(r.msg_offset for r in got) == [2, 3, 4, 5, 6, 7]


def test_trip_messages_round_trip(spark, tmp_path):
    trips = csv_from_lines(lines_frame(spark, {"a.csv": CLEAN_LINES, "b.csv": DIRTY_LINES}), TRIP_SCHEMA)
    topic = file_topic(str(tmp_path / "topic"))
    messages.publish_trips(trips, topic)
    sent = read_topic(spark, topic)
    decoded = messages.decode_messages(sent, TRIP_SCHEMA)
    assert same_rows(decoded.collect(), trips.collect())
    one = [r.value.decode() for r in sent.collect() if b'"id":"1"' in r.value][0]
    assert one.startswith('{"id":"1","duration":300.0,"start_date":"2021-03-01T08:00:00.000Z"')
    messages.publish_trips(trips, topic)
    again = read_topic(spark, topic)
    assert again.count() == 2 * trips.count()
    assert again.select("topic_partition", "msg_offset").distinct().count() == again.count()


def test_leader_messages_leave_out_nulls(spark):
    trips = csv_from_lines(lines_frame(spark, {"b.csv": DIRTY_LINES}), TRIP_SCHEMA)
    values = sorted(r.value for r in messages.leader_messages(daily_leaders(trips)).collect())
    assert '{"max_date":"2021-03-04","max_duration":500}' in values
    assert '{"max_date":"2021-03-05","bike_id":12,"max_duration":2147483647}' in values


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejects_match_sql(spark, small_tables, odd_tables, which):
    from tripflow.plans.serving import leader_message_rejects_job
    folder = small_tables if which == "small" else odd_tables
    expected = duckdb_rows(folder, messages.LEADER_MESSAGE_REJECTS_SQL)
    topic = spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder}/leader_messages.parquet")
    assert same_rows(messages.leader_message_rejects(topic).collect(), expected)
    assert same_rows(leader_message_rejects_job(spark, folder).collect(), expected)


def test_leaders_from_trip_messages_keep_text_bikes(spark, small_tables):
    got = messages.daily_leaders_from_trip_messages_job(spark, small_tables)
    assert got.schema["bike_id"].dataType.simpleString() == "string"
    decoded = messages.decode_trip_messages(
        spark.read.schema(TOPIC_SCHEMA).parquet(f"{small_tables}/trip_messages.parquet"))
    assert same_rows(got.collect(), daily_leaders(decoded).collect())
    assert got.where(F.col("bike_id").rlike("^[0-9]+$") | F.col("bike_id").isNull()).count() == got.count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decoders_match_sql(spark, small_tables, odd_tables, which):
    from tripflow.plans import inbox
    folder = small_tables if which == "small" else odd_tables
    checks = [
        (messages.decode_leader_messages_job, messages.DECODE_LEADER_MESSAGES_SQL),
        (messages.quarantine_trip_messages_job, messages.QUARANTINE_TRIP_MESSAGES_SQL),
        (messages.daily_leaders_from_trip_messages_job, messages.DAILY_LEADERS_FROM_TRIP_MESSAGES_SQL),
        (inbox.archive_trip_messages_job, messages.DECODED_TRIP_MESSAGES_SQL),
    ]
    for job, sql in checks:
        assert same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql)), job.__name__
