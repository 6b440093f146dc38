from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import duckdb_rows, lines_frame, same_rows
from tests.fixtures import CLEAN_LINES, DIRTY_LINES
from tripflow.plans import serving
from tripflow.plans.leaders import daily_leaders
from tripflow.schemas import TOPIC_SCHEMA, TRIP_SCHEMA
from tripflow.sources.endpoints import file_store, file_table, file_topic
from tripflow.sources.files import csv_from_lines
from tripflow.sources.keyed import KeyedTable, scan_keyed_table, write_batch

D = date(2021, 3, 1)


def upsert(spark, table, rows, batch_id):
    df = spark.createDataFrame([(D, b, v, batch_id) for b, v in rows],
                               "max_date date, bike_id int, max_duration int, write_batch long")
    write_batch(df, table, batch_id)
    return sorted((r.bike_id, r.max_duration) for r in scan_keyed_table(spark, table).collect())


def test_upserts_keep_ties_and_former_leaders(spark, tmp_path):
    table = KeyedTable(file_table(str(tmp_path / "t")), version=("write_batch",))
    assert upsert(spark, table, [(9, 600), (10, 600)], 0) == [(9, 600), (10, 600)]
    assert upsert(spark, table, [(9, 600), (10, 600)], 0) == [(9, 600), (10, 600)]
    assert upsert(spark, table, [(9, 550)], 1) == [(9, 550), (10, 600)]
    assert upsert(spark, table, [(11, 900)], 2) == [(9, 550), (10, 600), (11, 900)]


def test_equal_versions_prefer_null_then_larger(spark):
    writes = spark.createDataFrame(
        [(D, 1, 5, datetime(2021, 3, 2)), (D, 1, 7, datetime(2021, 3, 2)), (D, 2, 5, datetime(2021, 3, 2)),
         (D, 2, None, datetime(2021, 3, 2)), (D, 3, 9, datetime(2021, 3, 3)), (D, 3, 1, datetime(2021, 3, 4))],
        "max_date date, bike_id int, max_duration int, write_time timestamp")
    from tripflow.sources.keyed import current_rows
    got = current_rows(writes, serving.leader_write_log(file_table("unused")))
    assert same_rows(got.collect(), [(D, 1, 7), (D, 2, None), (D, 3, 1)])


def write_topic_file(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def msg(p, off, ts, value):
    return (p, off, datetime(2021, 3, 10, ts), value.encode())


def test_store_restarts_and_orders_by_message_time(spark, tmp_path):
    topic = str(tmp_path / "topic")
    table = serving.leader_table(file_table(str(tmp_path / "table")))
    rejects, ck = str(tmp_path / "rejects"), str(tmp_path / "ck")

    def run():
        serving.store_leader_messages(spark, file_topic(topic), table, rejects, ck, max_per_trigger=1)
        return sorted((r.bike_id, r.max_duration) for r in scan_keyed_table(spark, table).collect())

    # Invented leader messages; the second file holds an older message for key (D, 9).
    write_topic_file(spark, topic, [msg(0, 0, 5, '{"max_date":"2021-03-01","bike_id":9,"max_duration":600}'),
                                    msg(0, 1, 5, '{"max_date":"2021-03-01","bike_id":10,"max_duration":600}'),
                                    msg(0, 2, 6, "not json")])
    assert run() == [(9, 600), (10, 600)]
    assert run() == [(9, 600), (10, 600)]
    write_topic_file(spark, topic, [msg(1, 0, 1, '{"max_date":"2021-03-01","bike_id":9,"max_duration":1}'),
                                    msg(1, 1, 7, '{"max_date":"2021-03-01","bike_id":11,"max_duration":900}'),
                                    msg(1, 2, 7, '{"max_date":"2021-03-01","bike_id":"12","max_duration":9}')])
    assert run() == [(9, 600), (10, 600), (11, 900)]
    reasons = sorted(r.reason for r in spark.read.parquet(rejects).collect())
    assert reasons == ["missing_key", "missing_key"]


def test_serving_chain_is_idempotent(spark, tmp_path):
    trips = csv_from_lines(lines_frame(spark, {"a.csv": CLEAN_LINES, "b.csv": DIRTY_LINES}), TRIP_SCHEMA)
    index = file_store(str(tmp_path / "index"))
    table = serving.leader_table(file_table(str(tmp_path / "table")))
    args = (file_topic(str(tmp_path / "topic")), table, str(tmp_path / "rej"), index, str(tmp_path / "ck"))
    serving.serve_daily_leaders(spark, trips, *args)
    first = serving.read_index(spark, index).collect()
    expected = daily_leaders(trips).where(F.col("bike_id").isNotNull()).collect()
    assert same_rows(first, expected)
    serving.serve_daily_leaders(spark, trips, *args)
    assert same_rows(serving.read_index(spark, index).collect(), first)
    assert spark.read.parquet(str(tmp_path / "rej")).count() == 4


def test_reconcile_statuses(spark):
    stored = spark.createDataFrame([(D, 1, 10), (D, 2, None), (D, 3, 5)], "max_date date, bike_id int, max_duration int")
    computed = spark.createDataFrame([(D, 1, 10), (D, 2, 7), (D, 4, 8), (D, None, 9)],
                                     "max_date date, bike_id int, max_duration int")
    got = serving.reconcile_leader_table(stored, computed).collect()
    assert same_rows(got, [(D, 2, "changed", None, 7), (D, 3, "stale", 5, None), (D, 4, "missing", None, 8)])


def test_stale_rows(spark):
    cur = spark.createDataFrame([(D, 1, 10), (D, 2, None), (D, 3, 5), (date(2021, 3, 2), 1, 3)],
                                "max_date date, bike_id int, max_duration int")
    assert same_rows(serving.stale_leader_rows(cur).collect(), [(D, 2, None), (D, 3, 5)])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_table_jobs_match_sql(spark, small_tables, odd_tables, which):
    folder = small_tables if which == "small" else odd_tables
    assert same_rows(serving.export_leader_table_job(spark, folder).collect(),
                     duckdb_rows(folder, serving.EXPORT_LEADER_TABLE_SQL))
    assert same_rows(serving.stale_leader_rows_job(spark, folder).collect(),
                     duckdb_rows(folder, serving.STALE_LEADER_ROWS_SQL))


def test_store_job_keeps_last_message_per_key(spark, small_tables):
    got = serving.store_leader_messages_job(spark, small_tables).collect()
    from tripflow.plans.messages import decode_messages, leader_reject_reason
    from tripflow.schemas import LEADER_MESSAGE_SCHEMA
    topic = spark.read.schema(TOPIC_SCHEMA).parquet(f"{small_tables}/leader_messages.parquet")
    d = decode_messages(topic, LEADER_MESSAGE_SCHEMA, keep=("topic_partition", "msg_offset", "msg_ts"))
    ok = d.where(leader_reject_reason(d).isNull())
    from pyspark.sql import Window
    w = Window.partitionBy("max_date", "bike_id").orderBy(F.desc("msg_ts"), F.desc("msg_offset"), F.desc("topic_partition"))
    expected = ok.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "max_date", "bike_id", F.col("max_duration").cast("int"))
    assert same_rows(got, expected.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_serving_jobs_match_sql(spark, small_tables, odd_tables, which):
    folder = small_tables if which == "small" else odd_tables
    checks = [
        (serving.store_leader_messages_job, serving.STORE_LEADER_MESSAGES_SQL),
        (serving.reconcile_leader_table_job, serving.RECONCILE_LEADER_TABLE_SQL),
        (serving.serve_daily_leaders_job, serving.SERVE_DAILY_LEADERS_SQL),
    ]
    for job, sql in checks:
        assert same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql)), job.__name__


def test_timed_store_stops_and_keeps_what_it_stored(spark, tmp_path):
    topic = str(tmp_path / "topic")
    # Invented leader messages for the test.
    write_topic_file(spark, topic, [msg(0, 0, 5, '{"max_date":"2021-03-01","bike_id":9,"max_duration":600}'),
                                    msg(0, 1, 6, '{"max_date":"2021-03-01","bike_id":9,"max_duration":700}')])
    table = serving.leader_table(file_table(str(tmp_path / "table")))
    serving.store_leader_messages(spark, file_topic(topic), table, str(tmp_path / "rej"), str(tmp_path / "ck"),
                                  until=15)
    assert not spark.streams.active
    assert [tuple(r) for r in scan_keyed_table(spark, table).collect()] == [(D, 9, 700)]


def test_store_from_latest_keeps_only_newer_messages(spark, tmp_path):
    from datetime import timedelta
    topic = str(tmp_path / "topic")
    later = datetime.now() + timedelta(days=1)
    # Invented leader messages: one produced long ago, one after the stream starts.
    write_topic_file(spark, topic, [msg(0, 0, 5, '{"max_date":"2021-03-01","bike_id":9,"max_duration":600}'),
                                    (0, 1, later, b'{"max_date":"2021-03-01","bike_id":10,"max_duration":7}')])
    table = serving.leader_table(file_table(str(tmp_path / "table")))
    serving.store_leader_messages(spark, file_topic(topic), table, str(tmp_path / "rej"), str(tmp_path / "ck"),
                                  starting="latest")
    assert [tuple(r) for r in scan_keyed_table(spark, table).collect()] == [(D, 10, 7)]
