"""Values, totals and restarts that must come out exactly. All rows are made up here."""

from __future__ import annotations

import os
import random
import shutil
import struct
import time
from datetime import date, datetime
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows

from tripflow.functions.json import decode_json
from tripflow.functions.numeric import INT_MAX
from tripflow.functions.time import day_of
from tripflow.operators.aggregate import daily_totals, exact_sum
from tripflow.operators.transform import run_sql
from tripflow.plans.csv_files import DAILY_LEADERS_STATEMENT
from tripflow.plans.leaders import daily_leaders
from tripflow.plans.serving import stale_leader_rows
from tripflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA, TRIP_TEXT_BIKE_SCHEMA
from tripflow.sources.endpoints import Endpoint, file_store
from tripflow.sources.files import csv_from_lines, scan_csv, write_csv
from tripflow.sources.stores import append_documents, read_documents
from tripflow.sources.topic import read_topic
from tripflow.streaming import run_stream, stream_csv
from tripflow.streaming.sinks import append_documents_stream, publish_stream

DAY = datetime(2023, 9, 1, 8)


def test_totals_do_not_depend_on_row_order(spark):
    durations = [3e9, 0.1, 0.2, 0.3, 1e-3, 7.7, 0.01, 5.5, 0.7]
    rows = [(DAY, 1, d) for d in durations] + [(DAY, 2, d) for d in reversed(durations)]
    trips = spark.createDataFrame(rows, "start_date timestamp, bike_id int, duration float").coalesce(1)
    assert {r.bike_id for r in daily_leaders(trips).collect()} == {1, 2}


def test_ten_tenths_are_one(spark):
    trips = spark.createDataFrame([(DAY, 1, 0.1)] * 10, "start_date timestamp, bike_id int, duration double")
    assert daily_totals(trips).first().total_duration == 1.0


def test_halves_tie_with_their_sum_in_both_forms(spark):
    """Two trips of 0.15 s last as long as one of 0.3 s, but not as one a little longer."""
    rows = [(1, DAY, 0.15), (1, DAY, 0.15), (2, DAY, 0.3), (3, datetime(2023, 9, 2), 1e14), (4, datetime(2023, 9, 3), 1e-3),
            (5, datetime(2023, 9, 3), 1e-3), (4, datetime(2023, 9, 3), 3e9), (5, datetime(2023, 9, 3), 3e9)]
    trips = spark.createDataFrame(rows, "bike_id int, start_date timestamp, duration float")
    expected = [(DAY.date(), 1, 0), (DAY.date(), 2, 0), (date(2023, 9, 2), 3, INT_MAX), (date(2023, 9, 3), 4, INT_MAX), (date(2023, 9, 3), 5, INT_MAX)]
    for frame in (trips.coalesce(1), trips.repartition(5)):
        assert same_rows(daily_leaders(frame).collect(), expected)
        assert same_rows(run_sql(spark, DAILY_LEADERS_STATEMENT, trips=frame).collect(), expected)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_totals_are_the_exact_sum_rounded_once(spark, kind):
    pick = random.Random(7)
    groups = {g: [pick.choice([0.15, 0.1, 3e9, -5.5, 1e14, -0.1, pick.uniform(-1e4, 1e4)]) for _ in range(20)] for g in range(30)}
    if kind == "float":
        groups = {g: [struct.unpack("f", struct.pack("f", v))[0] for v in values] for g, values in groups.items()}
    frame = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], f"g int, v {kind}").repartition(4)
    found = {r.g: r.total for r in frame.groupBy("g").agg(exact_sum("v").alias("total")).collect()}
    assert found == {g: float(sum(map(Fraction, values))) for g, values in groups.items()}


def test_the_last_microsecond_belongs_to_its_day(spark):
    frame = spark.sql("SELECT timestamp_micros(13601087999999999L) AS late, timestamp_micros(-1L) AS early")
    row = frame.select(day_of("late"), day_of("early"), F.expr("date_from_unix_date(157419)")).first()
    assert row[0] == row[2] and row[1] == date(1969, 12, 31)


def test_csv_numbers_are_plain_and_quotes_are_doubled(spark):
    def line(duration: str, name: str = "A") -> str:
        return f'1,{duration},9/1/2023 8:05,{name},7,9/1/2023 8:10,B,8,606,Subscriber,94107'

    odd = ["12f", "12d", "1e3", " 12 ", "NaN"]
    lines = ["header", *[line(d) for d in odd], line("12.5", '"say ""hi"", back\\"')]
    frame = spark.createDataFrame([(k + 1, v) for k, v in enumerate(lines)], "line_no long, value string")
    rows = csv_from_lines(frame, TRIP_SCHEMA).collect()
    assert [r.duration for r in rows] == [None] * len(odd) + [12.5]
    assert rows[-1].start_station_name == 'say "hi", back\\' and rows[-1].zip_code == "94107"


def test_csv_keeps_spaces(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(" 606",), ("606",)], "bike_id string")
    write_csv(rows, out)
    assert {r.bike_id for r in scan_csv(spark, out, rows.schema).collect()} == {" 606", "606"}


def test_json_dates_times_and_numbers_are_strict(spark):
    bad = ['{"start_date": 2023}', '{"start_date": "2023"}', '{"duration": "NaN"}', '{"start_date": "2023-09-01 8:05"}']
    good = '{"start_date": "2023-09-01T08:05:00.123456Z", "duration": 1.5}'
    frame = spark.createDataFrame([(v,) for v in [*bad, good]], "v string")
    rows = [r.t for r in frame.select(decode_json("v", TRIP_TEXT_BIKE_SCHEMA).alias("t")).collect()]
    assert all(v is None for r in rows[:-1] for v in r)
    assert rows[-1].start_date.microsecond == 123456 and rows[-1].duration == 1.5
    days = spark.createDataFrame([('{"d": "%s"}' % d,) for d in ("2024", "2024-9-1", "2024-09-01 junk", "2024-09-01")], "v string")
    schema = spark.createDataFrame([], "d date").schema
    assert [r.d is None for r in days.select(decode_json("v", schema).alias("t")).select("t.d").collect()] == [True, True, True, False]


def test_times_without_seconds_are_times(spark):
    texts = ["2024-09-01T10:00Z", "2024-09-01T12:00+02:00", "2024-09-01T10:00", "2024-09-01T10:00:00.000Z"]
    frame = spark.createDataFrame([('{"start_date": "%s"}' % t,) for t in texts], "v string")
    found = {r.t.start_date for r in frame.select(decode_json("v", TRIP_TEXT_BIKE_SCHEMA).alias("t")).collect()}
    assert found == {datetime(2024, 9, 1, 10)}


def test_documents_keep_microseconds(spark, tmp_path):
    store = file_store(str(tmp_path / "docs"))
    rows = spark.createDataFrame([(datetime(2023, 9, 1, 8, 5, 0, 123456),)], "t timestamp")
    append_documents(rows, store)
    assert read_documents(spark, store, rows.schema).collect() == rows.collect()


def test_an_old_file_still_counts(spark, tmp_path):
    box = tmp_path / "box"
    box.mkdir()
    for name, age in (("new.csv", 0), ("old.csv", 10 * 86400)):
        (box / name).write_text(",".join(TRIP_COLUMNS) + "\n1,5,9/1/2023 8:05,A,7,9/1/2023 8:10,B,8,6,S,9\n")
        os.utime(box / name, (time.time() - age,) * 2)
        writer = append_documents_stream(stream_csv(spark, str(box), TRIP_SCHEMA), file_store(str(tmp_path / "out")), str(tmp_path / "ck"))
        run_stream(writer)
    assert read_documents(spark, file_store(str(tmp_path / "out")), TRIP_SCHEMA).count() == 2


def test_a_replayed_batch_is_published_once_and_a_new_checkpoint_adds(spark, tmp_path):
    source, topic = tmp_path / "in", Endpoint("parquet", str(tmp_path / "topic"))
    spark.createDataFrame([("a",), ("b",)], "value string").write.text(str(source))

    def publish(checkpoint: Path) -> int:
        run_stream(publish_stream(spark.readStream.text(str(source)), topic, str(checkpoint)))
        return read_topic(spark, topic).count()

    assert publish(tmp_path / "one") == 2
    for commit in (tmp_path / "one" / "commits").iterdir():  # as if the run had ended before its last commit
        shutil.move(commit, tmp_path / f"lost-{commit.name}")
    assert publish(tmp_path / "one") == 2
    assert publish(tmp_path / "two") == 4


def test_stale_rows_need_one_scan_and_no_join(spark, tmp_path):
    spark.createDataFrame([(DAY.date(), 1, 5), (DAY.date(), 2, 9)], "max_date date, bike_id int, max_duration int").write.parquet(
        str(tmp_path / "t"))
    stale = stale_leader_rows(spark.read.parquet(str(tmp_path / "t")))
    plan = stale._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1
    assert [r.bike_id for r in stale.select(F.col("bike_id")).collect()] == [1]
