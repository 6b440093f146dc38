from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tripflow.functions import (
    day_of,
    decode_json,
    parse_line_datetime,
    truncate_to_int,
    truncate_to_long,
)
from tripflow.schemas import LEADER_MESSAGE_SCHEMA


def test_day_of_is_utc_whatever_the_session_zone(spark):
    df = spark.sql("SELECT timestamp'2021-03-01 23:55:00' AS ts, timestamp'2021-03-02 00:00:00' AS ts2")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.sql("SELECT timestamp'2021-03-01 23:55:00+00:00' AS ts").select(day_of("ts")).first()
        assert row[0] == date(2021, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert df.select(day_of("ts"), day_of("ts2")).first() == (date(2021, 3, 1), date(2021, 3, 2))


def test_truncate_toward_zero_and_clamp(spark):
    df = spark.createDataFrame([(90.75,), (-90.75,), (3e9,), (-3e9,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(truncate_to_int("x")).collect()]
    assert got == [90, -90, 2147483647, -2147483648, None, 2147483647]
    big = [r[0] for r in df.select(truncate_to_long("x")).collect()]
    assert big[:5] == [90, -90, 3000000000, -3000000000, None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3/1/2021 8:00", datetime(2021, 3, 1, 8, 0)),
        ("03/01/2021 08:05", datetime(2021, 3, 1, 8, 5)),
        ("3/1/21 8:00", None),
        ("3/1/2021 8:00:00", None),
        ("2/30/2021 8:00", None),
        ("3/1/2021 24:00", None),
        ("not a date", None),
        ("", None),
    ],
)
def test_parse_line_datetime(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_line_datetime("t")).first()[0] == expected


def test_decode_json_nulls_only_bad_fields(spark):
    # Invented leader messages: good, missing field, mistyped bike, trip-shaped, junk.
    values = [
        '{"max_date":"2021-03-01","bike_id":9,"max_duration":600}',
        '{"max_date":"2021-03-02","bike_id":9,"extra":1}',
        '{"max_date":"2021-03-01","bike_id":"9","max_duration":600}',
        '{"id":"1","bike_id":"9","duration":300.0}',
        "not json",
        '{"max_date":"2024-02-30","bike_id":3,"max_duration":1}',
        "",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(decode_json("v", LEADER_MESSAGE_SCHEMA).alias("m")).select(
        F.col("m.max_date"), F.col("m.bike_id"), F.col("m.max_duration")).collect()]
    assert got == [
        (date(2021, 3, 1), 9, 600),
        (date(2021, 3, 2), 9, None),
        (date(2021, 3, 1), None, 600),
        (None, None, None),
        (None, None, None),
        (None, 3, 1),
        (None, None, None),
    ]


def test_decode_json_can_keep_corrupt_text(spark):
    # Invented message texts: one clean, one cut off, one not JSON.
    df = spark.createDataFrame([('{"bike_id":9}',), ('{"bike_id":',), ("not json",)], "v string")
    got = df.select(decode_json("v", LEADER_MESSAGE_SCHEMA, corrupt_column="_corrupt").alias("m")).select(
        "m.bike_id", "m._corrupt").collect()
    assert [tuple(r) for r in got] == [(9, None), (None, '{"bike_id":'), (None, "not json")]
