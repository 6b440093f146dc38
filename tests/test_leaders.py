from datetime import date

import pytest

from tests.conftest import duckdb_rows, lines_frame, same_rows
from tests.fixtures import CLEAN_LINES, DIRTY_LINES
from tripflow.operators.aggregate import daily_totals
from tripflow.plans import csv_files, leaders
from tripflow.schemas import TRIP_SCHEMA, TRIP_TEXT_BIKE_SCHEMA
from tripflow.sources.files import csv_from_lines

D1, D2 = date(2021, 3, 1), date(2021, 3, 2)


def trips_of(spark, lines, text_bike=False):
    return csv_from_lines(lines_frame(spark, {"f.csv": lines}), TRIP_TEXT_BIKE_SCHEMA if text_bike else TRIP_SCHEMA)


@pytest.mark.parametrize("text_bike", [False, True])
def test_ties_midnight_and_truncation(spark, text_bike):
    b = (lambda x: str(x)) if text_bike else (lambda x: x)
    got = leaders.daily_leaders(trips_of(spark, CLEAN_LINES, text_bike)).collect()
    assert same_rows(got, [(D1, b(9), 600), (D1, b(10), 600), (D2, b(9), 90)])


def test_dirty_rows(spark):
    got = leaders.daily_leaders(trips_of(spark, DIRTY_LINES)).collect()
    assert same_rows(got, [
        (date(2021, 3, 4), None, 500),
        (date(2021, 3, 5), 12, 2147483647),
        (date(2021, 3, 6), 13, 45),
        (date(2021, 3, 7), None, 10),
    ])


def test_single_winner_tie_rule_follows_the_bike_type(spark):
    by_int = {r.max_date: r.bike_id for r in leaders.daily_single_leader(trips_of(spark, CLEAN_LINES)).collect()}
    by_text = {r.max_date: r.bike_id
               for r in leaders.daily_single_leader(trips_of(spark, CLEAN_LINES, True)).collect()}
    assert by_int == {D1: 9, D2: 9}
    assert by_text == {D1: "10", D2: "9"}


def test_null_bike_ranks_last_among_tied(spark):
    # Invented trips: a NULL bike tied with bike 4, and a NULL bike alone.
    df = spark.createDataFrame(
        [("1", 5.0, D1, None), ("2", 5.0, D1, 4), ("3", 5.0, D2, None)],
        "id string, duration float, d date, bike_id int",
    ).selectExpr("id", "duration", "CAST(d AS TIMESTAMP) AS start_date", "bike_id")
    got = leaders.daily_single_leader(df).collect()
    assert same_rows(got, [(D1, 4, 5), (D2, None, 5)])


def test_totals_keep_null_groups(spark):
    got = daily_totals(trips_of(spark, DIRTY_LINES)).collect()
    keys = {(r.ride_day, r.bike_id): r.total_duration for r in got}
    assert keys[(None, 9)] == 999.0
    assert keys[(date(2021, 3, 3), 9)] is None
    assert keys[(date(2021, 3, 4), None)] == 500.0


def test_max_total_keeps_the_null_day(spark):
    got = {r.max_date: r.max_duration for r in leaders.daily_max_total(trips_of(spark, DIRTY_LINES)).collect()}
    assert got[None] == 999.0 and got[date(2021, 3, 3)] is None and got[date(2021, 3, 5)] == 3e9


@pytest.mark.parametrize("job, sql", [
    (leaders.daily_leaders_job, leaders.DAILY_LEADERS_SQL),
    (leaders.daily_bike_totals_job, leaders.DAILY_BIKE_TOTALS_SQL),
    (leaders.daily_max_total_job, leaders.DAILY_MAX_TOTAL_SQL),
    (leaders.daily_single_leader_job, leaders.DAILY_SINGLE_LEADER_SQL),
    (leaders.daily_leader_text_lines_job, leaders.DAILY_LEADER_TEXT_LINES_SQL),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_sql(spark, small_tables, odd_tables, job, sql, which):
    folder = small_tables if which == "small" else odd_tables
    assert same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def test_result_ignores_partitioning(spark, odd_tables):
    trips = spark.read.schema(TRIP_SCHEMA).parquet(f"{odd_tables}/trips.parquet")
    base = leaders.daily_leaders(trips).collect()
    for n in (1, 3, 17):
        assert same_rows(leaders.daily_leaders(trips.repartition(n)).collect(), base)


def test_csv_and_sql_forms_agree(spark, tmp_path):
    trips = csv_from_lines(lines_frame(spark, {"a.csv": CLEAN_LINES, "b.csv": DIRTY_LINES}), TRIP_TEXT_BIKE_SCHEMA)
    csv_files.daily_leaders_csv(trips, str(tmp_path / "df"))
    csv_files.daily_leaders_sql(spark, trips, str(tmp_path / "sql"))
    a = csv_files.read_leader_csv(spark, str(tmp_path / "df")).collect()
    b = csv_files.read_leader_csv(spark, str(tmp_path / "sql")).collect()
    assert same_rows(a, b) and len(a) == 7
    assert len([f for f in (tmp_path / "df").iterdir() if f.name.startswith("part-")]) <= 10


def test_csv_output_replaces_earlier_output(spark, tmp_path):
    out = str(tmp_path / "out")
    csv_files.daily_leaders_csv(trips_of(spark, DIRTY_LINES, True), out)
    csv_files.daily_leaders_csv(trips_of(spark, CLEAN_LINES, True), out)
    assert len(csv_files.read_leader_csv(spark, out).collect()) == 3


def test_parquet_conversion_keeps_columns_and_refuses_overwrite(spark, tmp_path):
    out = str(tmp_path / "trips")
    trips = trips_of(spark, CLEAN_LINES + DIRTY_LINES[1:])
    csv_files.convert_trips_csv_to_parquet(trips, out, files=1)
    back = spark.read.parquet(out)
    assert back.schema == TRIP_SCHEMA
    assert same_rows(back.collect(), trips.collect())
    assert len([f for f in (tmp_path / "trips").iterdir() if f.name.endswith(".parquet")]) == 1
    with pytest.raises(Exception, match="already exists"):
        csv_files.convert_trips_csv_to_parquet(trips, out, files=1)


def test_days_are_utc_in_any_session_zone(spark):
    from tripflow.operators.transform import run_sql
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        trips = trips_of(spark, CLEAN_LINES, True)
        expected = [(D1, "9", 600), (D1, "10", 600), (D2, "9", 90)]
        assert same_rows(leaders.daily_leaders(trips).collect(), expected)
        assert same_rows(run_sql(spark, csv_files.DAILY_LEADERS_STATEMENT, trips=trips).collect(), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
