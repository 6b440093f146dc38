"""Station jobs against SQL, and against rows made up here."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from tests.conftest import duckdb_rows, same_rows

from tripflow import tables
from tripflow.plans import stations
from tripflow.schemas import TRIP_SCHEMA


def _frame(spark, trips: list[dict]):
    return spark.createDataFrame([tuple(t.get(c) for c in TRIP_SCHEMA.names) for t in trips], TRIP_SCHEMA).repartition(3)


@pytest.mark.parametrize("job, sql", [
    (stations.station_name_history_job, stations.STATION_NAME_HISTORY_SQL),
    (stations.nightly_rebalancing_plan_job, stations.NIGHTLY_REBALANCING_PLAN_SQL),
])
def test_jobs_equal_their_sql(spark, small_tables, odd_tables, job, sql):
    for folder in (small_tables, odd_tables):
        rows = [tuple(r) for r in job(spark, folder).collect()]
        assert rows and same_rows(rows, duckdb_rows(folder, sql))


def test_a_name_that_returns_starts_a_new_run(spark):
    seen = [(1, "Quay"), (1, "Quay"), (1, "Key"), (2, "Key"), (2, "Quay"), (5, "Quay"), (6, "Quay"), (6, None)]
    trips = [{"start_station_id": "7", "start_station_name": name, "start_date": datetime(2023, month, 9)} for month, name in seen]
    trips.append({"end_station_id": "7", "end_station_name": "QUAY", "end_date": None})
    assert same_rows(stations.station_name_history(_frame(spark, trips)).collect(), [
        ("7", "Quay", date(2023, 1, 1), date(2023, 1, 1)), ("7", "Key", date(2023, 2, 1), date(2023, 4, 1)),
        ("7", "Quay", date(2023, 5, 1), None),
    ])


def test_rebalancing_leaves_no_bike_spare_or_missing(spark):
    at = datetime(2023, 9, 1, 23)
    routes = [("A", "X")] * 3 + [("B", "X")] * 2 + [("B", "Y")] * 2 + [("C", "C"), ("X", "B")]
    trips = [{"bike_id": i, "start_date": at, "end_date": at + timedelta(hours=2), "start_station_id": a, "end_station_id": b}
             for i, (a, b) in enumerate(routes)]
    day = date(2023, 9, 2)
    # X has 4 to spare and Y 2; A and B lack 3 each.
    assert same_rows(stations.nightly_rebalancing_plan(_frame(spark, trips + trips[:4])).collect(),
                     [(day, "X", "A", 3), (day, "X", "B", 1), (day, "Y", "B", 2)])


def test_forecast_beats_repeating_the_last_week(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        trips = tables.trips(spark, folder)
        counts = Counter((r.start_date.date(), r.start_station_id) for r in trips.select("start_date", "start_station_id").collect()
                         if r.start_date and r.start_station_id is not None)
        last = max(day for day, _ in counts)
        first = last - timedelta(days=27)
        known = {station for day, station in counts if day < first}
        rows = stations.station_demand_forecast(trips).collect()
        days = [first + timedelta(days=i) for i in range(35)]
        assert sorted((r.ride_day, r.station_id) for r in rows) == sorted((d, s) for d in days for s in known)
        error = repeated = 0.0
        for r in rows:
            assert 0 <= r.forecast < float("inf")
            assert r.departures == (counts[r.ride_day, r.station_id] if r.ride_day <= last else None)
            if r.ride_day <= last:
                week_before = r.ride_day - timedelta(days=7 * ((r.ride_day - first).days // 7 + 1))
                error += (r.forecast - r.departures) ** 2
                repeated += (counts[week_before, r.station_id] - r.departures) ** 2
        assert error <= repeated


def test_forecast_of_tested_days_ignores_them(spark):
    def trips(later: int) -> list[dict]:
        days = [datetime(2023, 6, 1) + timedelta(days=i) for i in range(90)]
        return [{"start_date": day, "start_station_id": "7"} for i, day in enumerate(days) for _ in range(2 if i < 62 else later)]

    few, many = ({r.ride_day: r.forecast for r in stations.station_demand_forecast(_frame(spark, trips(n))).collect()} for n in (1, 9))
    tested = sorted(few)[:28]
    assert [few[d] for d in tested] == [many[d] for d in tested] == pytest.approx([2.0] * 28)
    assert few != many


def test_empty_trips_give_empty_results(spark):
    none = spark.createDataFrame([], TRIP_SCHEMA)
    for job in (stations.station_name_history, stations.nightly_rebalancing_plan, stations.station_demand_forecast):
        assert job(none).count() == 0
