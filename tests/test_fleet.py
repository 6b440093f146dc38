"""Fleet jobs against SQL, and against plain replays of rows made up here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from tests.conftest import duckdb_rows, same_rows

from tripflow.plans import fleet
from tripflow.schemas import TRIP_SCHEMA

START = datetime(2023, 9, 1)


@pytest.mark.parametrize("job, sql", [
    (fleet.daily_peak_bikes_in_use_job, fleet.DAILY_PEAK_BIKES_IN_USE_SQL),
    (fleet.route_travel_times_job, fleet.ROUTE_TRAVEL_TIMES_SQL),
    (fleet.bike_relocations_job, fleet.BIKE_RELOCATIONS_SQL),
    (fleet.daily_station_flow_job, fleet.DAILY_STATION_FLOW_SQL),
    (fleet.double_booked_trips_job, fleet.DOUBLE_BOOKED_TRIPS_SQL),
    (fleet.monthly_ridership_report_job, fleet.MONTHLY_RIDERSHIP_REPORT_SQL),
])
def test_jobs_equal_their_sql(spark, small_tables, odd_tables, job, sql):
    for folder in (small_tables, odd_tables):
        rows = [tuple(r) for r in job(spark, folder).collect()]
        assert rows and same_rows(rows, duckdb_rows(folder, sql))


def _trips(seed: int, n: int = 160) -> list[dict]:
    """Few bikes and stations over three days, with overlaps, long trips, gaps and repeats."""
    pick = random.Random(seed)
    trips = []
    for _ in range(n):
        start = START + timedelta(minutes=pick.randrange(3 * 1440))
        trips.append({
            "bike_id": pick.choice([1, 1, 1, 2, 3, 4, None]),
            "start_date": pick.choice([start] * 15 + [None]),
            "end_date": pick.choice([start + timedelta(minutes=m) for m in (-5, 0, 1, 30, 30, 400, 3000, 500_000)] + [None]),
            "start_station_id": pick.choice(["7", "07", "", "A", None]),
            "end_station_id": pick.choice(["7", "07", "", "A", None]),
            "duration": pick.choice([None, float("nan"), -1.0, 0.0, 5.5, 60.0, 3e9]),
        })
    return trips + trips[:20]


def _frame(spark, trips: list[dict]):
    return spark.createDataFrame([tuple(t.get(c) for c in TRIP_SCHEMA.names) for t in trips], TRIP_SCHEMA).repartition(3)


@pytest.mark.parametrize("seed", [1, 2])
def test_peaks_equal_a_count_for_every_minute(spark, seed):
    trips = [t for t in _trips(seed) if None not in (t["bike_id"], t["start_date"], t["end_date"]) and t["end_date"] > t["start_date"]]
    expected = []
    for day in sorted({t["start_date"].date() for t in trips}):
        midnight = datetime(day.year, day.month, day.day)
        counts = {
            at: len({t["bike_id"] for t in trips if t["start_date"] <= at < t["end_date"]})
            for at in (midnight + timedelta(minutes=m) for m in range(1440))
        }
        peak = max(counts.values())
        expected.append((day, peak, min(at for at, n in counts.items() if n == peak)))
    assert same_rows(fleet.daily_peak_bikes_in_use(_frame(spark, _trips(seed))).collect(), expected)


@pytest.mark.parametrize("seed", [3, 4])
def test_relocations_equal_a_replay_of_each_bike(spark, seed):
    columns = ("start_date", "end_date", "start_station_id", "end_station_id")
    bikes = defaultdict(set)
    for t in _trips(seed):
        if t["bike_id"] is not None and all(t[c] is not None for c in columns):
            bikes[t["bike_id"]].add(tuple(t[c] for c in columns))
    expected = []
    for bike, rides in bikes.items():
        last = None
        for ride in sorted(rides):
            if last and last[3] != ride[2] and ride[0] >= last[1]:
                expected.append((bike, last[3], last[1], ride[2], ride[0]))
            last = ride
    found = fleet.bike_relocations(_frame(spark, _trips(seed))).collect()
    assert expected and same_rows(found, expected)


def test_travel_times_equal_each_sorted_route(spark):
    routes = defaultdict(list)
    for t in _trips(5, 900):
        if None not in (t["start_station_id"], t["end_station_id"], t["duration"]) and t["duration"] == t["duration"]:
            routes[t["start_station_id"], t["end_station_id"]].append(t["duration"])
    expected = [(*route, len(d), sorted(d)[-(-len(d) // 2) - 1], sorted(d)[-(-len(d) * 95 // 100) - 1]) for route, d in routes.items()]
    assert same_rows(fleet.route_travel_times(_frame(spark, _trips(5, 900))).collect(), expected)


def test_station_flow_judges_both_ends_apart_in_one_scan(spark, tmp_path):
    trips = _trips(6)
    out = Counter((t["start_date"].date(), t["start_station_id"]) for t in trips if t["start_date"] and t["start_station_id"] is not None)
    back = Counter((t["end_date"].date(), t["end_station_id"]) for t in trips if t["end_date"] and t["end_station_id"] is not None)
    expected = [(*key, out[key], back[key], back[key] - out[key]) for key in out.keys() | back.keys()]
    _frame(spark, trips).write.parquet(str(tmp_path / "trips"))
    flow = fleet.daily_station_flow(spark.read.parquet(str(tmp_path / "trips")))
    plan = flow._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1
    assert same_rows(flow.collect(), expected)


@pytest.mark.parametrize("seed", [7, 8])
def test_double_bookings_equal_a_comparison_with_every_earlier_trip(spark, seed):
    rides = sorted({(t["bike_id"], t["start_date"], t["end_date"]) for t in _trips(seed)
                    if None not in (t["bike_id"], t["start_date"], t["end_date"]) and t["end_date"] > t["start_date"]})
    expected = []
    for ride in rides:
        busy = max((other[2] for other in rides if other[0] == ride[0] and other < ride), default=START)
        if busy > ride[1]:
            expected.append((*ride, busy))
    assert expected and same_rows(fleet.double_booked_trips(_frame(spark, _trips(seed))).collect(), expected)


def test_ridership_subtotals_count_a_bike_once(spark):
    rides = [(1, " Subscriber", 0.1), (1, "CUSTOMER", 3e9), (2, "subscriber ", float("nan")), (None, "  ", None), (2, None, -3e9)]
    trips = [{"bike_id": b, "subscription_type": s, "duration": d, "start_date": START} for b, s, d in rides]
    tenth = 0.10000000149011612  # 0.1 as a FLOAT
    month = START.date()
    groups = [("subscriber", 2, 2, tenth), ("customer", 1, 1, 3e9), ("unknown", 2, 1, -3e9), (None, 5, 2, tenth)]
    assert same_rows(fleet.monthly_ridership_report(_frame(spark, trips)).collect(),
                     [(m, *group) for m in (month, None) for group in groups])


def test_empty_trips_give_empty_results(spark):
    none = spark.createDataFrame([], TRIP_SCHEMA)
    for job in (fleet.daily_peak_bikes_in_use, fleet.route_travel_times, fleet.bike_relocations, fleet.daily_station_flow,
                fleet.double_booked_trips, fleet.monthly_ridership_report):
        assert job(none).count() == 0
