"""Station importance against the solved equations of the same walk."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tripflow import tables
from tripflow.plans.network import station_importance
from tripflow.schemas import TRIP_SCHEMA


def _frame(spark, routes: list[tuple]):
    rows = [{"start_station_id": a, "end_station_id": b} for a, b in routes]
    return spark.createDataFrame([tuple(r.get(c) for c in TRIP_SCHEMA.names) for r in rows], TRIP_SCHEMA).repartition(3)


def _solved(routes: list[tuple]) -> dict[str, float]:
    """The walk's long-run shares, from the whole matrix of its steps."""
    counts = Counter((a, b) for a, b in routes if a is not None and b is not None)
    names = sorted({station for route in counts for station in route})
    place = {name: i for i, name in enumerate(names)}
    follow = np.zeros((len(names), len(names)))
    for (a, b), n in counts.items():
        follow[place[a], place[b]] = n
    leaving = follow.sum(axis=1, keepdims=True)
    follow = np.where(leaving > 0, follow / np.maximum(leaving, 1), 1 / len(names))
    steps = 0.85 * follow + 0.15 / len(names)
    equations = np.vstack([steps.T - np.eye(len(names)), np.ones(len(names))])
    shares = np.linalg.lstsq(equations, np.array([0.0] * len(names) + [1.0]), rcond=None)[0]
    return dict(zip(names, shares, strict=True))


def _check(found: list, routes: list[tuple]) -> None:
    expected = _solved(routes)
    assert len(found) == len(expected)
    assert {r.station_id: r.importance for r in found} == pytest.approx(expected, rel=1e-6)
    assert sum(r.importance for r in found) == pytest.approx(1, abs=1e-9)
    assert min(r.importance for r in found) >= 0.15 / len(found)


def test_trips_of_the_tables(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        trips = tables.trips(spark, folder)
        routes = [tuple(r) for r in trips.select("start_station_id", "end_station_id").collect()]
        _check(station_importance(trips).collect(), routes)


@pytest.mark.parametrize("routes", [
    [("A", "B"), ("B", "A"), ("C", "D"), ("D", "C"), ("D", "C")],  # two halves, each swinging to and fro
    [("A", "B"), ("B", "C"), ("C", "D"), ("X", "D"), ("X", "D")],  # a dead end
    [("A", "A"), ("A", "a"), ("a", "A "), ("A", None), (None, "Z")],  # round trips, exact ids, missing ends
    [("A", "A")],
])
def test_odd_networks(spark, routes):
    _check(station_importance(_frame(spark, routes)).collect(), routes)


def test_repeating_every_trip_changes_nothing(spark):
    pick = random.Random(5)
    routes = [(pick.choice("ABCDEFG"), pick.choice("ABCXY")) for _ in range(60)]
    once, thrice = (dict(map(tuple, station_importance(_frame(spark, routes * n)).collect())) for n in (1, 3))
    assert once == pytest.approx(thrice, rel=1e-12)


def test_no_trips_give_no_stations(spark):
    none = station_importance(_frame(spark, [("A", None)]))
    assert none.columns == ["station_id", "importance"] and none.count() == 0
