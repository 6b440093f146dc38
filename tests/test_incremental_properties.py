"""The segment-tree leader computation equals taking files one by one."""

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import same_rows
from tripflow.operators.aggregate import sum_parts
from tripflow.plans.inbox import leaders_after_each_file

DAYS = [date(2021, 3, 1) + timedelta(days=i) for i in range(3)]

touch = st.tuples(
    st.sampled_from(DAYS),
    st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
    st.integers(min_value=1, max_value=7),
    st.one_of(st.none(), st.sampled_from([-3.0, 0.0, 2.0, 5.0, 5.0, 9.5])),
)
start = st.tuples(st.sampled_from(DAYS), st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
                  st.sampled_from([1.0, 5.0, 7.0]))


def replay(partials, prior, files):
    totals = {}
    for d, b, v in prior:
        totals[(d, b)] = v
    seen = {k for k in totals}
    written = {}
    for step in range(1, files + 1):
        here = [(d, b, p) for d, b, s, p in partials if s == step]
        for d, b, p in here:
            if p is not None:
                totals[(d, b)] = (totals.get((d, b)) or 0.0) + p
            elif (d, b) not in seen:
                totals[(d, b)] = totals.get((d, b))
            seen.add((d, b))
        for day in {d for d, _, _ in here}:
            values = {b: t for (dd, b), t in totals.items() if dd == day and t is not None}
            if values:
                top = max(values.values())
                for b, t in values.items():
                    if t == top:
                        written[(day, b)] = int(t)
    return [(d, b, v) for (d, b), v in written.items()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(touch, min_size=1, max_size=25), st.lists(start, max_size=6, unique_by=lambda r: (r[0], r[1])))
def test_range_queries_equal_replay(spark, touches, prior):
    partials = {}
    for d, b, s, p in touches:
        key = (d, b, s)
        old = partials.get(key, "absent")
        partials[key] = p if old == "absent" else (None if old is None and p is None else (old or 0.0) + (p or 0.0))
    rows = [(d, b, s, p) for (d, b, s), p in partials.items()]
    files = max(s for _, _, s, _ in rows)
    before = [(d, b, 0, v) for d, b, v in prior]
    parts = spark.createDataFrame(rows + before, "ride_day date, bike_id int, step int, p double").groupBy(
        "ride_day", "bike_id", "step").agg(*sum_parts("p"))
    got = leaders_after_each_file(parts, files).collect()
    assert same_rows(got, replay(rows, prior, files))
