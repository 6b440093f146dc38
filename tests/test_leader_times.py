"""When leaders changed: against SQL, and against plain replays of rows made up here."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pytest
from tests.conftest import duckdb_rows, same_rows

from tripflow.plans import leader_times
from tripflow.schemas import LEADER_WRITE_SCHEMA, TOPIC_SCHEMA

START = datetime(2023, 9, 1)


@pytest.mark.parametrize("job, sql", [
    (leader_times.leader_history_job, leader_times.LEADER_HISTORY_SQL),
    (leader_times.leader_settling_times_job, leader_times.LEADER_SETTLING_TIMES_SQL),
])
def test_jobs_equal_their_sql(spark, small_tables, odd_tables, job, sql):
    for folder in (small_tables, odd_tables):
        rows = [tuple(r) for r in job(spark, folder).collect()]
        assert rows and same_rows(rows, duckdb_rows(folder, sql))


def test_history_equals_a_replay_of_the_writes(spark):
    pick = random.Random(7)
    writes = [(date(2023, 9, pick.randrange(1, 4)), pick.choice([-2, 1, 2, 3]), pick.choice([None, None, 5, 5, 7, 9]),
               START + timedelta(minutes=pick.randrange(40))) for _ in range(150)]
    expected = []
    for day in {w[0] for w in writes}:
        table, shown, since = {}, None, None
        for now in sorted({w[3] for w in writes if w[0] == day}):
            for bike in {w[1] for w in writes if w[0] == day and w[3] == now}:
                values = [w[2] for w in writes if w[:2] == (day, bike) and w[3] == now]
                table[bike] = None if None in values else max(values)
            leader = min(((-v, b) for b, v in table.items() if v is not None), default=None)
            if leader != shown:
                if shown:
                    expected.append((day, since, now, shown[1], -shown[0]))
                shown, since = leader, now
        if shown:
            expected.append((day, since, None, shown[1], -shown[0]))
    frame = spark.createDataFrame(writes + writes[:30], LEADER_WRITE_SCHEMA).repartition(3)
    assert same_rows(leader_times.leader_history(frame).collect(), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_settling_equals_a_replay_of_the_messages(spark, seed):
    # Negative durations let a lead be lost and won back, and ties are frequent.
    pick = random.Random(seed)
    rides = [(pick.randrange(3), pick.choice(["1", "2", "3", None]), pick.choice([-5, 0, 5, 5, 10, None]), pick.randrange(60))
             for _ in range(160)]
    expected = []
    for day in range(3):
        totals, leaders, changed = {}, None, []
        times = sorted({at for d, _, value, at in rides if d == day and value is not None})
        for now in times:
            for d, bike, value, at in rides:
                if d == day and at == now and value is not None:
                    totals[bike] = totals.get(bike, 0) + value
            top = {bike for bike, total in totals.items() if total == max(totals.values())}
            if top != leaders:
                leaders = top
                changed.append(now)
        expected.append(((START + timedelta(days=day)).date(), START + timedelta(hours=changed[-1]), len(changed) - 1,
                         START + timedelta(hours=times[-1])))
    messages = []
    for offset, (day, bike, value, at) in enumerate(rides):
        trip = {"start_date": f"2023-09-0{day + 1}T10:00:00.000Z", "bike_id": bike, "duration": value}
        text = json.dumps({k: v for k, v in trip.items() if v is not None})
        row = {"topic_partition": 0, "msg_offset": offset, "msg_ts": START + timedelta(hours=at), "value": bytearray(text.encode())}
        messages.append(tuple(row[c] for c in TOPIC_SCHEMA.names))
    frame = spark.createDataFrame(messages, TOPIC_SCHEMA).repartition(3)
    assert same_rows(leader_times.leader_settling_times(frame).collect(), expected)


def test_empty_tables_give_empty_results(spark):
    assert leader_times.leader_history(spark.createDataFrame([], LEADER_WRITE_SCHEMA)).count() == 0
    assert leader_times.leader_settling_times(spark.createDataFrame([], TOPIC_SCHEMA)).count() == 0
