import os
import time
from collections import defaultdict

from tests.conftest import lines_frame, same_rows
from tests.fixtures import CLEAN_LINES, DIRTY_LINES, ODD_LINES
from tripflow.operators.aggregate import daily_totals
from tripflow.plans import inbox
from tripflow.plans.messages import decode_messages
from tripflow.schemas import TRIP_SCHEMA, TRIP_TEXT_BIKE_SCHEMA
from tripflow.sources.endpoints import file_store, file_table, file_topic
from tripflow.sources.files import csv_from_lines
from tripflow.sources.stores import read_documents
from tripflow.sources.topic import read_topic
from tripflow.streaming import preview_stream, run_stream, stream_csv


def drop(folder, name, lines, order):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    stamp = time.time() - 1000 + order
    os.utime(path, (stamp, stamp))


def test_file_stream_publishes_each_file_once(spark, tmp_path):
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    topic, ck = file_topic(str(tmp_path / "topic")), str(tmp_path / "ck")
    drop(box, "clean.csv", CLEAN_LINES, 0)
    inbox.publish_trip_files(spark, box, topic, ck)
    assert read_topic(spark, topic).count() == 6
    inbox.publish_trip_files(spark, box, topic, ck)
    assert read_topic(spark, topic).count() == 6
    drop(box, "dirty.csv", DIRTY_LINES, 1)
    inbox.publish_trip_files(spark, box, topic, ck)
    assert read_topic(spark, topic).count() == 13
    decoded = decode_messages(read_topic(spark, topic), TRIP_TEXT_BIKE_SCHEMA)
    parsed = csv_from_lines(lines_frame(spark, {"c": CLEAN_LINES, "d": DIRTY_LINES}), TRIP_TEXT_BIKE_SCHEMA)
    assert same_rows(decoded.collect(), parsed.collect())


def test_archive_restart_appends_nothing_twice(spark, tmp_path):
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    topic, coll = file_topic(str(tmp_path / "topic")), file_store(str(tmp_path / "coll"))
    drop(box, "odd.csv", ODD_LINES, 0)
    inbox.publish_trip_files(spark, box, topic, str(tmp_path / "ck1"))
    inbox.archive_trip_messages(spark, topic, coll, str(tmp_path / "ck2"))
    inbox.archive_trip_messages(spark, topic, coll, str(tmp_path / "ck2"))
    docs = read_documents(spark, coll, TRIP_TEXT_BIKE_SCHEMA).collect()
    parsed = csv_from_lines(lines_frame(spark, {"o": ODD_LINES}), TRIP_TEXT_BIKE_SCHEMA).collect()
    assert same_rows(docs, parsed)


def test_tail_shows_every_row_in_full(spark, tmp_path):
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    topic = file_topic(str(tmp_path / "topic"))
    drop(box, "clean.csv", CLEAN_LINES, 0)
    inbox.publish_trip_files(spark, box, topic, str(tmp_path / "ck1"))
    shown = file_store(str(tmp_path / "shown"))
    inbox.tail_trip_messages(spark, topic, str(tmp_path / "ck2"), shown)
    assert read_documents(spark, shown, TRIP_TEXT_BIKE_SCHEMA).count() == 6
    lines = [r.value for r in spark.read.option("recursiveFileLookup", "true").text(shown.path).collect()]
    assert len(lines) == 6 and all(f'"{c}":' in line for line in lines for c in TRIP_TEXT_BIKE_SCHEMA.names)


def test_running_totals_survive_restart(spark, tmp_path):
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    totals = inbox.running_totals_table(file_table(str(tmp_path / "totals")))
    ck = str(tmp_path / "ck")
    drop(box, "a.csv", CLEAN_LINES, 0)
    inbox.streaming_daily_totals(spark, box, totals, ck)
    drop(box, "b.csv", DIRTY_LINES, 1)
    drop(box, "c.csv", CLEAN_LINES, 2)
    inbox.streaming_daily_totals(spark, box, totals, ck)
    inbox.streaming_daily_totals(spark, box, totals, ck)
    expected = daily_totals(csv_from_lines(
        lines_frame(spark, {"a": CLEAN_LINES, "b": DIRTY_LINES, "c": CLEAN_LINES}), TRIP_SCHEMA))
    assert same_rows(inbox.read_table(spark, totals).collect(), expected.collect())


def brute_force_incremental(spark, files):
    """Replay files in order, recomputing the touched days' leaders by hand."""
    sums: dict = defaultdict(lambda: None)
    table: dict = {}
    for name, lines in files:
        rows = csv_from_lines(lines_frame(spark, {name: lines}), TRIP_SCHEMA).collect()
        days = set()
        for r in rows:
            day = r.start_date.date() if r.start_date is not None else None
            if r.duration is not None:
                prev = sums[(day, r.bike_id)]
                sums[(day, r.bike_id)] = (prev or 0.0) + float(r.duration)
            elif (day, r.bike_id) not in sums:
                sums[(day, r.bike_id)] = None
            if day is not None:
                days.add(day)
        for day in days:
            totals = {b: t for (d, b), t in sums.items() if d == day and t is not None}
            if not totals:
                continue
            top = max(totals.values())
            for bike, t in totals.items():
                if t == top and bike is not None:
                    table[(day, bike)] = max(-(2**31), min(2**31 - 1, int(t)))
    return [(d, b, v) for (d, b), v in table.items()]


def test_incremental_leaders_match_replay(spark, tmp_path):
    # An invented late file: it adds to days that earlier files already ranked.
    late = ["id,duration,start_date,start_station_name,start_station_id,end_date,end_station_name,"
            "end_station_id,bike_id,subscription_type,zip_code",
            "30,700,3/1/2021 12:00,Alder,1,3/1/2021 12:30,Birch,2,11,Customer,1",
            "31,-400,3/2/2021 12:00,Alder,1,3/2/2021 12:30,Birch,2,9,Customer,1"]
    files = [("a.csv", CLEAN_LINES), ("b.csv", DIRTY_LINES), ("c.csv", late)]
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    for i, (name, lines) in enumerate(files):
        drop(box, name, lines, i)
    run = inbox.InboxFolders(spark, "incremental-test")
    args = (box, run.table, run.rejects, run.month_totals, run.checkpoint)
    inbox.incremental_daily_leaders(spark, *args)
    got = inbox.read_table(spark, run.table).collect()
    assert same_rows(got, brute_force_incremental(spark, files))
    inbox.incremental_daily_leaders(spark, *args)
    assert same_rows(inbox.read_table(spark, run.table).collect(), got)
    assert spark.read.parquet(run.rejects).count() == 2


def test_preview_sink_runs_to_the_end_of_the_inbox(spark, tmp_path):
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    drop(box, "clean.csv", CLEAN_LINES, 0)
    query = run_stream(preview_stream(stream_csv(spark, box, TRIP_SCHEMA), file_store(str(tmp_path / "out")), str(tmp_path / "ck")))
    assert query.exception() is None
    assert query.lastProgress["numInputRows"] == 6


def test_incremental_step_replayed_after_a_crash_counts_once(spark, tmp_path):
    files = [("a.csv", CLEAN_LINES), ("b.csv", DIRTY_LINES), ("c.csv", CLEAN_LINES)]
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    for i, (name, lines) in enumerate(files):
        drop(box, name, lines, i)
    ck = str(tmp_path / "ck")
    table = inbox.incremental_leader_table(file_table(str(tmp_path / "table")))
    args = (box, table, str(tmp_path / "rejects"), str(tmp_path / "totals"), ck)
    inbox.incremental_daily_leaders(spark, *args)
    done = inbox.read_table(spark, table).collect()
    # Forget that the last step committed, as if the job died right after writing.
    last = max(int(n) for n in os.listdir(os.path.join(ck, "commits")) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(ck, "commits", name)):
            os.remove(os.path.join(ck, "commits", name))
    inbox.incremental_daily_leaders(spark, *args)
    assert same_rows(inbox.read_table(spark, table).collect(), done)
    assert same_rows(done, brute_force_incremental(spark, files))


def test_empty_inbox_gives_empty_tables(spark, tmp_path):
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    run = inbox.InboxFolders(spark, "empty-inbox")
    inbox.incremental_daily_leaders(spark, box, run.table, run.rejects, run.month_totals, run.checkpoint)
    inbox.streaming_daily_totals(spark, box, run.totals, run.checkpoint + "-totals")
    assert inbox.read_table(spark, run.table).count() == 0
    assert inbox.read_table(spark, run.totals).columns == ["ride_day", "bike_id", "total_duration"]


def test_incremental_leaders_ignore_files_per_micro_batch(spark, tmp_path):
    # An invented late file that overtakes one day's leader and adds a new bike.
    late = [CLEAN_LINES[0], "40,650,3/1/2021 12:00,Alder,1,3/1/2021 12:30,Birch,2,11,Customer,1",
            "41,5,3/4/2021 12:00,Alder,1,3/4/2021 12:30,Birch,2,12,Customer,1"]
    files = [("a.csv", CLEAN_LINES), ("b.csv", DIRTY_LINES), ("c.csv", late), ("d.csv", CLEAN_LINES)]
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    for i, (name, lines) in enumerate(files):
        drop(box, name, lines, i)
    expected = brute_force_incremental(spark, files)
    for per_batch in (1, 2, None):
        run = inbox.InboxFolders(spark, f"per-batch-{per_batch}")
        inbox.incremental_daily_leaders(spark, box, run.table, run.rejects, run.month_totals, run.checkpoint,
                                        max_files_per_trigger=per_batch)
        assert same_rows(inbox.read_table(spark, run.table).collect(), expected), per_batch


def test_incremental_leaders_keep_ties_of_exact_totals(spark, tmp_path):
    # Made-up files: beside 3e9, a DOUBLE has no room for the last bits of 0.1 as a FLOAT.
    # Both bikes ride equally long, but meet the large values in another order.
    rides = {"a": [(1, "3000000000"), (2, "0.1")], "b": [(1, "0.1"), (2, "3000000000")],
             "c": [(1, "-3000000000"), (2, "0.3")], "d": [(1, "0.3"), (2, "-3000000000")]}
    box = str(tmp_path / "inbox")
    os.makedirs(box)
    for i, (name, values) in enumerate(rides.items()):
        drop(box, f"{name}.csv", [CLEAN_LINES[0]] + [
            f"{i},{value},3/1/2021 12:00,Alder,1,3/1/2021 12:30,Birch,2,{bike},Customer,1" for bike, value in values], i)
    for per_batch in (1, None):
        run = inbox.InboxFolders(spark, "exact-ties")
        inbox.incremental_daily_leaders(spark, box, run.table, run.rejects, run.month_totals, run.checkpoint,
                                        max_files_per_trigger=per_batch)
        found = {(r.bike_id, r.max_duration) for r in inbox.read_table(spark, run.table).collect()}
        assert found == {(1, 0), (2, 0)}, per_batch


def test_covering_nodes_tile_every_range(spark):
    from pyspark.sql import functions as F
    from tripflow.plans.inbox import _covering_nodes
    levels = 4
    ranges = [(s, e) for s in range(0, 15) for e in range(s + 1, 16)]
    df = spark.createDataFrame(ranges, "s int, e int").select(
        "s", "e", _covering_nodes(F.col("s"), F.col("e"), levels).alias("nodes"))
    for row in df.collect():
        covered = []
        for n in row.nodes:
            covered += range(n.node << n.level, (n.node + 1) << n.level)
        assert sorted(covered) == list(range(row.s, row.e)), (row.s, row.e)
        assert len(row.nodes) <= 2 * (levels + 1)
