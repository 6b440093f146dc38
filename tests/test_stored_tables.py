"""Topics, keyed tables and trip documents as stored: folders, offsets, snapshots. Rows are made up."""

from __future__ import annotations

import csv
import random
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.conftest import duckdb_rows, lines_frame, same_rows
from tests.fixtures import CLEAN_LINES, DIRTY_LINES, ODD_LINES
from tripflow import tables
from tripflow.plans import inbox, serving, trip_documents
from tripflow.plans.load_report import field_count, trip_file_load_report, trip_file_load_report_job
from tripflow.plans.messages import STORE_TRIP_MESSAGES_BY_ID_SQL
from tripflow.schemas import TOPIC_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources.endpoints import file_table, file_topic
from tripflow.sources.files import csv_from_lines
from tripflow.sources.keyed import KeyedTable, scan_keyed_table, write_batch
from tripflow.sources.topic import publish_batch, read_topic


@pytest.fixture(scope="module")
def folder_tables(spark, small_tables, tmp_path_factory) -> str:
    """The small message topics, each stored as a folder of several files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("trip_messages", "leader_messages"):
        tables.topic_table(spark, small_tables, name).repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", [
    serving.store_leader_messages_job, serving.leader_message_rejects_job, inbox.archive_trip_messages_job,
    inbox.tail_trip_messages_job, trip_documents.store_trip_messages_by_id_job,
])
def test_a_topic_is_the_same_as_one_file_and_as_a_folder(spark, small_tables, folder_tables, job):
    rows = job(spark, small_tables).collect()
    assert rows and same_rows(job(spark, folder_tables).collect(), rows)


def test_publishing_reads_the_last_publish_only(spark, tmp_path):
    topic = file_topic(str(tmp_path / "topic"))
    for k in range(3):
        publish_batch(spark.createDataFrame([(f"{k}{j}",) for j in range(5)], "value string").repartition(2), topic)
    first, *_ = sorted((tmp_path / "topic").glob("from=*"), key=lambda p: int(p.name.split("=")[1]))
    kept = {file: file.read_bytes() for file in first.glob("*.parquet")}
    for file in kept:
        file.write_bytes(b"no longer readable")
        Path(f"{file.parent}/.{file.name}.crc").unlink()
    publish_batch(spark.createDataFrame([("last",)], "value string"), topic)
    for file, data in kept.items():
        file.write_bytes(data)
    rows = read_topic(spark, topic).collect()
    assert len(rows) == 16 == len({r.msg_offset for r in rows})
    assert max(rows, key=lambda r: r.msg_offset).value == b"last"


def _table(path: Path, compact_every: int) -> KeyedTable:
    return KeyedTable(file_table(str(path)), keys=("k",), values=("v",), version=("at",), compact_every=compact_every)


def test_snapshots_leave_the_table_as_it_was_and_replace_old_batches(spark, tmp_path):
    pick = random.Random(2)
    plain, compacted = _table(tmp_path / "plain", 1000), _table(tmp_path / "compacted", 3)
    for k in range(8):
        rows = [(pick.randrange(6), pick.choice([None, pick.randrange(99)]), pick.randrange(20)) for _ in range(9)]
        batch = spark.createDataFrame(rows, "k int, v int, at int")
        for table in (plain, compacted):
            write_batch(batch, table, k // 2 if k % 2 else k, writer="a" if k % 2 else "b")
        assert same_rows(scan_keyed_table(spark, compacted).collect(), scan_keyed_table(spark, plain).collect())
    read = {re.search(r"/(batch|snapshot)=[^/]*", f)[0] for f in scan_keyed_table(spark, compacted).inputFiles()}
    assert sum(f.startswith("/snapshot") for f in read) == 1 and len(read) < 8
    log = len(list((tmp_path / "compacted").glob("batch=*")))
    assert log == len(list((tmp_path / "plain").glob("batch=*")))


def _trip_messages() -> list[tuple]:
    pick = random.Random(5)
    start = datetime(2023, 9, 1)
    values = ['{"id":"1","duration":5}', '{"id":"1","zip_code":"9"}', '{"id":1}', '{"id":"01"}', '{"id":""}', '{"id":"2","bike_id":606}',
              '{"id":"2","start_date":"2023-09-01T08:00Z"}', '{"zip_code":"1"}', "not json", "[]"]
    return [(k % 3, k // 3, start + timedelta(minutes=pick.randrange(8)), pick.choice(values).encode()) for k in range(90)]


def test_one_document_per_trip_however_the_stream_is_cut_and_replayed(spark, tmp_path):
    rows = _trip_messages()
    for k in range(6):
        spark.createDataFrame(rows[k::6], TOPIC_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "tables" / "trip_messages.parquet" / f"p{k}"))
    topic = file_topic(str(tmp_path / "tables" / "trip_messages.parquet"))
    found = []
    for per_trigger, every in ((None, 100), (1, 2)):
        root = tmp_path / f"run{per_trigger}"
        collection = trip_documents.trip_collection(file_table(str(root / "collection")), compact_every=every)
        for checkpoint in ("one", "one", "two"):  # a restart, then a replay of everything
            trip_documents.store_trip_messages_by_id(spark, topic, collection, str(root / "rejects"), str(root / checkpoint),
                                                     max_per_trigger=per_trigger)
        found.append([tuple(r) for r in scan_keyed_table(spark, collection).select(*TRIP_COLUMNS).collect()])
        rejects = spark.read.option("recursiveFileLookup", "true").parquet(str(root / "rejects"))
        assert rejects.count() == 2 * sum(value in (b'{"zip_code":"1"}', b"not json", b"[]") for *_, value in rows)
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "flat"))
    sql = STORE_TRIP_MESSAGES_BY_ID_SQL.replace("FROM trip_messages", f"FROM '{tmp_path}/flat/*.parquet'")
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    expected = con.sql(sql).fetchall()
    assert len(expected) == 4 and same_rows(found[0], expected) and same_rows(found[1], expected)


def test_trip_documents_equal_their_sql(spark, small_tables):
    rows = trip_documents.store_trip_messages_by_id_job(spark, small_tables).collect()
    assert rows and same_rows(rows, duckdb_rows(small_tables, STORE_TRIP_MESSAGES_BY_ID_SQL))


def _report(files: dict[str, list[str]], typed: dict[str, list]) -> list[tuple]:
    """The load report, from Python's own CSV reader beside the typed rows of each file."""
    report = []
    for name, lines in files.items():
        counts: Counter = Counter()
        rows = iter(typed[name])
        for line in lines[1:]:
            if not line.strip(" \t"):
                continue
            row = next(rows)
            if line == lines[0]:
                counts["headers"] += 1
                continue
            fields = next(csv.reader([line]))
            counts["trips"] += 1
            counts["short"] += len(fields) < 11
            for column in ("duration", "start_date", "end_date", "bike_id"):
                place = TRIP_COLUMNS.index(column)
                counts[column] += place < len(fields) and fields[place] != "" and row[column] is None
        report.append((name, lines[0], *[counts[k] for k in ("trips", "headers", "short", "duration", "start_date", "end_date", "bike_id")]))
    return report


def test_load_report_against_a_plain_reader(spark, small_tables, tmp_path):
    no_header = ['1,5,9/1/2023 8:05,"A, B",7,9/1/2023 8:10,B,8,606,Subscriber,94107'] * 3
    files = {"clean": CLEAN_LINES, "dirty": DIRTY_LINES, "odd": ODD_LINES, "no header": no_header, "only header": CLEAN_LINES[:1]}
    recorded: dict[str, list] = {}
    for r in tables.trip_lines(spark, small_tables).orderBy("file_name", "line_no").collect():
        recorded.setdefault(r.file_name, []).append(r.value)
    for k, table in enumerate((files, recorded)):
        frame = lines_frame(spark, table)
        typed: dict[str, list] = {name: [] for name in table}
        for row in csv_from_lines(frame, TRIP_SCHEMA, keep=("file_name", "line_no")).orderBy("file_name", "line_no").collect():
            typed[row.file_name].append(row)
        assert same_rows(trip_file_load_report(frame, str(tmp_path / f"headers{k}")).collect(), _report(table, typed))
    assert same_rows(trip_file_load_report_job(spark, small_tables).collect(), _report(recorded, typed))


def test_fields_are_counted_outside_quotes(spark):
    lines = ["", "a", "a,b", '"a,b",c', '"say ""x, y""",c,', '"never closed, so, on', '12" wheel,b']
    frame = spark.createDataFrame([(v,) for v in lines], "v string")
    assert [r[0] for r in frame.select(field_count(frame.v)).collect()] == [1, 1, 2, 2, 3, 1, 2]
