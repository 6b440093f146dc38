from datetime import date, datetime

from pyspark.sql import functions as F

from tests.conftest import same_rows
from tripflow.operators import drop_header_lines, flatten_struct, group_max, latest_by_key, project, set_file_count
from tripflow.sources.endpoints import file_table
from tripflow.sources.files import scan_lines, write_lines
from tripflow.sources.keyed import KeyedTable, scan_keyed_table
from tripflow.streaming import run_stream, upsert_stream

D = date(2021, 3, 1)


def test_project_selects_renames_and_computes(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    out = project(df, z=F.col("x") + 1, w="upper(y)", x="x")
    assert out.columns == ["z", "w", "x"] and tuple(out.first()) == (2, "A", 1)


def test_drop_header_everywhere_and_flatten(spark):
    lines = spark.createDataFrame([("h",), ("a",), ("h",), (None,)], "value string")
    assert sorted(r.value or "" for r in drop_header_lines(lines, "h").collect()) == ["", "a"]
    nested = spark.createDataFrame([(1, (2, "b"))], "k int, s struct<p:int,q:string>")
    assert tuple(flatten_struct(nested, "s", keep=("k",)).first()) == (1, 2, "b")


def test_group_max_and_latest_by_key(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None)], "k string, v double")
    assert same_rows(group_max(df, "k", "v").collect(), [("a", 1.0), ("b", None)])
    writes = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("a", 2, 20), ("b", 1, 5)], "k string, t int, v int")
    got = latest_by_key(writes, "k", [F.col("t").desc()]).collect()
    assert same_rows(got, [("a", 2, 20), ("b", 1, 5)])


def test_lines_round_trip_and_file_count(spark, tmp_path):
    df = spark.createDataFrame([(f"line {i}",) for i in range(50)], "value string")
    out = str(tmp_path / "lines")
    write_lines(df, out, files=3)
    assert sorted(r.value for r in scan_lines(spark, out).collect()) == sorted(r.value for r in df.collect())
    assert len([p for p in (tmp_path / "lines").iterdir() if p.name.startswith("part-")]) == 3
    assert set_file_count(df, None) is df


def test_upsert_stream_into_keyed_table(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = [(D, 9, 600, datetime(2021, 3, 2)), (D, 9, 500, datetime(2021, 3, 1)), (D, 10, 7, datetime(2021, 3, 1))]
    schema = "max_date date, bike_id int, max_duration int, write_time timestamp"
    spark.createDataFrame(rows, schema).write.parquet(src)
    table = KeyedTable(file_table(str(tmp_path / "table")))
    stream = spark.readStream.schema(schema).parquet(src)
    run_stream(upsert_stream(stream, table, str(tmp_path / "ck")))
    assert same_rows(scan_keyed_table(spark, table).collect(), [(D, 9, 600), (D, 10, 7)])
