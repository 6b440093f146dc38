"""What loading the CSV trip files loses: one row per file.

Typing turns values it can't read into NULLs without a word. The report sets each field as
written beside the field as typed, and counts what was there before and is gone after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripflow import tables
from tripflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources.files import csv_options, ddl, numbers_as_text, typed_numbers
from tripflow.workspace import new_folder

_BLANK = r"^[ \t]*$"
#: A field in double quotes, with the comma before it; "" stands for a quote.
_QUOTED_FIELD = r'(^|,)"(?:[^"]|"")*("|$)'

#: Count of the report, and the trip column whose lost values it counts.
LOST = {
    "lost_durations": "duration", "lost_start_dates": "start_date", "lost_end_dates": "end_date", "lost_bike_ids": "bike_id",
}


def field_count(line: Column) -> Column:
    """How many fields a CSV line has: commas outside double quotes, plus one."""
    bare = F.regexp_replace(line, _QUOTED_FIELD, "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1


def trip_file_load_report(lines: DataFrame, work: str) -> DataFrame:
    """One row per ``file_name`` of a table of CSV lines: header, trips, repeated_headers,
    short_lines, lost_durations, lost_start_dates, lost_end_dates, lost_bike_ids.

    The header is the file's first line, whatever it says. Of the later lines, blank ones
    count nowhere, those equal to the header are repeated headers, and all others are
    trips; short_lines have fewer than 11 fields. A value is lost if its field is there
    and not empty, but NULL once typed.

    Headers are first written to the folder ``work``, so that Spark knows how many there are
    when it joins them to the lines.
    """
    first = F.min_by("value", "line_no")
    lines.groupBy("file_name").agg(first.alias("header"), F.min("line_no").alias("header_no")).write.parquet(work)
    headers = lines.sparkSession.read.parquet(work)

    raw_schema = StructType([StructField(c, StringType()) for c in TRIP_COLUMNS])
    later = (
        lines.join(headers, "file_name")
        .select("file_name", "header", "value", (F.col("line_no") > F.col("header_no")).alias("is_later"))
        .withColumn("counts", F.col("is_later") & ~F.col("value").rlike(_BLANK))
        .withColumn("is_trip", F.col("counts") & (F.col("value") != F.col("header")))
        .withColumn("raw", F.from_csv("value", ddl(raw_schema), csv_options()))
        .withColumn("parsed", F.from_csv("value", ddl(numbers_as_text(TRIP_SCHEMA)), csv_options()))
    )
    typed = later.select("*", F.struct(*typed_numbers(TRIP_SCHEMA, "parsed")).alias("typed"))

    def lost(column: str) -> Column:
        return F.col("is_trip") & (F.col(f"raw.{column}") != "") & F.col(f"typed.{column}").isNull()

    return typed.groupBy("file_name").agg(
        F.first("header").alias("header"),
        F.count_if("is_trip").alias("trips"),
        F.count_if(F.col("counts") & ~F.col("is_trip")).alias("repeated_headers"),
        F.count_if(F.col("is_trip") & (field_count(F.col("value")) < len(TRIP_COLUMNS))).alias("short_lines"),
        *[F.count_if(F.coalesce(lost(column), F.lit(False))).alias(name) for name, column in LOST.items()],
    )


def trip_file_load_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load report of all raw trip files."""
    return trip_file_load_report(tables.trip_lines(spark, tables_dir), new_folder(spark, "trip-file-headers"))
