"""File sources and sinks: CSV, text lines and Parquet.

CSV is always read under a declared schema with the header skipped, binding
fields by position. The scan is permissive: a missing field is NULL, an extra one
is dropped, an empty or invalid field is NULL, and a header repeated inside a file
is an ordinary row. Timestamps are read in UTC.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripflow.functions.time import CSV_TIMESTAMP_FORMAT
from tripflow.operators.transform import DECIMAL_PATTERN, INTEGER_PATTERN, set_file_count
from tripflow.workspace import new_folder

# Lines the CSV reader skips: empty or only characters up to U+0020.
_BLANK_LINE = r"^[\x00-\x20]*$"


def ddl(schema: StructType) -> str:
    """The schema as a DDL column list, e.g. ``id STRING, duration FLOAT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def csv_options(timestamp_format: str = CSV_TIMESTAMP_FORMAT, mode: str = "PERMISSIVE") -> dict[str, str]:
    """Reader options shared by file scans, file streams and line parsing."""
    return {"timestampFormat": timestamp_format, "timeZone": "UTC", "mode": mode, "escape": '"'}


_NUMBER_PATTERNS = {"float": DECIMAL_PATTERN, "double": DECIMAL_PATTERN, "int": INTEGER_PATTERN, "bigint": INTEGER_PATTERN}


def numbers_as_text(schema: StructType) -> StructType:
    """The schema to read CSV under: numbers stay text until :func:`typed_numbers`."""
    return StructType(
        [StructField(f.name, StringType() if f.dataType.simpleString() in _NUMBER_PATTERNS else f.dataType) for f in schema]
    )


def typed_numbers(schema: StructType, row: str | None = None) -> list[Column]:
    """The schema's columns, from text fields: a number must be written plainly (no
    exponent, suffix, space or NaN), else it is NULL."""
    out = []
    for field in schema:
        kind = field.dataType.simpleString()
        value = F.col(f"`{row}`.`{field.name}`" if row else f"`{field.name}`")
        if kind in _NUMBER_PATTERNS:
            value = F.when(value.rlike(_NUMBER_PATTERNS[kind]), value.try_cast(field.dataType))
        out.append(value.alias(field.name))
    return out


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Typed CSV scan with a header line per file."""
    reader = spark.read.schema(numbers_as_text(schema)).options(header="true", **csv_options(timestamp_format, mode))
    return reader.csv(path).select(*typed_numbers(schema))


def csv_from_lines(
    lines: DataFrame,
    schema: StructType,
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    value: str = "value",
    line_no: str = "line_no",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse a table of CSV lines exactly as :func:`scan_csv` parses the files.

    ``lines`` holds one row per text line with its 1-based number in the file.
    Line 1 of each file is the header and is skipped; blank lines are skipped.
    Every other line is parsed on its own with Spark's CSV parser, so the work
    spreads over all tasks however large a single file is. ``keep`` names line
    columns to carry next to the parsed fields.
    """
    body = lines.where((F.col(line_no) != 1) & ~F.col(value).rlike(_BLANK_LINE))
    parsed = F.from_csv(F.col(value), ddl(numbers_as_text(schema)), csv_options(timestamp_format))
    return body.select(*[F.col(k) for k in keep], parsed.alias("__row")).select(*keep, *typed_numbers(schema, "__row"))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``value``."""
    return spark.read.text(path)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan; with a schema, columns bind by name and are read as declared."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """CSV with a header; by default replaces earlier output in ``path``."""
    (set_file_count(df, files).write.mode(mode).option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timeZone", "UTC").csv(path))


def write_lines(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Text lines from the single string column of ``df``; no header.

    By default it refuses to write into an existing folder.
    """
    set_file_count(df, files).write.mode(mode).text(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def _in_one_partition(df: DataFrame) -> DataFrame:
    """``df`` for a single writer. All tasks first store its rows as Parquet in the working
    folder, since compressed columns are much smaller than the same rows in a shuffle."""
    parts = new_folder(df.sparkSession, "parquet-parts")
    df.write.option("compression", "zstd").parquet(parts)
    return df.sparkSession.read.schema(df.schema).parquet(parts).coalesce(1)


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Parquet; by default it fails rather than overwrite an existing folder.

    A single file is put together from parts, which stay in the working folder.
    """
    if files != 1:
        df = set_file_count(df, files)
    elif mode in ("overwrite", "append") or not _exists(df.sparkSession, path):
        df = _in_one_partition(df)
    df.write.mode(mode).parquet(path)
