"""Projections, filters, typing of positional fields, and SQL over named frames."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, LongType, StringType, TimestampType

from tripflow.functions.text import split_fields

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def project(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Select, rename or compute columns: ``name=column`` or ``name="sql expr"``."""
    return df.select(*[(F.expr(e) if isinstance(e, str) else e).alias(n) for n, e in exprs.items()])


def drop_header_lines(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Drop every line equal to the header text, wherever it stands."""
    return lines.where(F.col(column).isNull() | (F.col(column) != F.lit(header)))


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    return df.select(*[F.col(k) for k in keep], f"{column}.*")


def set_file_count(df: DataFrame, files: int | None) -> DataFrame:
    """Bound the number of output files with a round-robin shuffle.

    The upstream stages keep their parallelism; only the writers are limited.
    ``None`` leaves the partitioning to Spark.
    """
    return df if files is None else df.repartition(files)


# Unanchored shapes of positional fields by kind; none matches the separator.
_FIELD_SHAPES = {
    "decimal": DECIMAL_PATTERN[1:-1],
    "integer": INTEGER_PATTERN[1:-1],
    "text": None,
}


def _kind(dtype: DataType) -> str:
    if isinstance(dtype, (FloatType, DoubleType)):
        return "decimal"
    if isinstance(dtype, (IntegerType, LongType)):
        return "integer"
    if isinstance(dtype, TimestampType) or dtype.typeName() == "timestamp_ntz":
        return "datetime"
    if isinstance(dtype, StringType):
        return "text"
    raise TypeError(f"unsupported field type {dtype}")


def type_fields(
    df: DataFrame,
    line: str,
    names: Sequence[str],
    types: Mapping[str, DataType],
    datetime_shape: str,
    datetime_from_text,
    sep: str = ",",
    valid: str = "valid",
) -> DataFrame:
    """Split a text line on every separator and bind the fields by position.

    Positions beyond ``len(names)`` are ignored. Adds a boolean ``valid`` column,
    true only when the line has enough fields and every typed field is well
    formed: numbers plain decimals (integers for integer types), datetimes of
    ``datetime_shape`` (a regex) that ``datetime_from_text`` turns into a real
    value. The shape of the whole line is checked with one regular expression, so
    a filter on ``valid`` stays cheap. A strict caller fails on invalid rows, a
    lenient one filters them out.
    """
    other = f"[^{re.escape(sep)}]*"
    shapes, out = [], []
    fields = split_fields(line, sep)
    calendar_ok = F.lit(True)
    for i, name in enumerate(names):
        kind = _kind(types.get(name, StringType()))
        text = F.get(fields, i)
        if kind == "datetime":
            shapes.append(datetime_shape)
            value = datetime_from_text(text)
            calendar_ok = calendar_ok & value.isNotNull()
        else:
            shapes.append(_FIELD_SHAPES[kind] or other)
            value = text if kind == "text" else text.try_cast(types[name])
        out.append((name, kind, value))
    shape_ok = F.col(line).rlike("^" + re.escape(sep).join(f"(?:{s})" for s in shapes) + f"(?:{re.escape(sep)}.*)?$")
    ok = shape_ok & calendar_ok
    cols = [(v if k == "text" else F.when(shape_ok, v)).alias(n) for n, k, v in out]
    return df.select("*", *cols, F.coalesce(ok, F.lit(False)).alias(valid))


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run one SQL statement over DataFrames registered as named temp views."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
