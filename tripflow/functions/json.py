"""JSON encoding and decoding of message values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# Options shared by encoding and decoding: timestamps in UTC, written
# yyyy-MM-ddTHH:mm:ss.SSSZ; NULL fields are left out of encoded objects.
JSON_OPTIONS = {"timeZone": "UTC"}
# Stored documents keep microseconds.
DOCUMENT_OPTIONS = {**JSON_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"
_ENDS_AT_MINUTE = r"^([^T]*T\d{2}:\d{2})(?=$|Z|[+-])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The row (or the named columns, in order) as one JSON object string."""
    names = list(columns) if columns is not None else df.columns
    return F.to_json(F.struct(*[F.col(n) for n in names]), JSON_OPTIONS)


def decode_utf8(c: Column | str) -> Column:
    """Message bytes as text."""
    return _col(c).cast("string")


def decode_json(c: Column | str, schema: StructType, corrupt_column: str | None = None) -> Column:
    """JSON text to a struct; never drops a row.

    Missing, null, mistyped or invalid fields are NULL while the other fields keep
    their values (dates read yyyy-MM-dd, times are ISO-8601 text); unknown fields are ignored; anything that is not a JSON object
    yields NULL for every field. With ``corrupt_column``, the struct gains a text
    field of that name holding the raw text of records that did not parse cleanly.
    """
    options = {**JSON_OPTIONS, "mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd", "allowNonNumericNumbers": "false"}
    typed = schema
    # A number would pass for a time, so times are read as text and checked.
    schema = StructType([StructField(f.name, StringType() if f.dataType == TimestampType() else f.dataType) for f in typed])
    if corrupt_column is not None:
        schema = StructType([*schema.fields, StructField(corrupt_column, StringType(), True)])
        options["columnNameOfCorruptRecord"] = corrupt_column
    parsed = F.from_json(_col(c), schema, options)
    if schema == typed:
        return parsed

    def field(row: Column, name: str) -> Column:
        if name not in typed.names or typed[name].dataType != TimestampType():
            return row[name].alias(name)
        text = row[name]
        zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
        with_seconds = F.regexp_replace(zoned, _ENDS_AT_MINUTE, "$1:00")
        return F.when(text.rlike(ISO_TIME), with_seconds.try_cast("timestamp")).alias(name)

    return F.transform(F.array(parsed), lambda row: F.struct(*[field(row, f.name) for f in schema]))[0]
