"""Column functions: native Spark expressions, no Python UDFs."""

from tripflow.functions.json import decode_json, decode_utf8, encode_json
from tripflow.functions.numeric import truncate_to_int, truncate_to_long
from tripflow.functions.time import (
    CSV_TIMESTAMP_FORMAT,
    day_of,
    parse_line_datetime,
    parse_time,
)

__all__ = [
    "CSV_TIMESTAMP_FORMAT",
    "day_of",
    "decode_json",
    "decode_utf8",
    "encode_json",
    "parse_line_datetime",
    "parse_time",
    "truncate_to_int",
    "truncate_to_long",
]
