"""Record schemas shared by every job.

Schemas are always declared, never inferred. The trip record comes in two variants
that differ only in the type of ``bike_id``: INT for typed trip tables and STRING
for the jobs that keep bike ids exactly as typed ('0606' and '606' differ).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven trip columns, in file order.
TRIP_COLUMNS = (
    "id",
    "duration",
    "start_date",
    "start_station_name",
    "start_station_id",
    "end_date",
    "end_station_name",
    "end_station_id",
    "bike_id",
    "subscription_type",
    "zip_code",
)

# Header line of a trip CSV file.
TRIP_HEADER = ",".join(TRIP_COLUMNS)


def trip_schema(bike_id_type: DataType | None = None) -> StructType:
    """Trip schema; ``bike_id`` is INT unless another type is given."""
    bike = bike_id_type if bike_id_type is not None else IntegerType()
    types = {
        "duration": FloatType(),
        "start_date": TimestampType(),
        "end_date": TimestampType(),
        "bike_id": bike,
    }
    return StructType([StructField(c, types.get(c, StringType()), True) for c in TRIP_COLUMNS])


TRIP_SCHEMA = trip_schema()
TRIP_TEXT_BIKE_SCHEMA = trip_schema(StringType())

# Per (day, bike) totals, the record that leader jobs rank.
DAILY_TOTAL_SCHEMA = StructType(
    [
        StructField("ride_day", DateType(), True),
        StructField("bike_id", IntegerType(), True),
        StructField("total_duration", DoubleType(), True),
    ]
)

# A daily leader row as produced and as stored in the keyed table.
LEADER_SCHEMA = StructType(
    [
        StructField("max_date", DateType(), True),
        StructField("bike_id", IntegerType(), True),
        StructField("max_duration", IntegerType(), True),
    ]
)

# The same row with bike ids as typed, as the CSV jobs write it.
LEADER_TEXT_BIKE_SCHEMA = StructType(
    [
        StructField("max_date", DateType(), True),
        StructField("bike_id", StringType(), True),
        StructField("max_duration", IntegerType(), True),
    ]
)

# A daily leader row as decoded from a message (max_duration wider than stored).
LEADER_MESSAGE_SCHEMA = StructType(
    [
        StructField("max_date", DateType(), True),
        StructField("bike_id", IntegerType(), True),
        StructField("max_duration", LongType(), True),
    ]
)

# A message topic: one row per message; the key and headers are not used.
TOPIC_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType(), True),
        StructField("msg_offset", LongType(), True),
        StructField("msg_ts", TimestampType(), True),
        StructField("value", BinaryType(), True),
    ]
)

# One write made to the keyed leader table.
LEADER_WRITE_SCHEMA = StructType(
    [
        StructField("max_date", DateType(), True),
        StructField("bike_id", IntegerType(), True),
        StructField("max_duration", IntegerType(), True),
        StructField("write_time", TimestampType(), True),
    ]
)

# Raw CSV files held as a table of lines.
TRIP_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("arrived", TimestampType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
    ]
)
