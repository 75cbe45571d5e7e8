"""Declared schemas of the tables, files and documents that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# City attributes: coordinates in degrees, area in square kilometers.
ATTRIBUTE_TYPES = {
    "name": STRING,
    "lat": DOUBLE,
    "lon": DOUBLE,
    "population": INT,
    "area": DOUBLE,
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
WINDOW_KEY = ("timewindow", "city_id")

CITIES = build_schema(city_id=LONG, **ATTRIBUTE_TYPES)
CITY_FILE_LINES = build_schema(line_no=LONG, line=STRING)
METER_READINGS = build_schema(
    seq=LONG, ts=TIMESTAMP, city_id=LONG, power_diff=DOUBLE, arrived_at=TIMESTAMP
)
METER_INSPECTIONS = build_schema(
    inspection_id=LONG, city_id=LONG, minute_start=TIMESTAMP, finding=STRING
)
TOPIC_MESSAGES = build_schema(
    msg_offset=LONG, msg_time=TIMESTAMP, msg_key=BINARY, msg_value=BINARY
)

# One city's power in kW over the window that ends at ``timewindow``, in the store's two layouts.
BY_TIME = build_schema(
    timewindow=TIMESTAMP,
    city_id=LONG,
    lat=DOUBLE,
    lon=DOUBLE,
    name=STRING,
    area=DOUBLE,
    population=INT,
    power=DOUBLE,
)
BY_CITY = build_schema(
    city_id=LONG, timewindow=TIMESTAMP, **ATTRIBUTE_TYPES, power=DOUBLE
)
POINTER = build_schema(timewindow=TIMESTAMP)

WINDOW_WRITES = StructType(
    [*build_schema(write_id=LONG, batch_id=LONG, written_at=TIMESTAMP), *BY_TIME]
)
POINTER_WRITES = build_schema(
    pointer_id=LONG, batch_id=LONG, written_at=TIMESTAMP, timewindow=TIMESTAMP
)
API_REQUESTS = build_schema(
    request_id=LONG, requested_at=TIMESTAMP, url_path=STRING, limit_text=STRING
)
DASHBOARD_RESPONSES = build_schema(
    response_id=LONG,
    session_id=LONG,
    received_at=TIMESTAMP,
    url_path=STRING,
    body=STRING,
)
