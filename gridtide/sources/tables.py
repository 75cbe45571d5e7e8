"""Readers for the input tables, stored in one data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtide import schemas
from gridtide.sources.readings import filter_usable_readings

TABLE_SCHEMAS = {
    "cities": schemas.CITIES,
    "city_file_lines": schemas.CITY_FILE_LINES,
    "meter_readings": schemas.METER_READINGS,
    "audited_readings": schemas.METER_READINGS,
    "meter_inspections": schemas.METER_INSPECTIONS,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "window_writes": schemas.WINDOW_WRITES,
    "pointer_writes": schemas.POINTER_WRITES,
    "api_requests": schemas.API_REQUESTS,
    "dashboard_responses": schemas.DASHBOARD_RESPONSES,
}

_BATCH_BYTES_PER_CORE = 128 * 2**20

# By default Spark skips files that are a week older than the newest, such as a restored backup.
_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter readings that can be aggregated, the input to the consumption reports."""
    return filter_usable_readings(read_table(spark, data_dir, "meter_readings"))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's existing and newly arriving files."""
    return stream_files(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the Parquet files under ``path``.

    A backlog is read in micro-batches sized to the cluster, unless ``options`` set another limit.
    """
    if "maxFilesPerTrigger" not in options:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", str(batch_bytes))
    return (
        spark.readStream.schema(schema)
        .options(**_STREAM_OPTIONS | options)
        .parquet(path)
    )
