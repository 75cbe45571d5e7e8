"""Read service queries: the four API routes, their exports, and point-in-time request replay."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.files import create_scratch_folder
from gridtide.jobs.documents import export_histories, export_snapshots
from gridtide.jobs.read_service import ReadService
from gridtide.serving.hindsight import get_histories_as_of, get_pointers_as_of
from gridtide.serving.write_log import WriteLog
from gridtide.sources.requests import filter_history_requests, is_poll, route_requests
from gridtide.sources.tables import read_table


def api_most_recent_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed window's time in epoch milliseconds, or 0 if there is none."""
    return _build_read_service(spark, data_dir).most_recent_timestamp()


def api_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's power in the latest completed window."""
    return _build_read_service(spark, data_dir).recent()


def api_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot that exactly matches each requested timestamp."""
    return _build_read_service(spark, data_dir).by_timestamp(
        read_table(spark, data_dir, "api_requests")
    )


def api_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest windows for each requested city, up to the requested limit."""
    return _build_read_service(spark, data_dir).by_city(
        read_table(spark, data_dir, "api_requests")
    )


def read_service_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, validate and serve every logged request, returning a summary of each response."""
    return _build_read_service(spark, data_dir).answer_all(
        read_table(spark, data_dir, "api_requests")
    )


def snapshot_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored window as a JSON snapshot, and read the export back."""
    return export_snapshots(
        read_table(spark, data_dir, "window_writes"), create_scratch_folder(spark)
    )


def history_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every city's latest 60 windows as a JSON history, and read the export back."""
    return export_histories(
        read_table(spark, data_dir, "window_writes"), create_scratch_folder(spark)
    )


def history_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each history response, applying writes and TTL expiry as of the request time."""
    requests = filter_history_requests(
        route_requests(read_table(spark, data_dir, "api_requests"))
    )
    return get_histories_as_of(requests, read_table(spark, data_dir, "window_writes"))


def poll_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window served to each dashboard poll and its age at request time."""
    polls = read_table(spark, data_dir, "api_requests").filter(is_poll())
    return get_pointers_as_of(polls, read_table(spark, data_dir, "pointer_writes"))


def _build_read_service(spark: SparkSession, data_dir: str) -> ReadService:
    return ReadService(
        WriteLog.from_tables(spark, data_dir), create_scratch_folder(spark)
    )
