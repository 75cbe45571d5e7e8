"""Queries that maintain or audit the stored windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from gridtide.analytics import store_audit
from gridtide.files import create_scratch_folder
from gridtide.jobs import maintenance
from gridtide.jobs.backfill import backfill, import_writes
from gridtide.schemas import BY_TIME
from gridtide.serving.write_log import WriteLog, get_latest_writes
from gridtide.sources.tables import read_table
from gridtide.storage.store import PowerStore


def window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into a by-time table, simulating out-of-order and duplicate delivery."""
    writes = _read_window_writes(spark, data_dir)
    is_newer_batch = col("batch_id") > lit(writes.agg(avg("batch_id")).first()[0])
    table = maintenance.open_merged_log(spark, create_scratch_folder(spark))
    for batch_filter in (is_newer_batch, ~is_newer_batch, is_newer_batch):
        maintenance.merge_writes(writes.filter(batch_filter), table)
    return table.read().select(*BY_TIME.names, "batch_id")


def static_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the by-city table, applying each city's last-written attributes to its full history."""
    return maintenance.build_by_city_table(
        _read_window_writes(spark, data_dir), create_scratch_folder(spark)
    )


def retention_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to live rows and count superseded, expired and retained writes per window."""
    return maintenance.compact_log(
        WriteLog(_read_window_writes(spark, data_dir)), create_scratch_folder(spark)
    )


def window_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store from archived readings and report each row's merge action."""
    store = PowerStore(spark, create_scratch_folder(spark))
    import_writes(_read_window_writes(spark, data_dir), store)
    readings = read_table(spark, data_dir, "meter_readings")
    return backfill(readings, read_table(spark, data_dir, "cities"), store)


def store_minute_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored windows as per-minute totals without double-counting readings."""
    return maintenance.archive_minutes(
        get_latest_writes(_read_window_writes(spark, data_dir)),
        create_scratch_folder(spark),
    )


def layout_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute mismatches between the by-time and by-city layouts, e.g. after a rename."""
    return store_audit.find_attribute_mismatches(_read_window_writes(spark, data_dir))


def batch_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch wrote both its rows and a matching pointer."""
    pointers = read_table(spark, data_dir, "pointer_writes")
    return store_audit.audit_commits(_read_window_writes(spark, data_dir), pointers)


def store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's time series and count the windows missed due to job outages."""
    return store_audit.find_series_gaps(_read_window_writes(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots into a change feed from which every snapshot can be rebuilt."""
    return store_audit.build_change_feed(_read_window_writes(spark, data_dir))


def _read_window_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "window_writes")
