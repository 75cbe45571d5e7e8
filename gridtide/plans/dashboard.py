"""Queries for the dashboard's map, panels and charts."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.analytics.geography import cluster_overlapping_markers
from gridtide.files import create_scratch_folder
from gridtide.jobs.documents import replay_sessions, merge_histories, unnest_snapshots
from gridtide.serving import dashboard
from gridtide.serving.write_log import WriteLog
from gridtide.sources.tables import read_table


def dashboard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each session's map state after its last poll."""
    return replay_sessions(
        _read_responses(spark, data_dir), create_scratch_folder(spark)
    )


def snapshot_documents_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the snapshot responses into one typed row per city entry."""
    return unnest_snapshots(
        _read_responses(spark, data_dir), create_scratch_folder(spark)
    )


def history_documents_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the history responses and merge their points into one time series per city."""
    return merge_histories(
        _read_responses(spark, data_dir), create_scratch_folder(spark)
    )


def city_info_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the formatted info panel for each city in the latest snapshot."""
    return dashboard.build_info_panels(
        WriteLog.from_tables(spark, data_dir).latest_snapshot()
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the markers and time label of each unexpired window, for playback of the last hour."""
    return dashboard.build_markers(WriteLog.from_tables(spark, data_dir).live_rows())


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the latest snapshot's markers into connected components of overlapping circles."""
    write_log = WriteLog.from_tables(spark, data_dir, ttl_seconds=None)
    return cluster_overlapping_markers(write_log.latest_snapshot())


def last_known_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest unexpired window and whether it is in the latest snapshot."""
    return dashboard.get_last_known_rows(WriteLog.from_tables(spark, data_dir))


def inactive_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities seen in the last hour that are missing from the latest snapshot."""
    return dashboard.find_inactive_cities(WriteLog.from_tables(spark, data_dir))


def dense_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an evenly spaced time series of each city's last 60 seconds, filling gaps with zero."""
    return dashboard.build_dense_series(
        WriteLog.from_tables(spark, data_dir, ttl_seconds=None)
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_responses")
