"""Export a store as JSON documents and parse received documents back into tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtide.schemas import ATTRIBUTES
from gridtide.scratch import materialize
from gridtide.serving.dashboard import build_chart_series, build_final_maps
from gridtide.serving.documents import build_all_histories, build_all_snapshots
from gridtide.sources.responses import (
    history_entries,
    parse_snapshot_entries,
    filter_malformed_responses,
)
from gridtide.storage.table import publish


def export_snapshots(writes: DataFrame, path: str) -> DataFrame:
    """Write one JSON line per stored window, and read the documents back."""
    return publish(build_all_snapshots(writes), path, "json")


def export_histories(writes: DataFrame, path: str) -> DataFrame:
    """Write one JSON line per stored city, and read the documents back with their ``city_id``."""
    documents = publish(build_all_histories(writes), path, "json")
    return documents.select(col("city.cityId").alias("city_id"), "city", "power")


def unnest_snapshots(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Flatten snapshot responses into one typed row per city entry."""
    entries = _quarantine_unparseable(
        parse_snapshot_entries(responses), quarantine_path
    )
    return entries.filter(col("position").isNotNull()).select(
        "response_id", "position", "timestamp_ms", "city_id", *ATTRIBUTES, "power"
    )


def merge_histories(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Merge all history responses into one chart series per city."""
    return build_chart_series(
        _quarantine_unparseable(history_entries(responses), quarantine_path)
    )


def replay_sessions(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Reconstruct the final map state of each dashboard session."""
    return build_final_maps(
        _quarantine_unparseable(parse_snapshot_entries(responses), quarantine_path)
    )


def _quarantine_unparseable(entries: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine malformed responses and return the rest, materializing to avoid reparsing."""
    entries = materialize(entries)
    publish(filter_malformed_responses(entries), quarantine_path)
    return entries.filter("readable")
