"""Load the city master file into a store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from gridtide.operators.versions import latest_by_key
from gridtide.schemas import ATTRIBUTES
from gridtide.scratch import cached
from gridtide.sources.city_file import parse_city_lines
from gridtide.storage.store import PowerStore
from gridtide.storage.table import publish


def load_cities(lines: DataFrame, store: PowerStore) -> DataFrame:
    """Upsert a version of the master file into the store, creating the store if needed.

    Each city takes all attributes from its last valid line; invalid lines are quarantined. Returns
    every city with its ``action``: ``inserted``, ``updated``, ``unchanged``, or ``kept`` if absent
    from the file. Only inserts and updates are written, so reloading leaves the table unchanged.
    """
    store.create()
    with cached(parse_city_lines(lines)) as parsed:
        is_invalid = col("reason").isNotNull()
        rejected = parsed.filter(is_invalid).select("line_no", "line", "reason")
        publish(rejected, store.quarantine_path("city_lines"))
        incoming = latest_by_key(parsed.filter(~is_invalid), ["city_id"], "line_no")
        report = publish(
            _diff_master(store.cities.read(), incoming), f"{store.folder}/city_changes"
        )
    store.cities.append(report.filter(col("action").isin("inserted", "updated")))
    return report


def _diff_master(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    attributes = struct(*ATTRIBUTES)
    return (
        existing.select("city_id", attributes.alias("old"))
        .join(incoming.select("city_id", attributes.alias("new")), "city_id", "full")
        .withColumn("final", coalesce(new, old))
        .select("city_id", "final.*", action.alias("action"))
    )
