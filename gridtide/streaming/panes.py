"""Partial aggregates (panes), persisted in a table so that windows can span micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from gridtide.functions.clock import period_index
from gridtide.operators.sliding import SlidingWindow
from gridtide.storage.table import Commit, Span, Table


def add_panes(
    table: Table, panes: DataFrame, label: str, window: SlidingWindow
) -> DataFrame | None:
    """Append a batch's panes and return :func:`read_neighbouring_panes` for that commit.

    Returns None if the batch has no panes.
    """
    commit = table.append(panes, label)
    return read_neighbouring_panes(table, commit, window) if commit else None


def read_neighbouring_panes(
    table: Table,
    commit: Commit | None,
    window: SlidingWindow,
    extra_span: Span | None = None,
) -> DataFrame:
    """Read the panes in ``commit``, those sharing a window with them, and all in ``extra_span``.

    Panes from ``commit`` are flagged as ``fresh``. Other commits are pruned by time range, so the
    cost scales with the batch rather than the table.
    """

    def with_fresh_flag(df: DataFrame, is_fresh: bool) -> DataFrame:
        return df.select(*table.schema.names, lit(is_fresh).alias("fresh"))

    def scan_other_commits(span: Span | None) -> DataFrame | None:
        commits = [other for other in table.commits(span) if span and other != commit]
        return table.scan(commits).filter(span.holds(table.time)) if commits else None

    if commit is None:
        return with_fresh_flag(table.read(extra_span), False)
    panes = new_panes = with_fresh_flag(table.scan([commit]), True)
    if (extra_panes := scan_other_commits(extra_span)) is not None:
        panes = panes.unionByName(with_fresh_flag(extra_panes, False))

    scan_span = commit.span.widened(window.length_seconds, window.length_seconds)
    if (nearby := scan_other_commits(scan_span)) is not None:
        # A single very late row widens the scan for all cities. The semi join restricts each city
        # to the time buckets around its own new panes.
        bucket = period_index(table.time, window.length_seconds)
        adjacent_buckets = explode(sequence(bucket - 1, bucket + 1))
        join_keys = new_panes.select(
            "city_id", adjacent_buckets.alias("stretch")
        ).distinct()
        nearby = nearby.filter(~extra_span.holds(table.time)) if extra_span else nearby
        nearby = nearby.withColumn("stretch", bucket).join(
            join_keys, ["city_id", "stretch"], "semi"
        )
        panes = panes.unionByName(with_fresh_flag(nearby, False))
    return panes
