"""Batch read service that produces JSON responses for logged requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from gridtide.operators.joins import join_lookup
from gridtide.scratch import materialize
from gridtide.serving import answers
from gridtide.serving.documents import (
    build_history_documents,
    render_snapshot_fragments,
)
from gridtide.serving.write_log import WriteLog
from gridtide.sources import requests as routes
from gridtide.storage.table import publish, publish_fragments

_REQUEST_KEY = ("kind", "number", "row_limit")


@dataclass(frozen=True)
class ReadService:
    """Serves requests from the final state of a write log.

    Each method writes every distinct response once, as JSON under ``folder``, and returns rows.
    """

    log: WriteLog
    folder: str

    def most_recent_timestamp(self) -> DataFrame:
        """Return the latest-window pointer in epoch milliseconds, or 0 if there is none."""
        single_row = self.log.writes.sparkSession.range(1, numPartitions=1)
        document = single_row.select(self.log.pointer_ms.alias("timestamp"))
        return self._write(document, "most_recent_timestamp").toDF("timestamp_ms")

    def recent(self) -> DataFrame:
        """Return the city snapshot at the latest-window pointer."""
        snapshot = answers.query_latest_snapshot(self.log)
        publish_fragments(render_snapshot_fragments(snapshot), f"{self.folder}/recent")
        return snapshot

    def by_timestamp(self, requests: DataFrame) -> DataFrame:
        """Return the city snapshot for each requested window."""
        return self._snapshots(
            routes.filter_snapshot_requests(routes.route_requests(requests))
        )

    def by_city(self, requests: DataFrame) -> DataFrame:
        """Return the history for each requested city and limit, quarantining invalid limits."""
        routed = routes.route_requests(requests)
        self._set_aside(routed.filter(col("reason") == "bad_limit"))
        return answers.explode_histories(
            self._histories(routes.filter_history_requests(routed))
        )

    def answer_all(self, requests: DataFrame) -> DataFrame:
        """Serve requests for all routes and return each response's entry count and total power."""
        routed = materialize(routes.route_requests(requests))
        self._set_aside(routed)
        self.most_recent_timestamp()

        # Treat a poll as a request for the pointer's timestamp. Join keys must be non-null.
        route = col("route")
        normalized = routed.withColumns(
            {
                "kind": when(route == routes.RECENT, routes.BY_TIMESTAMP).otherwise(
                    route
                ),
                "number": when(routes.is_poll(), self.log.pointer_ms).otherwise(
                    col("number")
                ),
                "row_limit": coalesce("row_limit", lit(0)),
            }
        )
        with_totals = join_lookup(normalized, self._totals(normalized), _REQUEST_KEY)
        is_valid = route != routes.REJECTED
        return with_totals.select(
            "request_id",
            "route",
            when(is_valid & (route != routes.BY_CITY), col("number")).alias(
                "timestamp_ms"
            ),
            when(is_valid, coalesce("entries", lit(0))).alias("entries"),
            when(is_valid, coalesce("total_power", lit(0.0))).alias("total_power"),
        )

    def _totals(self, requests: DataFrame) -> DataFrame:
        routed = requests.withColumn("route", col("kind"))
        snapshots = self._snapshots(routes.filter_snapshot_requests(routed))
        histories = self._histories(routes.filter_history_requests(routed))
        by_time = answers.summarize_snapshots(snapshots).select(
            lit(routes.BY_TIMESTAMP), "timestamp_ms", lit(0), "entries", "total_power"
        )
        by_city = answers.summarize_histories(histories).select(
            lit(routes.BY_CITY), "city_id", "row_limit", "entries", "total_power"
        )
        return materialize(
            by_time.union(by_city).toDF(*_REQUEST_KEY, "entries", "total_power")
        )

    def _snapshots(self, requests: DataFrame) -> DataFrame:
        snapshots = answers.query_snapshots(self.log, requests)
        publish_fragments(
            render_snapshot_fragments(snapshots), f"{self.folder}/snapshots"
        )
        return snapshots

    def _histories(self, requests: DataFrame) -> DataFrame:
        histories = answers.query_histories(self.log, requests)
        self._write(build_history_documents(histories), "histories")
        return histories

    def _set_aside(self, routed: DataFrame) -> None:
        publish(routes.rejected_requests(routed), f"{self.folder}/rejected_requests")

    def _write(self, documents: DataFrame, name: str) -> DataFrame:
        return publish(documents, f"{self.folder}/{name}", "json")
