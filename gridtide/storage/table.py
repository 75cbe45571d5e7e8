"""A Parquet or JSON table with idempotent writes that jobs can retry after a failure.

Each write is staged in a hidden folder and renamed into place as one numbered commit, so it is
atomic for readers. Existing files are never overwritten; reads return the latest row for each key.
Like a streaming checkpoint, a table requires atomic renames and a single writer at a time.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from gridtide.files import (
    FILE_SETTINGS,
    OwnFolder,
    list_folder,
    make_folder,
    write_files,
)
from gridtide.functions.clock import MICROS_PER_SECOND, MINUTE, period_index
from gridtide.operators.sizing import estimate_size_bytes
from gridtide.operators.versions import latest_by_key
from gridtide.schemas import BOOLEAN, LONG, STRING, build_schema
from gridtide.session import overridden

_LABEL = "[a-z0-9-]*"
_COMMIT_FOLDER = re.compile(
    rf"commit=(\d+)_(append|replace|merge\d+)_({_LABEL})(?:_(-?\d+)_(-?\d+))?"
)

# A row group is the smallest split a read task can get. It can hold millions of similar rows.
ROW_GROUP_BYTES = 8 * 2**20

WRITE_SETTINGS = {
    **FILE_SETTINGS,
    # Spark sizes tasks by shuffle bytes, which underestimates the cost of sorting and encoding.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(ROW_GROUP_BYTES),
}

# Number of same-generation commits that are merged into one commit of the next generation.
COMMITS_PER_MERGE = 16

# Commits above this size do not benefit from being shuffled into shared files.
_LARGE_COMMIT_BYTES = 8 * 2**20

# Commit folders created by this application, keyed by table path. Only these are ever deleted.
_OWN_COMMITS: dict[str, dict["Commit", OwnFolder]] = {}


class Span(NamedTuple):
    """An inclusive time range in epoch microseconds."""

    first: int = -(2**62)
    last: int = 2**62

    @classmethod
    def of(cls, df: DataFrame, time: str) -> "Span | None":
        """Return the min-to-max span of a timestamp column, or None if it has no values."""
        first, last = df.agg(unix_micros(F.min(time)), unix_micros(F.max(time))).first()
        return None if first is None else cls(first, last)

    def widened(self, before: int = 0, after: int = 0) -> "Span":
        """Return the span extended by ``before`` seconds at the start and ``after`` at the end."""
        return Span(
            self.first - before * MICROS_PER_SECOND,
            self.last + after * MICROS_PER_SECOND,
        )

    def meets(self, other: "Span") -> bool:
        """Return whether the two spans overlap."""
        return self.first <= other.last and other.first <= self.last

    def holds(self, time: str) -> Column:
        """Return a predicate that checks whether a timestamp column is within the span."""
        return col(time).between(*(timestamp_micros(lit(bound)) for bound in self))


class Commit(NamedTuple):
    """Metadata of a completed write, encoded in its folder name so one listing describes a table."""

    number: int
    mode: str
    label: str
    span: Span | None

    @property
    def folder(self) -> str:
        """The name of the commit's folder inside the table."""
        parts = (f"commit={self.number:08d}", self.mode, self.label, *(self.span or ()))
        return "_".join(map(str, parts))

    @property
    def since(self) -> int:
        """The number of the oldest commit this one supersedes, or its own number if none."""
        if self.mode.startswith("merge"):
            return int(self.mode.removeprefix("merge"))
        return 1 if self.mode == "replace" else self.number

    @property
    def generation(self) -> int:
        """The compaction level: merge rounds needed to cover as many commits as this one does."""
        num_commits = self.number - self.since + 1
        return next(
            n for n in range(num_commits) if num_commits < COMMITS_PER_MERGE ** (n + 1)
        )


@dataclass
class Table:
    """A table stored as a folder of commits.

    Attributes:
        keys: Primary key columns. Without keys, appended rows are not deduplicated.
        time: Timestamp column, immutable for a given key. Reading a span prunes commits outside it.
        partitions: Integer expressions that partition each commit into subfolders.
        order: Sort order within files, to speed up lookups by those columns.
        together: Clustering expressions that co-locate rows in files. Large groups are split.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    time: str | None = None
    partitions: Mapping[str, Column] = field(default_factory=dict)
    order: Sequence[Column | str] = ()
    together: Sequence[Column] = ()
    file_format: str = "parquet"

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        make_folder(self.spark, self.path)

    def append(
        self, df: DataFrame, label: str = "", removing: DataFrame | None = None
    ) -> Commit | None:
        """Upsert rows with distinct keys. Return None if there was nothing to write.

        A write whose ``label`` is already committed is skipped, which makes replays idempotent.
        Rows in ``removing`` are deleted in the same commit, unless their key is also in ``df``.
        """
        df = df.select(self.schema.names)
        if removing is not None:
            tombstones = removing.select(self.schema.names).join(
                df, list(self.keys), "left_anti"
            )
            tombstones = tombstones.withColumn("deleted", lit(True))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return self._commit(self._arranged(df), "append", label)

    def append_arranged(self, df: DataFrame, label: str = "") -> Commit | None:
        """Upsert rows that are already clustered with :func:`rebalance_by` and sorted."""
        return self._commit(df.select(self.schema.names), "append", label)

    def replace(self, df: DataFrame, label: str = "") -> Commit:
        """Overwrite the table with ``df``. Earlier commits stay on disk but are no longer read."""
        return self._commit(
            self._arranged(df.select(self.schema.names)), "replace", label
        )

    def mark(self, span: Span) -> None:
        """Record progress without a Spark job by overwriting with an empty commit for ``span``."""
        self._add("replace", "", lambda staging: (0, span))

    def commits(self, span: Span | None = None) -> list[Commit]:
        """Return the active commits, oldest first, optionally only those overlapping ``span``."""
        active = []
        for commit in reversed(self._all_commits()):
            if not active or commit.number < active[-1].since:
                active.append(commit)
        return [
            c for c in reversed(active) if span is None or c.span and c.span.meets(span)
        ]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self._all_commits())

    def span(self) -> Span | None:
        """Return the table's time range from commit metadata alone, or None if it is empty."""
        bounds = [bound for commit in self.commits() for bound in commit.span or ()]
        return Span(min(bounds), max(bounds)) if bounds else None

    def read(self, span: Span | None = None, **partition: Column | int) -> DataFrame:
        """Return a snapshot of the current rows, one per key, unaffected by later writes.

        Passing ``partition`` values prunes all other partitions.
        """
        return self.versions(span, **partition).drop("commit")

    def versions(
        self, span: Span | None = None, **partition: Column | int
    ) -> DataFrame:
        """Like :meth:`read`, with the number of the ``commit`` that first wrote each row."""
        commits = self.commits(span)
        df = self.scan(commits)
        if span is not None:
            df = df.filter(span.holds(self.time))
        for name, value in partition.items():
            df = df.filter(col(name) == value)
        if self.keys:
            df = self._newest_versions(df, commits).filter(col("deleted").isNull())
        return df.select(*self.schema.names, "commit")

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Return all rows in ``commits``, each with the number of the ``commit`` that wrote it."""
        metadata_schema = build_schema(deleted=BOOLEAN, origin=LONG, commit=STRING)
        partition_schema = build_schema(**dict.fromkeys(self.partitions, LONG))
        schema = StructType([*self.schema, *metadata_schema, *partition_schema])
        if commits:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.load(
                [f"{self.path}/{c.folder}" for c in commits], self.file_format
            )
        else:
            nulls = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            df = self.spark.range(1).select(nulls).limit(0)
        commit_number = substring_index("commit", "_", 1).cast("long")
        return df.withColumn("commit", coalesce("origin", commit_number)).drop("origin")

    def compact(self, retention_span: Span | None = None) -> None:
        """Rewrite the table as a single commit, keeping only rows within ``retention_span``.

        Large commits are copied in their existing order, except where they overlap in time.
        """
        commits = self.commits(retention_span)
        df = self.versions(retention_span).withColumnRenamed("commit", "origin")
        is_large = (
            estimate_size_bytes(self.scan(commits)) > len(commits) * _LARGE_COMMIT_BYTES
        )
        if not (is_large and self.time and self.together):
            df = self._arranged(df)
        elif (in_overlap := self._contested(commits)) is not None:
            df = df.filter(~in_overlap).unionByName(
                self._arranged(df.filter(in_overlap))
            )
        self._commit(df, "replace", "")

    def merge_recent(self) -> None:
        """Merge the latest commits once enough of the same generation have accumulated.

        This keeps both the commit count and write amplification logarithmic in the number of
        writes. The labels of merged commits are lost once their folders are deleted.
        """
        recent = self.commits()[-COMMITS_PER_MERGE:]
        if (
            len(recent) < COMMITS_PER_MERGE
            or recent[0].generation > recent[-1].generation
        ):
            return
        df = (
            self._newest_versions(self.scan(recent), recent)
            if self.keys
            else self.scan(recent)
        )
        df = df.select(*self.schema.names, "deleted", col("commit").alias("origin"))
        self._commit(self._arranged(df), f"merge{recent[0].since}", "")
        self.merge_recent()

    def replaced_folders(self) -> list[str]:
        """Return the folders of superseded commits, which an administrator may delete."""
        active = set(self.commits())
        return [
            f"{self.path}/{c.folder}" for c in self._all_commits() if c not in active
        ]

    def purge(self, retention_span: Span | None = None) -> None:
        """Delete this application's commits if superseded or fully outside ``retention_span``."""
        if own_commits := _OWN_COMMITS.get(self.path):
            for commit in set(own_commits) - set(self.commits(retention_span)):
                own_commits.pop(commit).remove()

    def _all_commits(self) -> list[Commit]:
        matches = map(_COMMIT_FOLDER.fullmatch, list_folder(self.spark, self.path))
        return sorted(
            Commit(
                int(number), mode, label, Span(int(first), int(last)) if first else None
            )
            for number, mode, label, first, last in (
                match.groups() for match in matches if match
            )
        )

    def _newest_versions(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) <= 1:
            return df
        if self.time is None:
            return latest_by_key(df, self.keys, "commit")
        if (in_overlap := self._contested(commits)) is None:
            return df
        overlap_df, keys = df.filter(in_overlap), self.keys
        if self.together and self.time in keys:
            # Adjacent rows are similar, so they compress well when shuffled and sorted together.
            shuffle_keys = [*(key for key in keys if key != self.time), "_minute"]
            overlap_df = overlap_df.withColumn(
                "_minute", period_index(self.time, MINUTE)
            )
            overlap_df, keys = overlap_df.repartition(*shuffle_keys), [
                *shuffle_keys,
                self.time,
            ]
        latest_df = latest_by_key(overlap_df, keys, "commit").drop("_minute")
        return df.filter(~in_overlap).unionByName(latest_df)

    def _contested(self, commits: Sequence[Commit]) -> Column | None:
        """Return a predicate for the time ranges where commits overlap, or None if none do.

        Duplicate keys can occur only in those ranges, so other rows need no shuffle.
        """
        overlaps = find_span_overlaps(
            [commit.span for commit in commits if commit.span]
        )
        return _in_any_span(overlaps, self.time) if overlaps else None

    def _commit(self, df: DataFrame, mode: str, label: str) -> Commit | None:
        output_df = df.withColumns(dict(self.partitions))
        return self._add(
            mode, label, lambda staging: self._write_files(output_df, staging)
        )

    def _add(
        self,
        mode: str,
        label: str,
        write_fn: Callable[[OwnFolder], tuple[int, Span | None]],
    ) -> Commit | None:
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A label has only lower-case letters, digits and dashes: {label!r}"
            )
        history = self._all_commits()
        for commit in history:
            if label and commit.label == label:
                return commit
        staging = OwnFolder.create(self.spark, self.path, "_staging")
        row_count, span = write_fn(staging)
        if row_count == 0 and mode == "append":
            staging.remove()
            return None
        commit = Commit(history[-1].number + 1 if history else 1, mode, label, span)
        _OWN_COMMITS.setdefault(self.path, {})[commit] = staging
        staging.rename(f"{self.path}/{commit.folder}")
        return commit

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.together:
            df = rebalance_by(df, self.together)
        return df.sortWithinPartitions(*self.order) if self.order else df

    def _write_files(self, df: DataFrame, folder: OwnFolder) -> tuple[int, Span | None]:
        observation = Observation()
        micros = unix_micros(self.time) if self.time else lit(None).cast("long")
        df = df.observe(
            observation,
            count("*").alias("count"),
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
        )
        with overridden(df.sparkSession, WRITE_SETTINGS):
            write_files(df, folder.path, self.file_format, list(self.partitions))
        metrics = observation.get
        span = (
            None
            if metrics["first"] is None
            else Span(metrics["first"], metrics["last"])
        )
        return metrics["count"], span


class _JsonFragmentWriter(Table):
    """Writes JSON Lines from text fragments, each of which ends with a closing brace."""

    def _write_files(self, df: DataFrame, folder: OwnFolder) -> tuple[int, None]:
        # The text writer requires a line separator, so strip the brace and use it as the separator.
        text = col(df.columns[0])
        write_files(
            df.select(left(text, length(text) - 1)), folder.path, "text", lineSep="}"
        )
        folder.change_suffix(".txt", ".json")
        return 0, None


def rebalance_by(df: DataFrame, together: Sequence[Column]) -> DataFrame:
    """Repartition rows by the ``together`` expressions, splitting skewed groups across tasks."""
    return (
        df.withColumn("_group", F.hash(*together))
        .hint("rebalance", "_group")
        .drop("_group")
    )


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema, file_format=file_format)
    table.replace(df)
    return table.read()


def publish_fragments(fragments: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with JSON text fragments, concatenated within each task."""
    _JsonFragmentWriter(fragments.sparkSession, path, fragments.schema).replace(
        fragments
    )


def find_span_overlaps(spans: Sequence[Span]) -> list[Span]:
    """Return the ranges covered by at least two of ``spans``, as sorted, disjoint spans."""
    overlaps = []
    max_end = Span().first
    for span in sorted(spans):
        if span.first <= max_end:
            overlap = Span(span.first, min(span.last, max_end))
            if overlaps and overlap.first <= overlaps[-1].last:
                overlap = Span(
                    overlaps[-1].first, max(overlaps.pop().last, overlap.last)
                )
            overlaps.append(overlap)
        max_end = max(max_end, span.last)
    return overlaps


def _in_any_span(spans: Sequence[Span], time: str) -> Column:
    """OR the span predicates as a balanced tree, keeping the expression shallow for many spans."""
    if mid := len(spans) // 2:
        return _in_any_span(spans[:mid], time) | _in_any_span(spans[mid:], time)
    return spans[0].holds(time)
