"""Running aggregates, row numbers and top-k selection over groups of any size.

A window function sends a whole group to one task. :class:`Ordering` range-partitions the few
oversized groups into slices, and initialises each slice with the totals of the preceding ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from gridtide.functions.columns import as_column, nested_literal, row_index_in_partition
from gridtide.operators.sizing import SAMPLED_ROWS_PER_SHARE, share_sample
from gridtide.scratch import materialize

# An aggregate that can merge its own partial results (sum, min, max, bit_xor), and its input.
RunningAggregate = tuple[Callable[[Column], Column], Column | str]


@dataclass(frozen=True)
class Ordering:
    """An ascending order within groups, with range boundaries for hot groups. Built by :meth:`of`.

    Attributes:
        place: A row's global sort key: the hash of its keys, then its ``order`` values.
        hot_groups: The key hashes of the groups that are split.
        cuts: A sorted array of ``cut_count`` boundary sort keys, each of which starts a new slice.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    place: Column
    hot_groups: Sequence[int]
    cuts: Column
    cut_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Ordering":
        """Choose range boundaries from a sample of ``df``. Without keys, the table is one group.

        Boundaries only affect load balancing, so ``df`` may be a cheaper proxy for the DataFrame to
        be processed, such as its input before aggregation. Negate a number to sort it descending.
        """
        order = [
            (
                unix_micros(column)
                if field.dataType == TimestampType()
                else as_column(column)
            )
            for column, field in zip(order, df.select(*order).schema, strict=True)
        ]
        order_fields = (
            column.alias(f"order_{index}") for index, column in enumerate(order)
        )
        place = struct(_group(keys).alias("group"), *order_fields)
        sort_keys = df.select(place.alias("place"))
        with share_sample(sort_keys) as sample:
            summary = (
                sample.agg(sort_array(collect_list("place")).alias("sample"))
                .select(F.filter("sample", _is_partition_boundary).alias("cuts"))
                .select(
                    array_distinct("cuts.group").alias("hot_groups"),
                    to_json("cuts").alias("cuts"),
                    size("cuts").alias("cut_count"),
                )
                .first()
            )
        key_type = sort_keys.schema["place"].dataType.simpleString()
        bounds = from_json(lit(summary.cuts), f"array<{key_type}>")
        return cls(
            keys,
            order,
            place.cast(key_type),
            summary.hot_groups,
            bounds,
            summary.cut_count,
        )

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running(df, **{name: (F.sum, lit(1).cast("long"))})

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates per group, including the current row."""
        return self._fold(df, aggregates, Window.currentRow)

    def preceding(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates per group, excluding the current row; null for the first row."""
        return self._fold(df, aggregates, -1)

    def _fold(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], frame_end: int
    ) -> DataFrame:
        inputs = {
            f"_{name}": as_column(value) for name, (_, value) in aggregates.items()
        }
        agg_exprs = {
            name: agg_fn(col(f"_{name}")) for name, (agg_fn, _) in aggregates.items()
        }
        sliced = self._sliced(df).withColumns({**inputs, "_origin": col("_slice")})
        if self.hot_groups:
            sliced = sliced.unionByName(
                self._carried(sliced, agg_exprs), allowMissingColumns=True
            )
        frame = (
            Window.partitionBy(*self.keys, "_slice")
            .orderBy("_origin", *self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return (
            sliced.withColumns(
                {name: expr.over(frame) for name, expr in agg_exprs.items()}
            )
            .filter(col("_origin") == col("_slice"))
            .drop("_slice", "_origin", *inputs)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, using binary search."""
        df = df.withColumns({"_place": self.place, "_slice": lit(0)})
        for bit in reversed(range(self.cut_count.bit_length())):
            candidate = col("_slice") + 2**bit
            at_or_after = try_element_at(self.cuts, candidate) <= col("_place")
            df = df.withColumn(
                "_slice", when(at_or_after, candidate).otherwise(col("_slice"))
            )
        return df.drop("_place")

    def _carried(self, sliced: DataFrame, agg_exprs: dict[str, Column]) -> DataFrame:
        """Return each hot slice's partial aggregates as a leading row of its group's later slices."""
        group_hash = _group(self.keys)
        last_slice = size(
            F.filter(self.cuts, lambda boundary: boundary["group"] <= group_hash)
        )
        return (
            sliced.filter(group_hash.isin(list(self.hot_groups)))
            .groupBy(*self.keys, "_origin")
            .agg(*(expr.alias(f"_{name}") for name, expr in agg_exprs.items()))
            .withColumn("_slice", explode(sequence("_origin", last_slice)))
            .filter(col("_slice") > col("_origin"))
        )


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number as ``position``. Also returns the row count.

    The rows are sorted and materialized once with their row number within each range partition.
    Only the partition sizes are then needed to compute the global offsets.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "position": row_index_in_partition() + 1,
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(position_cols))
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)
        ),
    ]
    position = col("position") + nested_literal(offsets, "array<bigint>")[col("_range")]
    return sorted_df.withColumn("position", position).drop("_range"), offsets[-1]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in column ``name``.

    For limits up to 1,000, Spark also applies the limit within each input partition, so only
    candidate rows are shuffled.
    """
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}")
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, position).filter(col(name) <= limit)


def _is_partition_boundary(place: Column, index: Column) -> Column:
    """Check whether sort key ``place`` ends a full, single-group split of the sorted sample."""
    split_start = get("sample", index + 1 - SAMPLED_ROWS_PER_SHARE)
    at_stride = pmod(index + 1, lit(SAMPLED_ROWS_PER_SHARE)) == 0
    return at_stride & (split_start["group"] == place["group"])


def _group(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)
