"""Lookup and as-of joins for large, skewed fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from gridtide.operators.ordered import Ordering
from gridtide.operators.sizing import fits_broadcast, find_hot_keys, get_split_count


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key, as a left, inner or semi join.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise both sides are
    shuffled: hot keys are salted across all tasks, and only their lookup rows are replicated.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)

    key_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(facts, key_hash)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)

    # Salt by input partition id, which also splits exact duplicates and is stable across retries.
    is_hot = key_hash.isin(hot_keys)
    num_salts = get_split_count(facts)
    fact_salt = pmod(spark_partition_id(), lit(num_salts))
    lookup_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        facts.withColumn("_salt", when(is_hot, fact_salt).otherwise(0))
        .join(lookup.withColumn("_salt", explode(lookup_salts)), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_as_of(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], at: str, value: str
) -> DataFrame:
    """Add to each probe row the maximum ``value`` of its key's events at or before it, or null.

    Both sides need the ``keys`` and ``at`` columns. To get the latest event, make ``value`` a
    struct whose first field is a version. A union and a single sort avoid a pairwise range join.
    """
    merged = probes.withColumns({"_probe": lit(1), "_tie": xxhash64(*probes.columns)})
    merged = merged.unionByName(
        events.select(
            *keys, at, value, lit(0).alias("_probe"), xxhash64(value).alias("_tie")
        ),
        allowMissingColumns=True,
    )
    ordering = Ordering.of(merged, keys, [at, "_probe", "_tie"])
    merged = ordering.running(merged, **{value: (F.max, value)})
    return merged.filter(col("_probe") == 1).drop("_probe", "_tie")
