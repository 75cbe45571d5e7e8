"""Last-write-wins deduplication of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from gridtide.operators.ordered import top_per_group


def latest_by_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Return the entire row with the highest version for each key, preserving null values.

    Rows are deduplicated within each input partition first, which reduces skew from hot keys
    before the shuffle.
    """
    newest_first = [desc(name) for name in version_cols]
    return top_per_group(df, keys, newest_first, 1, name="_age").drop("_age")
