"""Helpers for materializing and caching reused intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from gridtide.files import create_scratch_folder, write_files
from gridtide.session import overridden

# Without this, a small cached DataFrame keeps all its shuffle partitions and writes a file for each.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    The copy survives executor loss, has no lineage, and gives the optimizer accurate size
    statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    write_files(df, folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    with overridden(df.sparkSession, _CACHE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
