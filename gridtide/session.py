"""Create and configure Spark sessions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together these let each micro-batch reuse the code generated for the previous one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism come from ``spark-submit``.

    These settings do not affect results, so the library also works with a user-provided session.
    """
    builder = SparkSession.builder.appName("gridtide")
    spark = builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in local_defaults(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core, as Spark's 200 is too many."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings that Spark reads only from the session, and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if settings[key] != original_values[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])


def run_concurrently[T](
    spark: SparkSession, settings: Mapping[str, str], *actions: Callable[[], T]
) -> list[T]:
    """Run independent actions concurrently and return their results once all have finished.

    ``settings`` must include any that the actions override, or one could revert another's override.
    """
    with overridden(spark, settings), ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
