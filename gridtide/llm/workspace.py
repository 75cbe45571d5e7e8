"""Shared storage for an operator's tasks: intermediate tables, array files and library code.

Everything is stored under ``spark.checkpoint.dir``, so it survives executor loss.
"""

import functools
import io
import uuid
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gridtide.files import OwnFolder, create_scratch_folder, write_bytes, write_files
from gridtide.scratch import materialize
from gridtide.session import overridden

_TABLE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_ARCHIVE = "gridtide-library.zip"


class Workspace:
    """Context manager that tracks intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        ship_library(spark)
        self._spark = spark
        self._root = create_scratch_folder(spark)
        self._tables: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._tables)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to truncate its lineage and get accurate size statistics.

        Joining two such tables reshuffles both sides, which lets Spark split skewed partitions.
        """
        folder = OwnFolder.create(self._spark, self._root, "table")
        with overridden(self._spark, _TABLE_SETTINGS):
            write_files(df, folder.path)
        table = self._spark.read.schema(df.schema).parquet(folder.path)
        self._tables[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables that are no longer needed."""
        for table in tables:
            self._tables.pop(table).remove()


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a result like :meth:`Workspace.table`, but keep it until the application ends."""
    with overridden(df.sparkSession, _TABLE_SETTINGS):
        return materialize(df)


def save_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Write flattened arrays to a new Arrow file in a shared folder and return its location.

    Each task attempt writes its own file. Only the attempt that Spark accepts reports a location,
    so partially written files are never read.
    """
    location = f"{folder}/{uuid.uuid4().hex}.arrow"
    columns = {
        name: pa.LargeListArray.from_arrays([0, values.size], values.ravel())
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    filesystem, path = fs.FileSystem.from_uri(location)
    with filesystem.open_output_stream(path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return location


def map_arrays(location: str) -> dict[str, np.ndarray]:
    """Memory-map arrays written by :func:`save_arrays`, so only accessed pages are read.

    Memory mapping requires a mounted file system. Otherwise, the whole file is read into memory.
    """
    filesystem, path = fs.FileSystem.from_uri(location)
    with (
        pa.memory_map(path)
        if is_mounted(location)
        else filesystem.open_input_file(path)
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def is_mounted(location: str) -> bool:
    """Return whether the location is on a local or mounted file system."""
    return urlparse(location).scheme in ("", "file")


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the Python workers, so executors do not need it installed."""
    sc = spark.sparkContext
    if not any(file.endswith(_ARCHIVE) for file in sc.listFiles):
        location = f"{create_scratch_folder(spark)}/{_ARCHIVE}"
        write_bytes(spark, location, _build_library_archive())
        sc.addPyFile(location)


@functools.cache
def _build_library_archive() -> bytes:
    def add_sources(folder: Traversable, path: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_sources(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_sources(resources.files("gridtide"), "gridtide")
    return buffer.getvalue()
