"""File and folder utilities built on the Hadoop FileSystem API, so any cluster URI works."""

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtide.session import is_local, overridden

FILE_SETTINGS = {
    # The default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With a single writer per task, Spark would re-sort the rows by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def write_files(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partitions: Sequence[str] = (),
    **options: str,
) -> None:
    """Append a DataFrame to a folder, preserving row order within each task."""
    with overridden(df.sparkSession, FILE_SETTINGS):
        df.write.save(folder, file_format, "append", list(partitions), **options)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate in the JVM: fetching thousands of names one by one would take longer than a batch.
    paths = spark._jvm.scala.Predef.genericWrapArray(children).mkString("\n")
    return [path.rpartition("/")[2] for path in paths.splitlines()]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a model, into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


@dataclass
class OwnFolder:
    """A folder created by this process. No other folders are ever renamed or deleted."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named folder under ``parent``."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, path)
        return cls(spark, path)

    def rename(self, target: str) -> None:
        """Move the folder to ``target``, which must not already exist."""
        fs, source = _resolve_hadoop_path(self.spark, self.path)
        _, destination = _resolve_hadoop_path(self.spark, target)
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"Could not rename {self.path} to {target}")
        self.path = target

    def change_suffix(self, old: str, new: str) -> None:
        """Replace the suffix ``old`` with ``new`` on files directly inside the folder."""
        for name in list_folder(self.spark, self.path):
            if name.endswith(old):
                fs, source = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
                _, target = _resolve_hadoop_path(
                    self.spark, f"{self.path}/{name.removesuffix(old)}{new}"
                )
                fs.rename(source, target)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.deleteOnExit(hadoop_path)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = OwnFolder.create(spark, _get_checkpoint_root(spark), "gridtide")
    folder.remove_at_exit()
    return folder.path


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtide-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
