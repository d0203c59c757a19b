"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, or `[]` if it is missing. Other errors propagate."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    stream.write(text.encode())
    stream.close()


def create_file_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write `text` to a hidden file and rename it, so readers never see a partial file."""
    create_marker(spark, f"{folder}/.{name}", text)
    fs, temp_path = resolve_hadoop_path(spark, f"{folder}/.{name}")
    if not fs.rename(temp_path, resolve_hadoop_path(spark, f"{folder}/{name}")[1]):
        raise OSError(f"Cannot create {name} in {folder}")
