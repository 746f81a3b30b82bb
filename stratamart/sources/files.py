"""File utilities built on the Hadoop FileSystem API, so that they work on any file system Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding the hidden ones Spark ignores; empty if the folder is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write UTF-8 text using :func:`write_bytes_atomically`."""
    write_bytes_atomically(spark, folder, name, text.encode())


def write_bytes_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    with publishing(spark, folder, name) as staging_path:
        fs, hadoop_path = get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


@contextmanager
def publishing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path for a file or folder, then atomically rename it to ``name``."""
    staging_path = f"{folder}/_{uuid4().hex}"
    yield staging_path
    fs, target_path = get_fs_and_path(spark, f"{folder}/{name}")
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, staging_path)[1], target_path
    ):
        raise FileExistsError(f"{folder}/{name} was written by another job")


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts old files. By default, Spark skips new files with week-old timestamps."""
    return spark.readStream.option("maxFileAge", "36500d")
