"""File operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work wherever Spark can write, with the same
credentials.
"""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_new_folder(spark: SparkSession, path: str) -> None:
    """Create a folder. Raises FileExistsError if the path already exists."""
    fs, folder = get_fs_and_path(spark, path)
    if fs.exists(folder):
        raise FileExistsError(f"Cannot create {path}")
    fs.mkdirs(folder)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically via rename. Raises FileExistsError if the path already exists."""
    fs, target_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(spark, f"{path}.{uuid4().hex}.draft")
    write_bytes(spark, temp_path.toString(), text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise (FileExistsError if fs.exists(target_path) else OSError)(
            f"Cannot create {path}"
        )
