"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def uri_to_escaped_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that readers treat it as a literal path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of a directory's contents, in bytes."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small text file. If it already exists, leave it unchanged and return False."""
    file_system, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.exists(path) and file_system.rename(temp_path, path):
        return True
    file_system.delete(temp_path, False)
    return False
