"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists, without a directory listing."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_small_file(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a file that fits in memory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_small_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a new file by writing to a temporary path and renaming it once complete."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another run")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
