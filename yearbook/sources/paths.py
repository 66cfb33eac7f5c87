"""File system utilities backed by the Hadoop FileSystem that Spark resolves for each path."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark's readers and writers resolve it.

    The catalog would otherwise resolve a relative path against its warehouse directory.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on a mounted file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, overwriting any existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """List subdirectory names, excluding the hidden ones that Spark's readers skip."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return [name for name in names if not name.startswith(("_", "."))]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a path, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that this application has just created for deletion on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory that this application created and no longer needs."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
