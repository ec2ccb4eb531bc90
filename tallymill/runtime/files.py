"""Hadoop FileSystem helpers for small reads, writes and listings on local, HDFS or object store paths."""

from __future__ import annotations

from py4j.java_gateway import get_java_class
from pyspark.sql import SparkSession

# Hadoop looks for a checksum file next to each local file, but cannot build its path if the file name contains a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "fs.viewfs.impl.disable.cache": "true",
}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_attributes(spark: SparkSession, array, attribute: str) -> list[str]:
    """Fetch an attribute of every object in a JVM array in bulk, as one Py4J call per object would cost 1 ms each."""
    java = spark._jvm.java
    apache = spark._jvm.org.apache
    values = java.util.ArrayList()
    consumer = java.beans.EventHandler.create(
        get_java_class(java.util.function.Consumer), values, "add", attribute
    )
    collections = apache.commons.collections4
    collections.IteratorUtils.toList(
        collections.iterators.ArrayIterator(array)
    ).forEach(consumer)
    return apache.hadoop.util.StringUtils.join("/", values).split("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark's file sources report it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_entries(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Return the file names and the folder names directly under ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    statuses = file_system.listStatus(hadoop_path)
    entries = list(
        zip(
            *(
                _get_jvm_attributes(spark, statuses, name)
                for name in ("path.name", "directory")
            ),
            strict=True,
        )
    )
    return tuple(
        [name for name, is_folder in entries if is_folder == flag]
        for flag in ("false", "true")
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted folder names directly under ``path``, or an empty list if it does not exist."""
    return sorted(list_entries(spark, path)[1]) if exists(spark, path) else []


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file to a path that does not exist yet. Checksums are disabled so that any file name works."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = hadoop.conf.Configuration(spark._jsc.hadoopConfiguration())
    for name, value in NO_CHECKSUM_OPTIONS.items():
        conf.set(name, value)
    source = hadoop.fs.Path(path)
    target = hadoop.fs.Path(new_path)
    streams = source.getFileSystem(conf).open(source), target.getFileSystem(
        conf
    ).create(target, False)
    hadoop.io.IOUtils.copyBytes(*streams, conf)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; write to a new place")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    require_path_absent(spark, new_path)
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str, update: bool = False) -> None:
    """Write a small text file, such as a model config. Raises if the file exists, unless ``update`` is true."""
    if not update:
        require_path_absent(spark, path)
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, update)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
