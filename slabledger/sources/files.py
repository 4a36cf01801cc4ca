"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Spark ignores files whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_hadoop_class(spark, "fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a directory rather than a file or glob pattern."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isDirectory(path)


def qualified(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI that resolves the same way in any process."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden entry names in `folder`, or [] if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(fs.listStatus(path))
    uris = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()
    names = (uri.rpartition("/")[2] for uri in uris)
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def find_data_file(spark: SparkSession, location: str) -> str | None:
    """Search `location` recursively and return the name of any non-hidden file, or None."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return None
    children = fs.listStatusIterator(path)
    while children.hasNext():
        child = children.next()
        name = child.getPath().getName()
        if name.startswith(_HIDDEN_PREFIXES):
            continue
        file_name = (
            name
            if child.isFile()
            else find_data_file(spark, child.getPath().toString())
        )
        if file_name:
            return file_name
    return None


def create_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Atomically create a small text file. All but one concurrent writer get FileExistsError.

    The text is written to a temporary file in the same directory and then moved into place. Local
    file systems use a hard link, because a rename would overwrite the target. Others use a rename,
    which on HDFS is atomic and does not overwrite.
    """
    fs, path = _get_filesystem_and_path(spark, location)
    temp_path = _get_hadoop_class(spark, "fs.Path")(
        path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(
                *(
                    fs.makeQualified(file_path).toUri().getPath()
                    for file_path in (temp_path, path)
                )
            )
        elif fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)
    finally:
        fs.delete(temp_path, False)


def remove_on_exit(spark: SparkSession, location: str) -> None:
    """Mark a scratch directory that this application has just written for deletion on exit."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.deleteOnExit(path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it when the context exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
