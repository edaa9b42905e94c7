"""Path and folder utilities backed by the Hadoop file systems that Spark is configured with."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_SCHEME_AND_HOST = re.compile(r"\A[A-Za-z][\w+.-]*:(//[^/]*)?")


@dataclass(frozen=True, order=True)
class FileEntry:
    """A file or folder in a listing."""

    name: str
    path: str


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at the location."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def normalize_path(spark: SparkSession, location: str) -> str:
    """Normalize a location to an absolute path without scheme or host."""
    path = _SCHEME_AND_HOST.sub("", location)
    return posixpath.normpath(
        path
        if path.startswith("/")
        else _SCHEME_AND_HOST.sub("", qualify_path(spark, location))
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = resolve_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"Could not make the folder {location}")


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a file or folder. Fail if the target exists, since Hadoop would move the source into that folder."""
    (fs, path), (_, target_path) = resolve_path(spark, location), resolve_path(
        spark, target
    )
    if (
        fs.exists(target_path)
        or not fs.mkdirs(target_path.getParent())
        or not fs.rename(path, target_path)
    ):
        raise OSError(f"Could not rename {location} to {target}")


@contextmanager
def provisional_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a folder named with the prefix and a random suffix, and delete it if the ``with`` block raises."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    try:
        yield folder
    except BaseException:
        fs, path = resolve_path(spark, folder)
        fs.delete(path, True)
        raise


def list_folder(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[FileEntry]:
    """List the non-hidden entries matching a glob pattern, sorted by name. A missing folder yields an empty list."""
    fs, folder_path = resolve_path(spark, folder)
    if not fs.exists(folder_path):
        return []
    listing = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(folder_path)
    )
    entries = (
        FileEntry(path.rpartition("/")[2], path)
        for path in _fetch_java_strings(spark, listing)
    )
    return sorted(
        entry
        for entry in entries
        if _is_visible(entry.name) and fnmatchcase(entry.name, pattern)
    )


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files, including empty files."""
    return _fetch_java_strings(df.sparkSession, df._jdf.inputFiles())


def version(spark: SparkSession, location: str) -> str:
    """Return a short fingerprint that changes when a file, or a folder of uniquely named part files, is rewritten."""
    fs, path = resolve_path(spark, location)
    status = fs.getFileStatus(path)
    if status.isFile():
        return f"v{status.getLen()}-{status.getModificationTime()}"
    names = "/".join(entry.name for entry in list_folder(spark, location))
    return f"v{hashlib.sha256(names.encode()).hexdigest()[:16]}"


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _fetch_java_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Fetch a Java array as one joined string. A Py4J call per element would take minutes for a large table's files."""
    return [
        item
        for item in _get_java_class(spark, "scala.Predef")
        .genericWrapArray(array)
        .mkString("\0")
        .split("\0")
        if item
    ]


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
