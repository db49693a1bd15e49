"""Direct file access for operations that Spark's readers and writers do not support.

Uses Arrow's file systems (local, HDFS, S3, GCS, Azure), which also work on executors.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to its Arrow file system and path, without percent-decoding."""
    scheme, host, path = _URI.fullmatch(uri).groups(default="")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, root.rstrip("/") + path


def is_local_uri(uri: str) -> bool:
    """Return whether a qualified URI refers to the local file system."""
    return uri.startswith("file:")


def is_arrow_accessible(uri: str) -> bool:
    """Return whether a URI is reachable via :func:`resolve_filesystem`. Arrow may lack a library or credentials."""
    try:
        filesystem, path = resolve_filesystem(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, ArrowException):
        return False


def exists(spark: SparkSession, path: str | os.PathLike) -> bool:
    """Return whether a file or folder exists at ``path``, using Spark's Hadoop file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def publish(uri: str, pieces: Iterable[str]) -> None:
    """Stream text to a file atomically. Readers see either the previous file or the complete new one."""
    filesystem, path = resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder, recursive=True)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in pieces:
            stream.write(chunk.encode())
    filesystem.move(temp_path, path)
