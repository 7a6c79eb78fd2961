"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Schema of Spark's binaryFile source, which can list files without opening them.
LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Join path components onto a directory path or URL."""
    return "/".join([folder.rstrip("/"), *names])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is only accessible through Hadoop."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist in ``folder``, without listing the directory."""
    fs, _ = _get_fs_and_path(spark, folder)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    paths = (join(folder, name) for name in names)
    return [path for path in paths if fs.exists(path_class(path))]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, join(literal(folder), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the glob matches under ``folder`` without fetching their paths from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, join(literal(folder), pattern))
    return len(fs.globStatus(hadoop_path) or [])


def find_path_with_colon(spark: SparkSession, path: str) -> str | None:
    """Return the first entry at ``path`` with a colon in its name, if any. Hadoop fails on these."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("*:*")
    )
    return statuses[0].getPath().toString() if len(statuses) else None


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file without deleting the source."""
    copy_args = (*_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not create {path}.")


def is_within_file_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame is file-backed and its files total at most ``max_bytes``."""
    spark = df.sparkSession
    total_bytes = 0
    # Iterate over the JVM array to allow an early exit. The Python API fetches every name up front.
    for url in df._jdf.inputFiles():
        fs, hadoop_path = _get_fs_and_path(spark, spark._jvm.java.net.URI(url))
        total_bytes += fs.getFileStatus(hadoop_path).getLen()
        if total_bytes > max_bytes:
            return False
    return total_bytes > 0


class TempFolder:
    """A uniquely named temporary directory. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"airlens-work-{uuid.uuid4().hex}")
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion on application exit. It must already exist."""
        self._system.deleteOnExit(self._location)
