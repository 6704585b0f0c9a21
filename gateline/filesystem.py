"""File and directory operations on any Hadoop file system that Spark is configured to use."""

from typing import NamedTuple

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class FileEntry(NamedTuple):
    """A file or directory, with its modification time in milliseconds since the epoch."""

    name: str
    path: str
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names in a folder, without those Spark hides; none if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def entries(spark: SparkSession, directory: str) -> list[FileEntry]:
    """Return the ``children`` of a directory with their full paths and modification times."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    paths = (
        (status.getPath().toString(), status.getModificationTime())
        for status in statuses
    )
    all_entries = (
        FileEntry(path.rpartition("/")[2], path, modified) for path, modified in paths
    )
    return sorted(
        entry for entry in all_entries if not entry.name.startswith(_HIDDEN_PREFIXES)
    )


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve a relative path against the working directory; absolute paths are unchanged."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path).toString()
    )


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file, into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")
