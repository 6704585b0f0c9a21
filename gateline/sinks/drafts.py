"""Atomic publishing of output directories.

Output is written to a hidden staging directory next to its target and committed with a single
rename. This requires atomic directory renames, as provided by HDFS and POSIX file systems. Nothing
is ever deleted: staged output from interrupted runs stays under ``_drafts`` and replaced output
under ``_replaced``, both of which Spark's readers ignore.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gateline import filesystem


def new_staging_path(parent: str) -> str:
    """Return a unique hidden staging path under ``parent``."""
    return f"{parent}/_drafts/{uuid.uuid4().hex}"


def reveal(spark: SparkSession, staging_path: str, target: str) -> None:
    """Commit staged output by renaming it, unless nothing was staged or ``target`` already exists."""
    if filesystem.children(spark, staging_path) and not filesystem.exists(
        spark, target
    ):
        filesystem.move(spark, staging_path, target)


def move_to_backup(spark: SparkSession, path: str) -> str | None:
    """Move ``path`` under ``_replaced`` and return the backup path, or None if it does not exist."""
    if not filesystem.exists(spark, path):
        return None
    backup_path = posixpath.join(posixpath.dirname(path), "_replaced", uuid.uuid4().hex)
    backup_path = posixpath.join(backup_path, posixpath.basename(path))
    filesystem.move(spark, path, backup_path)
    return backup_path


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that replaces ``target`` only if the block succeeds."""
    staging_path = new_staging_path(posixpath.dirname(target) or ".")
    yield staging_path
    backup_path = move_to_backup(spark, target)
    try:
        filesystem.move(spark, staging_path, target)
    except BaseException:
        if backup_path:
            filesystem.move(spark, backup_path, target)
        raise


@contextmanager
def drafting(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging path that is committed as ``<parent>/<name>`` if the block succeeds."""
    staging_path = new_staging_path(parent)
    yield staging_path
    reveal(spark, staging_path, f"{parent}/{name}")
