"""Metadata records and file listings on any Hadoop-compatible file system, without running a Spark job.

A folder's metadata records are immutable, sequentially numbered JSON files. Each is committed with a single
rename, so readers see either the previous record or the complete new one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

METADATA_DIR = "_records"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def _list_metadata_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in list_names(spark, f"{folder}/{METADATA_DIR}")
        if name.endswith(".json")
    ]


def write_metadata_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Commit ``record`` as the latest metadata record of ``folder``."""
    sequence_number = 1 + max(
        (int(name.partition("-")[0]) for name in _list_metadata_files(spark, folder)),
        default=0,
    )
    fs, staging_path = _resolve_hadoop_path(
        spark, f"{folder}/{METADATA_DIR}/{sequence_number:012d}-{uuid.uuid4().hex[:8]}"
    )
    with closing(fs.create(staging_path, False)) as stream:
        stream.write(json.dumps(record).encode())
    if not fs.rename(staging_path, staging_path.suffix(".json")):
        raise OSError(f"could not commit a record in {folder}")


def read_latest_metadata(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest metadata record of ``folder``, or None if it has none."""
    file_names = _list_metadata_files(spark, folder)
    if not file_names:
        return None
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{METADATA_DIR}/{file_names[-1]}")
    with closing(fs.open(path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_if_absent(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a hidden staging path and rename it to ``folder/name``. No-op if the target exists."""
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if not fs.exists(target_path):
        staging_path = f"{folder}/_draft_{uuid.uuid4().hex}"
        write_fn(staging_path)
        if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], target_path):
            raise OSError(f"could not commit {name} in {folder}")


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under ``parent``, and delete only that folder on exit."""
    folder = f"{parent}/temporary_{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)
