"""Namespaces, tables and views that persist across processes.

Each object has a folder under its namespace's location, and the latest metadata record in that folder defines
the object. A table is replaced atomically by writing to a new version folder and then committing a record. As a
result, ``read_table`` sees either the old or the new version, an interrupted job leaves the old table intact, and a
query can read the table it replaces. Spark's catalog is synced from the metadata, so no metastore is needed.

Old versions are never deleted; ``list_superseded_versions`` lists them for external cleanup.
"""

from __future__ import annotations

import os
import re
import threading
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowcast.functions.quoting import identifier, qualified, string_literal
from rowcast.session import (
    create_local_df,
    run_concurrently,
    get_shared_folder,
    generate_unique_name,
)
from rowcast.sources.files import (
    write_metadata_record,
    read_latest_metadata,
    list_names,
)

# PART marks an internal table that backs another object and is excluded from listings.
TABLE = "table"
VIEW = "view"
MODEL = "model"
PART = "part"

_CATALOG_SYNC_LOCK = threading.RLock()


class BucketSpec(NamedTuple):
    """Bucketing key and bucket count. Files are bucketed and sorted by the key, so joins on it do not shuffle them."""

    key: str
    count: int


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist, under ``location`` or the default warehouse directory."""
    location_clause = f" LOCATION {string_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualified(namespace)}{location_clause}")


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a unique namespace in the shared folder to isolate a one-off run, and return its name."""
    namespace = generate_unique_name("rowcast")
    create_namespace(spark, namespace, f"{get_shared_folder(spark)}/{namespace}")
    return namespace


def get_namespace_location(spark: SparkSession, namespace: str) -> str:
    """Return the location of ``namespace``, or of the current namespace if the name is empty."""
    return unquote(
        spark.catalog.getDatabase(
            qualified(namespace or spark.catalog.currentDatabase())
        ).locationUri
    )


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the folder under the namespace's location that holds the metadata and data files of ``table``."""
    namespace, _, name = table.rpartition(".")
    return f"{get_namespace_location(spark, namespace).rstrip('/')}/{name.lower()}"


def to_absolute_path(path: str) -> str:
    """Make a path absolute, unless it is a URI, so that the catalog and later processes resolve it identically."""
    return path if urlparse(path).scheme else os.path.abspath(path)


def get_object_metadata(spark: SparkSession, name: str) -> dict | None:
    """Return an object's latest metadata record, including its ``kind`` and ``note``, or None if it has none."""
    return read_latest_metadata(spark, get_table_location(spark, name))


def list_objects(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Return a name-to-kind mapping of the tables, views and models stored in a namespace by any process."""
    folder = get_namespace_location(spark, namespace)
    metadata_by_name = {
        name: read_latest_metadata(spark, f"{folder}/{name}")
        for name in list_names(spark, folder)
    }
    return {
        name: metadata["kind"]
        for name, metadata in metadata_by_name.items()
        if metadata and metadata["kind"] != PART
    }


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of a table or view, even if another process created or modified it."""
    with _CATALOG_SYNC_LOCK:
        if metadata := get_object_metadata(spark, table):
            _sync_catalog_entry(spark, table, metadata)
        spark.catalog.refreshTable(table)
        return spark.table(table)


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType | None = None,
    kind: str = TABLE,
    buckets: BucketSpec | None = None,
    nested: bool = False,
    note: object = None,
) -> DataFrame:
    """Register the Parquet data at ``path`` as an external table, including subfolders if ``nested``.

    No data is copied. ``note`` is any JSON-serializable value and is committed atomically with the data.
    """
    columns_ddl = (schema or spark.read.parquet(path).schema).toNullable().toDDL()
    layout_ddl = (
        f"({columns_ddl}) USING parquet"
        + " OPTIONS (recursiveFileLookup 'true')" * nested
    )
    if buckets:
        bucket_key = identifier(buckets.key)
        layout_ddl += f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets.count} BUCKETS"
    _require_replaceable(spark, table)
    metadata = {
        "kind": kind,
        "layout": layout_ddl,
        "path": to_absolute_path(path),
        "note": note,
    }
    write_metadata_record(spark, get_table_location(spark, table), metadata)
    return read_table(spark, table)


def _sync_catalog_entry(spark: SparkSession, name: str, metadata: dict) -> None:
    """Sync Spark's catalog with a metadata record. A table's comment stores its layout DDL to detect changes."""
    if metadata["kind"] == VIEW:
        for table, location in metadata["reads"].items():
            create_namespace(
                spark,
                table.rpartition(".")[0] or spark.catalog.currentDatabase(),
                location,
            )
            read_table(spark, table)
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(name)} AS {metadata['query']}")
        return
    layout_ddl = metadata["layout"]
    location = f"LOCATION {string_literal(metadata['path'])}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).description == layout_ddl:
            spark.sql(f"ALTER TABLE {qualified(name)} SET {location}")
            return
        _require_replaceable(spark, name)
        spark.sql(f"DROP TABLE {qualified(name)}")
    spark.sql(
        f"CREATE TABLE {qualified(name)} {layout_ddl} {location} COMMENT {string_literal(layout_ddl)}"
    )


def _require_replaceable(spark: SparkSession, table: str) -> None:
    """Raise if ``table`` is a view or managed table. Only external tables can be safely repointed or dropped."""
    with _CATALOG_SYNC_LOCK:
        if (
            spark.catalog.tableExists(table)
            and spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is a view or a managed table; drop it or choose another name"
            )


def new_version_path(spark: SparkSession, table: str) -> str:
    """Return a unique path for the next version of ``table``. Fail fast if the table cannot be replaced."""
    _require_replaceable(spark, table)
    return f"{get_table_location(spark, table)}/{generate_unique_name('version')}"


def replace_table(
    df: DataFrame,
    table: str,
    kind: str = TABLE,
    buckets: BucketSpec | None = None,
    note: object = None,
) -> DataFrame:
    """Replace the contents of ``table`` with ``df`` and return the stored table."""
    spark = df.sparkSession
    version_path = new_version_path(spark, table)
    if buckets:
        # Bucketed writes require a catalog table. The staging table is external, so dropping it keeps its files.
        staging_table = qualified(generate_unique_name(table))
        bucketed_df = df.repartition(buckets.count, identifier(buckets.key))
        bucketed_df.write.bucketBy(buckets.count, buckets.key).sortBy(
            buckets.key
        ).saveAsTable(staging_table, "parquet", path=version_path)
        spark.sql(f"DROP TABLE {staging_table}")
    else:
        df.write.parquet(version_path)
    return register_table(
        spark, table, version_path, df.schema, kind, buckets, note=note
    )


def list_superseded_versions(spark: SparkSession, table: str) -> list[str]:
    """List the version folders older than the table's current version, without reading any data."""

    def get_version_paths(df: DataFrame) -> set[str]:
        matches = (re.match(r".*/version_\w+(?=/)", path) for path in df.inputFiles())
        return {unquote(match.group()) for match in matches if match}

    current_version = min(get_version_paths(read_table(spark, table)), default="")
    files_df = spark.read.load(
        get_table_location(spark, table), "binaryFile", recursiveFileLookup=True
    )
    return sorted(
        version for version in get_version_paths(files_df) if version < current_version
    )


def replace_tables(
    spark: SparkSession, namespace: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and replace several independent tables concurrently."""

    def build_and_store(name: str) -> DataFrame:
        return replace_table(builders[name](), f"{namespace}.{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_store, name) for name in builders]
            ),
        )
    )


def append_to_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by name."""
    df.select(
        *map(identifier, read_table(df.sparkSession, table).columns)
    ).write.insertInto(table)


def replace_view(
    spark: SparkSession, view: str, query: str, source_tables: Sequence[str] = ()
) -> DataFrame:
    """Create or replace a persistent view defined by ``query``. No data is materialized.

    ``source_tables`` lists the tables the query depends on, so that later processes can resolve them.
    """
    locations = {
        table: get_namespace_location(spark, table.rpartition(".")[0])
        for table in source_tables
    }
    metadata = {"kind": VIEW, "query": query, "reads": locations, "note": None}
    with _CATALOG_SYNC_LOCK:
        _sync_catalog_entry(spark, view, metadata)
        write_metadata_record(spark, get_table_location(spark, view), metadata)
        return spark.table(view)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return the position, name and type of each column in a table or view, without reading any data."""
    columns = [
        (position, *column)
        for position, column in enumerate(read_table(spark, table).dtypes, start=1)
    ]
    schema = "ordinal_position bigint, column_name string, data_type string"
    return create_local_df(spark, columns, schema).orderBy("ordinal_position")
