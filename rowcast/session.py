"""Spark session setup, shared scratch storage, and helpers for multi-pass jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowcast.sources.files import own_folder

T = TypeVar("T")

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_SUMMARY_TASKS = 8_192


def build_session(
    app_name: str = "rowcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing a call site for every column operation makes wide plans four times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which every executor must be able to access.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="rowcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs. Names with the same prefix sort by creation time."""
    return (
        f"{prefix}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(prefix)}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a subfolder of the shared folder and deletes it on exit."""
    return own_folder(spark, get_shared_folder(spark))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as Parquet in the shared folder until the context exits. Reads support column pruning."""
    with temporary_folder(df.sparkSession) as folder:
        df.write.option("parquet.block.size", 32 << 20).parquet(
            f"{folder}/rows", compression="zstd"
        )
        yield df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for compute-heavy work if it would leave at least half the cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.select().rdd.getNumPartitions() <= parallelism
        else df
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, for aggregations that merge a large partial result from each task."""
    return df.coalesce(
        max(MAX_SUMMARY_TASKS, df.sparkSession.sparkContext.defaultParallelism)
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partitioning.

    Spark fuses adjacent projections into one Java method, and the JVM does not JIT-compile methods above
    8,000 bytes, so they run at a third of the speed. A no-op ``coalesce`` starts a new codegen stage.
    """
    return df.coalesce(2**24)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
