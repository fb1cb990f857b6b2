"""Spark session setup and execution helpers shared by all jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
# Like ``DataFrame.mapInArrow``, but writes the result and returns a DataFrame over the stored data.
BatchStore = Callable[[DataFrame, BatchFunction, StructType], DataFrame]

_core_share: ContextVar[int | None] = ContextVar("core_share", default=None)

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("panelkit").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelkit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it has at most ``max_rows`` rows."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.offset(max_rows).isEmpty()
        else materialized_df
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Large tables are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() <= cores and len(df.inputFiles()) < cores
    return df.repartition(cores) if is_small else df


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as settings or trial results, without using Python workers."""
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema))
    )
    return spark.createDataFrame(table).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_available_cores(spark: SparkSession) -> int:
    """Return the core count for the caller's next action: all cores, or its share inside ``run_in_parallel``."""
    return _core_share.get() or spark.sparkContext.defaultParallelism


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    tasks_each: int = 1,
) -> list[Result]:
    """Run one independent Spark action per item and return the results in order.

    Small actions run concurrently, up to a total of two tasks per core. Actions with more tasks than there are cores
    run sequentially, so that their cached data does not compete for memory.
    """
    items, cores = list(items), get_available_cores(spark)
    num_threads = min(
        len(items), 2 * cores // max(tasks_each, 1), MAX_CONCURRENT_ACTIONS
    )
    if num_threads <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(
        num_threads,
        initializer=_core_share.set,
        initargs=[max(1, cores // num_threads)],
    ) as pool:
        # Each action gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
