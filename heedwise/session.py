"""SparkSession setup for the CLI and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cache all the generated code for one micro-batch so the next batch does not recompile it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Keep state in RocksDB with changelog checkpointing so a batch's cost scales with the keys it touches.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "heedwise", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, num_work_items: int) -> int:
    """Return the task count for rows that each represent an expensive work item, such as a directory or file block."""
    return max(
        1,
        min(
            num_work_items,
            max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        ),
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Outcome],
    items: Iterable[Item],
    max_workers: int = 8,
) -> dict[Item, Outcome]:
    """Run a Spark action for each item in a thread pool so small jobs do not block each other."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
