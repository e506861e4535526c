"""Storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from heedwise.errors import ConfigError
from heedwise.filesystem import Location, literal_path

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_RUN_FOLDER = f"heedwise-{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ConfigError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="heedwise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this run's folder in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_temp_path` and delete it on exit."""
    folder = new_temp_path(spark, purpose)
    try:
        yield folder
    finally:
        _delete_run_folder(spark, folder)


def clean_up_temp_folders(spark: SparkSession) -> None:
    """Delete all of this run's :func:`new_temp_path` folders. DataFrames that read from them become unusable."""
    _delete_run_folder(spark, f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}")


def _delete_run_folder(spark: SparkSession, folder: str) -> None:
    location = Location(spark, folder)
    location.file_system.delete(location.hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage to avoid recomputing the upstream plan."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "spill")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))
