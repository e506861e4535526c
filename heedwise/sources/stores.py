"""Executor-side file access through Arrow's local, S3, GCS, Azure and HDFS filesystems."""

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from heedwise.filesystem import Location


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe="%:/@"))


def is_reachable(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow can access ``path``. Some stores and credentials are only available to Hadoop."""
    location = Location(spark, path)
    location.require()
    try:
        store, store_path = resolve_filesystem(location.uri())
        return store.get_file_info(store_path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False
