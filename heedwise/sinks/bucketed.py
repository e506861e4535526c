"""Read and write Parquet directories as bucketed tables, so joins and windows on the bucket key avoid a shuffle.

Spark reads bucketing metadata only from the catalog. A short-lived external table is registered for each operation,
so no metastore is required, and dropping the table leaves the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heedwise.filesystem import Location, literal_path


class BucketedFolders:
    """Directories under ``root``, each bucketed and sorted by ``key`` with one file per bucket."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int) -> None:
        self.spark = spark
        self.root = root
        self.key = key
        self.buckets = buckets

    def write(self, folder: str, df: DataFrame) -> None:
        """Overwrite ``folder`` with ``df``. Input that already has matching bucketing is not shuffled."""
        Location(self.spark, f"{self.root}/{folder}").make_folder()
        with self._table([folder], df.schema) as table_name:
            df.repartition(self.buckets, self.key).write.insertInto(
                table_name, overwrite=True
            )

    def read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read ``folders`` as a single table with bucketing metadata."""
        with self._table(folders, schema) as table_name:
            return self.spark.table(table_name)

    @contextmanager
    def _table(self, folders: Sequence[str], schema: StructType) -> Iterator[str]:
        table_name = f"heedwise_{uuid.uuid4().hex}"
        path_glob = f"{literal_path(Location(self.spark, self.root).qualified())}/{{{','.join(folders)}}}"
        location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            "OPTIONS (recursiveFileLookup true, compression 'zstd') "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
