"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from heedwise.errors import InputError


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without transferring the list out of the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Pin a scan's partitioning across queries. Spark would otherwise recompute file splits as executors change."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The setting ``spark.sql.files.maxPartitionBytes``, as a number."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


class Location:
    """A file or directory, given as a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        return self.file_system.isDirectory(self.hadoop_path)

    def require(self) -> None:
        """Fail clearly if this input does not exist."""
        if not self.exists():
            raise InputError(f"{self.hadoop_path} does not exist")

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and host, so that it resolves the same way on every node."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def uri(self) -> str:
        """Return the percent-encoded :meth:`qualified` path. An empty host is omitted to match Spark's scans."""
        return (
            self.file_system.makeQualified(self.hadoop_path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme and host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    def children(self) -> list[str]:
        """The sorted names directly inside this folder; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            entry.getPath().toString()
            for entry in self.file_system.globStatus(self.hadoop_path) or ()
        ]

    def size(self) -> int:
        """Return the file size in bytes."""
        return self.file_system.getFileStatus(self.hadoop_path).getLen()

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self.file_system.create(self.hadoop_path, True)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self.file_system.createNewFile(self.hadoop_path)
