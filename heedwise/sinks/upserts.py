"""Incrementally updated Parquet tables that stay readable if a write is interrupted.

Each commit writes a new folder followed by an empty marker file; readers only see committed folders. Nothing is
rewritten in place. Assumes a single writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heedwise.errors import InputError, NoFilesError
from heedwise.filesystem import Location, literal_path
from heedwise.functions.text import column, null_safe_key
from heedwise.operators.groups import KeyedRows, max_row_per_group
from heedwise.operators.kpis import summed
from heedwise.session import get_shuffle_partitions
from heedwise.sinks.bucketed import BucketedFolders
from heedwise.workspace import scratch_folder, spill

MIN_BUCKETS = 64
MAX_ACTIVE_VERSIONS = 16

# Above this many keys per bucket, a batch touches nearly every bucket, so bucket pruning does not help.
MAX_PRUNING_KEYS_PER_BUCKET = 3

# Filter by a batch's keys only if the table has at least this many times its rows, so most stored rows are excluded.
STORED_ROWS_PER_LISTED_ROW = 10

# Non-null encoding of the key, needed because a null-safe join cannot take advantage of bucketing.
BUCKET_KEY = "bucket_key"


class VersionedTable:
    """A table stored as ``version=1``, ``version=2``, etc. under ``root``, with commit markers in ``_commits``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none. Uses binary search to avoid a directory listing."""
        upper_bound = 1
        while self._marker(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._marker(version).exists(),
        )

    def folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def commit(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit a version (the next by default), overwriting any partial output from an interrupted attempt."""
        version = version or self.version + 1
        rows.write.mode("overwrite").parquet(self.folder(version))
        self.mark_complete(version)

    def mark_complete(self, version: int) -> None:
        self._marker(version).touch()

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        if not versions or 0 in versions:
            raise NoFilesError(f"Nothing has been written to {self.root} yet")
        folders = (literal_path(self.folder(version)) for version in versions)
        return self.spark.read.options(
            basePath=self.root, mergeSchema=len(versions) > 1
        ).parquet(*folders)

    def latest(self) -> DataFrame:
        return self.read([self.version]).drop("version")

    def _marker(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version}")


class _TableManifest(NamedTuple):
    """The table schema, bucket count and row count of each active version (``pieces``), oldest first."""

    schema: StructType
    buckets: int
    pieces: dict[int, int]


class UpsertTable:
    """A table that keeps the row with the highest ``precedence`` for each key across all merges.

    The table is bucketed, so Spark shuffles only the incoming batch, never the stored rows. The first merge fixes the
    number of ``buckets``, which defaults to the session's shuffle partitions, or more if the batch requires it. Each
    merge appends a version with only the ``inserted`` or ``updated`` rows, labelled in the ``change`` column. With
    ``log_superseded``, the rows they replace are also written, labelled ``superseded``.

    Once there are ``max_pieces`` active versions, the small recent ones are compacted. An older version is compacted
    only when later versions hold at least as many rows, so each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        precedence: Sequence[str],
        log_superseded: bool = False,
        buckets: int | None = None,
        max_pieces: int = MAX_ACTIVE_VERSIONS,
    ) -> None:
        self.spark = spark
        self.key = key
        self.precedence = precedence
        self.log_superseded = log_superseded
        self.buckets = buckets
        self.max_pieces = max_pieces
        self._changes = VersionedTable(spark, f"{root}/changes")

    @property
    def version(self) -> int:
        """The number of completed merges."""
        return self._changes.version

    def merge(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Upsert rows with a new key or a higher precedence. Ties keep the stored row, so merges are idempotent.

        ``rows`` must be deterministic, because it is counted first and then shuffled once.
        ``transform`` runs after deduplication and may add or modify any column except the key and precedence columns.
        """
        version = self.version + 1
        manifest, folder = self._contents(version - 1), self._changes.folder(version)
        _require_no_reserved_columns(rows)
        batch_df = rows.withColumn(BUCKET_KEY, null_safe_key(self.key))
        keyed_rows = KeyedRows.by_cells(batch_df, BUCKET_KEY)
        if version == 1 and not self.buckets:
            manifest = manifest._replace(
                buckets=max(manifest.buckets, keyed_rows.tasks)
            )
        deduped_df = transform(
            keyed_rows.greatest(self._ranked_by(batch_df), manifest.buckets)
        )
        _require_same_types(deduped_df, manifest.schema)

        with scratch_folder(self.spark, "merge") as work_folder:
            if not manifest.pieces:
                changes_df = deduped_df.withColumn("change", F.lit("inserted"))
            elif keyed_rows.total * STORED_ROWS_PER_LISTED_ROW <= sum(
                manifest.pieces.values()
            ):
                changes_df = self.changes_by(
                    deduped_df,
                    spill(batch_df.select(BUCKET_KEY).distinct(), work_folder),
                )
            else:
                changes_df = self.changes_by(deduped_df)
            to_compact = self._outgrown(manifest.pieces)
            output_df = (
                self._best(self._live(manifest, to_compact))
                if to_compact
                else self._read(manifest, [])
            )
            output_df = output_df.unionByName(
                changes_df.withColumn("changed_in", F.lit(version)),
                allowMissingColumns=True,
            )
            self._folders(manifest).write(f"version={version}", output_df)

        row_counts = {
            v: row_count
            for v, row_count in manifest.pieces.items()
            if v not in to_compact
        }
        if (
            row_count := self.spark.read.schema(output_df.schema)
            .parquet(literal_path(folder))
            .count()
        ):
            row_counts[version] = row_count
        payload = {
            "schema": output_df.schema.jsonValue(),
            "buckets": manifest.buckets,
            "pieces": list(row_counts.items()),
        }
        self._contents_file(version).write_text(json.dumps(payload))
        self._changes.mark_complete(version)

    def changes_by(
        self, batch_df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the changes that merging a batch with one row per key would write. The batch is read once.

        If ``keys_df`` provides the batch's bucket keys, only the matching stored rows are ranked. Unless superseded
        rows are logged, only the stored key and precedence columns are read.
        """
        manifest = self._contents(self.version)
        if BUCKET_KEY not in batch_df.columns:
            batch_df = batch_df.withColumn(BUCKET_KEY, null_safe_key(self.key))
        batch_df = self._read(manifest, []).unionByName(
            batch_df, allowMissingColumns=True
        )
        stored_df = self._live(
            manifest._replace(schema=batch_df.schema), manifest.pieces
        )
        batch_df = batch_df.repartition(manifest.buckets, BUCKET_KEY)
        candidates_df = (
            _filter_by_bucket_keys(
                stored_df, keys_df.select(BUCKET_KEY), manifest.buckets
            )
            if keys_df
            else stored_df
        )

        row = F.struct(*map(column, batch_df.drop(BUCKET_KEY).columns))
        rank = F.struct(*self._ranked_by(batch_df))
        source_df = batch_df.select(BUCKET_KEY, row.alias("row"), rank.alias("rank"))
        target_df = self._best(candidates_df).select(
            BUCKET_KEY, row.alias("held_row"), rank.alias("held_rank")
        )
        upserts_df = source_df.join(target_df.hint("merge"), BUCKET_KEY, "left").filter(
            "held_rank IS NULL OR rank > held_rank"
        )
        change_structs = [
            F.col("row").withField(
                "change", F.expr("if(held_rank IS NULL, 'inserted', 'updated')")
            )
        ]
        if self.log_superseded:
            change_structs.append(
                F.col("held_row").withField("change", F.lit("superseded"))
            )
        return upserts_df.select(BUCKET_KEY, F.inline(F.array(*change_structs))).filter(
            "change IS NOT NULL"
        )

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        return self.current_with_changes().drop("change", "changed_in")

    def current_with_changes(self) -> DataFrame:
        """Return the current row for each key, with its ``change`` type and ``changed_in`` version."""
        if not (version := self.version):
            raise NoFilesError(f"Nothing has been written to {self._changes.root} yet")
        manifest = self._contents(version)
        stored_df = self._live(manifest, manifest.pieces)
        return (stored_df if version == 1 else self._best(stored_df)).drop(BUCKET_KEY)

    def changes_after(self, version: int, last: int | None = None) -> DataFrame:
        """Return the changes after ``version``, up to and including ``last`` (the latest version by default)."""
        last = last or self.version
        stored_df = self._read(self._contents(last), range(version + 1, last + 1))
        file_version = F.regexp_extract(
            "_metadata.file_path", r".*/version=(\d+)/", 1
        ).cast("int")
        return stored_df.filter(F.col("changed_in") == file_version).drop(BUCKET_KEY)

    def _ranked_by(self, rows: DataFrame) -> list[str]:
        return [name for name in self.precedence if name in rows.columns]

    def _best(self, rows: DataFrame) -> DataFrame:
        return max_row_per_group(rows, [BUCKET_KEY], self._ranked_by(rows))

    def _outgrown(self, pieces: dict[int, int]) -> list[int]:
        """Return the versions to compact, starting at the first that is no larger than all later ones combined."""
        sizes = list(pieces.values())
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            -1,
        )
        return list(pieces)[start_index:] if len(pieces) >= self.max_pieces else []

    def _live(self, manifest: _TableManifest, versions: Iterable[int]) -> DataFrame:
        """Read the inserted and updated rows of the given versions, including those since replaced."""
        return self._read(manifest, versions).filter("change != 'superseded'")

    def _read(self, manifest: _TableManifest, versions: Iterable[int]) -> DataFrame:
        if folders := [f"version={version}" for version in versions]:
            return self._folders(manifest).read(folders, manifest.schema)
        return self.spark.read.schema(manifest.schema).parquet().limit(0)

    def _folders(self, manifest: _TableManifest) -> BucketedFolders:
        return BucketedFolders(
            self.spark, self._changes.root, BUCKET_KEY, manifest.buckets
        )

    def _contents_file(self, version: int) -> Location:
        return Location(self.spark, f"{self._changes.folder(version)}/_contents.json")

    def _contents(self, version: int) -> _TableManifest:
        if not version:
            return _TableManifest(
                StructType(),
                self.buckets or max(get_shuffle_partitions(self.spark), MIN_BUCKETS),
                {},
            )
        payload = json.loads(self._contents_file(version).read_text())
        return _TableManifest(
            StructType.fromJson(payload["schema"]),
            payload["buckets"],
            dict(payload["pieces"]),
        )


def _filter_by_bucket_keys(
    stored_df: DataFrame, keys_df: DataFrame, buckets: int
) -> DataFrame:
    """Filter stored rows to the given keys. Small key sets use ``isin`` so that Spark can prune buckets."""
    max_keys = MAX_PRUNING_KEYS_PER_BUCKET * buckets
    keys = [key for (key,) in keys_df.take(max_keys + 1)]
    if len(keys) <= max_keys:
        return stored_df.filter(F.col(BUCKET_KEY).isin(keys))
    return stored_df.join(keys_df.repartition(buckets, BUCKET_KEY), BUCKET_KEY, "semi")


def _require_no_reserved_columns(rows: DataFrame) -> None:
    if reserved := sorted(
        {"version", BUCKET_KEY, "change", "changed_in"}.intersection(rows.columns)
    ):
        raise InputError(f"The stored table uses the column names {reserved} itself")


def _require_same_types(rows: DataFrame, stored_schema: StructType) -> None:
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    if mismatched := [
        name
        for name, data_type in rows.dtypes
        if stored_types.get(name, data_type) != data_type
    ]:
        raise InputError(
            f"The columns {mismatched} have another type than in the stored table"
        )


class GroupedTotals(VersionedTable):
    """Sums of ``counts`` grouped by ``groups``. A group is dropped when its first count column reaches zero."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        groups: Sequence[str],
        counts: Sequence[str],
    ) -> None:
        super().__init__(spark, root)
        self.groups = groups
        self.counts = counts

    def add(self, changes_df: DataFrame, sign: Column, onto: int) -> None:
        """Apply the changes to version ``onto``, adding or subtracting by ``sign``, and commit as ``onto + 1``."""
        entries_df = changes_df.select(
            *self.groups, *((sign * F.col(name)).alias(name) for name in self.counts)
        )
        if onto:
            entries_df = entries_df.unionByName(self.read([onto]).drop("version"))
        self.commit(
            entries_df.groupBy(*self.groups)
            .agg(*summed(*self.counts))
            .filter(f"{self.counts[0]} != 0"),
            onto + 1,
        )


class IncrementalTotals(GroupedTotals):
    """:class:`GroupedTotals` over an :class:`UpsertTable`, maintained incrementally from its change log.

    Version N includes exactly the first N merges, so each change is applied exactly once,
    even if a run is interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        precedence: Sequence[str],
        groups: Sequence[str],
        counts: Sequence[str],
        **layout: int,
    ) -> None:
        super().__init__(spark, f"{root}/totals", groups, counts)
        self.rows = UpsertTable(
            spark, f"{root}/rows", key, precedence, log_superseded=True, **layout
        )

    def merge(self, rows: DataFrame) -> None:
        self.rows.merge(rows)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply pending merges to the totals, adding upserted rows and subtracting superseded ones."""
        sign = F.expr("if(change = 'superseded', -1, 1)")
        for base_version in range(self.version, self.rows.version):
            self.add(
                self.rows.changes_after(base_version, base_version + 1),
                sign,
                onto=base_version,
            )
