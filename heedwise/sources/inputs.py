"""Config-driven access to all job inputs."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise import schemas
from heedwise.config import Config, Period, Source
from heedwise.errors import NoFilesError
from heedwise.filesystem import Location, literal_path
from heedwise.functions.dates import period_label
from heedwise.session import run_concurrently
from heedwise.sources import parquet
from heedwise.sources.files import read_files
from heedwise.sources.lake import read_lake
from heedwise.sources.listing import list_objects
from heedwise.sources.lookups import read_lookup

log = logging.getLogger(__name__)


class Inputs:
    """Job inputs, loaded lazily on first access. Lookups can be CSV files or Parquet tables."""

    def __init__(self, spark: SparkSession, config: Config) -> None:
        self.spark = spark
        self.config = config

    @cached_property
    def snapshots(self) -> DataFrame:
        """The raw snapshots for the configured period."""
        return self.snapshots_in([self.config.period] if self.config.period else [])

    def snapshots_in(self, periods: Sequence[Period]) -> DataFrame:
        """Read and union the raw snapshots from the selected sources. At least one source must have files.

        If ``periods`` is not empty, lakes and tables with a ``generated_date`` column are filtered to those periods.
        """

        def try_read_source(source: Source) -> DataFrame | str:
            try:
                return self._read(source, periods)
            except NoFilesError as error:
                return str(error)

        results = run_concurrently(
            self.spark, try_read_source, self.config.chosen_sources()
        ).values()
        dfs, errors = (
            [result for result in results if isinstance(result, cls)]
            for cls in (DataFrame, str)
        )
        if not dfs:
            raise NoFilesError("; ".join(errors))
        for message in errors:
            log.warning("%s", message)
        return parquet.union_by_name(dfs)

    @cached_property
    def type_map(self) -> DataFrame | None:
        """The suggestion type lookup, or ``None`` if the file is missing or not configured."""
        path = self.config.paths.type_map
        if not path or not Location(self.spark, path).exists():
            log.warning(
                "There is no type map (paths.type_map is %s), so every suggestion is kept",
                path,
            )
            return None
        return self._lookup(path, [self.config.cleaning.map_key, "suggestion_type"])

    @cached_property
    def market_names(self) -> DataFrame:
        """The country name lookup. Empty if not configured, so markets fall back to their codes."""
        if not self.config.paths.market_names:
            return self.spark.createDataFrame(
                [], schemas.build_string_ddl_schema(schemas.MARKET_NAME_COLUMNS)
            )
        return self._lookup(
            self.config.paths.market_names, schemas.MARKET_NAME_COLUMNS
        ).drop("line_no")

    @cached_property
    def owners(self) -> DataFrame:
        return self._lookup(self.config.paths.required("owners"), schemas.OWNER_COLUMNS)

    @cached_property
    def reason_labels(self) -> DataFrame | None:
        """Dismissal reasons with analyst-assigned themes, or ``None`` if the file is missing or not configured."""
        path = self.config.paths.reason_labels
        if not path or not Location(self.spark, path).exists():
            log.warning(
                "There are no labelled reasons (paths.reason_labels is %s), so themes rest on cues",
                path,
            )
            return None
        if path.endswith(parquet.PARQUET_SUFFIX):
            return self._table(path, schemas.REASON_LABELS_SCHEMA)
        labels_df = read_lookup(
            self.spark, path, schemas.LABEL_COLUMNS, optional=["survey_round"]
        )
        return labels_df.select(
            *schemas.LABEL_COLUMNS, F.col("survey_round").try_cast("bigint")
        )

    @cached_property
    def replies(self) -> DataFrame:
        return self._table(
            self.config.paths.required("replies"), schemas.REPLIES_SCHEMA
        )

    @cached_property
    def requests(self) -> DataFrame:
        return self._table(
            self.config.paths.required("requests"), schemas.REPORT_REQUESTS_SCHEMA
        )

    @cached_property
    def store_objects(self) -> DataFrame:
        """The store's inventory, read from a Parquet table or built by listing its root folder."""
        path = self.config.paths.required("store")
        if path.endswith(parquet.PARQUET_SUFFIX):
            return self._table(path, schemas.STORE_OBJECTS_SCHEMA)
        return list_objects(self.spark, path)

    def export_span(self) -> DataFrame:
        """Return one row with ``first_day`` and ``last_day`` of the configured period, or of the exports if unset."""
        period = self.config.period
        if period or "generated_date" not in self.snapshots.columns:
            first_day, last_day = (period.start, period.end) if period else (None, None)
            return self.spark.sql(
                "VALUES (date(?), date(?)) AS span(first_day, last_day)",
                [first_day, last_day],
            )
        dated_df = self.snapshots.filter("generated_date IS NOT NULL")
        return dated_df.selectExpr(
            "min(generated_date) AS first_day", "max(generated_date) AS last_day"
        )

    def period_label(self) -> Column:
        """Return a label for the months covered by :meth:`export_span`, as a scalar subquery."""
        return (
            self.export_span()
            .select(period_label(F.col("first_day"), F.col("last_day")))
            .scalar()
        )

    def _read(self, source: Source, periods: Sequence[Period]) -> DataFrame:
        if source.type == "lake":
            return read_lake(self.spark, source.path, *periods)
        if source.type == "files":
            return read_files(self.spark, source, self.config.dialect)
        df = parquet.read_table(self.spark, source.path)
        if periods and "generated_date" in df.columns:
            predicates = (
                f"generated_date BETWEEN DATE '{period.start}' AND DATE '{period.end}'"
                for period in periods
            )
            return df.filter(" OR ".join(predicates))
        return df

    def _lookup(self, path: str, columns: Sequence[str]) -> DataFrame:
        if path.endswith(parquet.PARQUET_SUFFIX):
            return self._table(
                path, f"line_no bigint, {schemas.build_string_ddl_schema(columns)}"
            )
        return read_lookup(self.spark, path, columns)

    def _table(self, path: str, schema: str) -> DataFrame:
        Location(self.spark, path).require()
        return self.spark.read.schema(schema).parquet(literal_path(path))
