"""Access to the directory of input tables used by the predefined queries."""

from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from heedwise.config import Config, Paths, Source
from heedwise.operators import briefings, callouts, kpis, usecases
from heedwise.plans.ingest import build_clean_table
from heedwise.schemas import EXTRACT_LINES_SCHEMA
from heedwise.sinks.output import Output
from heedwise.sources.inputs import Inputs
from heedwise.workspace import checkpoint, new_temp_path


class DataFolder(Inputs):
    """Input tables stored as ``<name>.parquet`` in one directory, plus the derived tables most queries use."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: str | None = None,
        **overrides: Any,
    ) -> None:
        self.data_dir = data_dir
        paths = Paths(
            type_map=self.path("suggestion_types"),
            market_names=self.path("market_names"),
            owners=self.path("market_owners"),
            reason_labels=self.path("reason_labels"),
            replies=self.path("model_replies"),
            requests=self.path("report_requests"),
            store=store or self.path("store_objects"),
        )
        sources = {"snapshots": Source("table", self.path("suggestion_snapshots"))}
        super().__init__(
            spark,
            replace(Config(sources=sources, period=None, paths=paths), **overrides),
        )

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    @cached_property
    def extract_lines(self) -> DataFrame:
        return self._table(self.path("extract_lines"), EXTRACT_LINES_SCHEMA)

    @cached_property
    def clean(self) -> DataFrame:
        return build_clean_table(self)

    @cached_property
    def counts(self) -> DataFrame:
        return kpis.to_outcome_counts(self.clean)

    @cached_property
    def usecase_kpis(self) -> DataFrame:
        return usecases.usecase_kpis(self.counts)

    @cached_property
    def callouts(self) -> DataFrame:
        return callouts.callouts(self.usecase_kpis)

    @cached_property
    def contexts(self) -> DataFrame:
        return briefings.contexts(self.counts, self.market_names, self.period_label())

    def stored_counts(self, *keys: str) -> DataFrame:
        """Aggregate the counts by ``keys`` and checkpoint them to avoid recomputation when a query reuses them."""
        return checkpoint(kpis.roll_up(self.counts, *keys))


def resolve_output(spark: SparkSession, output_dir: str | None) -> Output:
    return Output(spark, output_dir or new_temp_path(spark, "output"))
