"""The standard result tables of a run, all derived from one pass over the clean table."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.config import Config
from heedwise.operators import anomalies, dismissals, kpis
from heedwise.session import run_concurrently
from heedwise.sinks.markets import PartitionedMarketOutput
from heedwise.sinks.output import Output
from heedwise.workspace import checkpoint

log = logging.getLogger(__name__)

ANOMALIES_TABLE = "kpi_anomalies"
FUNNEL_TABLE = "kpi_funnel"
REASONS_TABLE = "kpi_dismissal_reasons"
REASONS_BY_COUNTRY_TABLE = "kpi_dismissal_by_country"


def summarize(
    clean: DataFrame, config: Config = Config(), scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return checkpointed counts by all dimensions and dismissals by country and reason, scanning ``clean`` once.

    The counts' cardinality is bounded by the catalogue and the calendar, so they are kept in one partition and
    need no further shuffle. Dismissal reasons are free text, so they stay distributed.
    """
    counts = dismissals.with_reason(kpis.to_outcome_counts(clean, config.usecases))
    dimensions = [*scope, *kpis.DIMENSIONS]
    grouped = counts.groupingSets(
        [dimensions, [*scope, "country", "reason"]], *dimensions, "reason"
    )
    totals = checkpoint(
        grouped.agg(
            (F.grouping("reason") == 0).alias("by_reason"),
            *kpis.summed(*kpis.COUNT_COLUMNS),
        )
    )
    by_dimensions = checkpoint(
        totals.filter("NOT by_reason").drop("by_reason", "reason").repartition(1)
    )
    return by_dimensions.coalesce(1), dismissals.get_answered_dismissals(
        totals, *scope, "country"
    )


class Results:
    """KPI tables and anomalies for a clean table, computed per group if ``scope`` columns are given."""

    def __init__(
        self, clean: DataFrame, config: Config = Config(), scope: Sequence[str] = ()
    ) -> None:
        self.spark = clean.sparkSession
        self.config = config
        self.scope = scope
        self.counts, self.dismissals = summarize(clean, config, scope)
        groupings = kpis.aggregate_kpi_groupings(
            self.counts if scope else kpis.with_zero_row(self.counts), scope
        )
        self.groupings = checkpoint(
            groupings.coalesce(1).sortWithinPartitions(*scope, *kpis.DIMENSIONS)
        )

    def save(
        self, output: Output, with_anomalies: bool = True, with_zeros: bool = False
    ) -> dict[str, DataFrame]:
        """Write the non-empty tables concurrently, and return all tables as read back.

        If there are no suggestions, the grand total and the funnel are written only when ``with_zeros`` is set.
        """
        builders = self._tables()
        non_empty_tables = self._filled(with_zeros)

        def write_table(name: str) -> DataFrame:
            if name == ANOMALIES_TABLE:
                return save_anomalies(self.counts, output, self.config)
            return output.result(
                name, builders[name](), is_empty=name not in non_empty_tables
            )

        return run_concurrently(
            self.spark,
            write_table,
            [ANOMALIES_TABLE, *builders] if with_anomalies else builders,
        )

    def save_each(self, output: PartitionedMarketOutput) -> None:
        """Write each market's tables to its own folder."""
        builders = {
            ANOMALIES_TABLE: partial(
                anomalies.findings, self.counts, self.config.anomalies, self.scope
            )
        }
        builders |= self._tables()
        run_concurrently(
            self.spark, lambda name: output.csv(name, builders[name]()), builders
        )

    def _tables(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            REASONS_BY_COUNTRY_TABLE: self._reasons_by_country,
            REASONS_TABLE: partial(
                dismissals.pareto,
                self.dismissals,
                self.scope,
                self.config.layout.pareto_reasons,
            ),
            FUNNEL_TABLE: partial(kpis.funnel, self.counts, self.scope),
        } | {f"kpi_{name}": partial(self._grouping, name) for name in kpis.GROUPINGS}

    def _filled(self, with_zeros: bool) -> set[str]:
        """Return the names of the non-empty tables, using one query to avoid computing each table twice."""
        kpi_rows = (
            self.groupings
            if with_zeros
            else self.groupings.filter("total_suggestions > 0")
        )
        reason_tables = self.dismissals.select(
            F.when(F.col("country").isNull(), REASONS_TABLE).otherwise(
                REASONS_BY_COUNTRY_TABLE
            )
        )
        names = {
            name
            for (name,) in kpi_rows.selectExpr("'kpi_' || kpi_table")
            .union(reason_tables)
            .distinct()
            .collect()
        }
        implied_tables = {
            "kpi_overall": FUNNEL_TABLE,
            REASONS_BY_COUNTRY_TABLE: REASONS_TABLE,
        }
        return names | {implied_tables[name] for name in names & implied_tables.keys()}

    def _grouping(self, name: str) -> DataFrame:
        kpi_rows = self.groupings.filter(f"kpi_table = '{name}'")
        return kpi_rows.selectExpr(*self.scope, *kpis.GROUPINGS[name], *kpis.MEASURES)

    def _reasons_by_country(self) -> DataFrame:
        keys = [*self.scope, "country"]
        shares = dismissals.compute_shares_from_counts(
            self.dismissals.dropna(subset=keys), *keys
        )
        return shares.sortWithinPartitions(*keys, F.desc("dismissals"), "reason_clean")


def save_kpis(clean: DataFrame, output: Output, config: Config = Config()) -> DataFrame:
    """Write the eleven KPI tables, skipping empty ones, and return the eight groupings as one DataFrame."""
    results = Results(clean, config)
    results.save(output, with_anomalies=False, with_zeros=True)
    return results.groupings


def save_anomalies(
    counts: DataFrame, output: Output, config: Config = Config()
) -> DataFrame:
    """Apply the configured anomaly rules to materialized counts, write any findings, and return them."""
    findings = checkpoint(anomalies.findings(counts, config.anomalies))
    severity_counts = Counter(
        dict(findings.coalesce(1).groupBy("severity").count().collect())
    )
    log.info(
        "Anomalies: %d critical, %d warning",
        severity_counts["critical"],
        severity_counts["warning"],
    )
    return output.result(ANOMALIES_TABLE, findings, is_empty=not severity_counts)
