"""End-to-end analysis from sources to written results: for all markets combined, one market, or each market."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.errors import InputError
from heedwise.operators import kpis
from heedwise.operators.markets import (
    ALL_MARKETS,
    MARKET_SCOPE,
    resolve_market,
    with_market,
)
from heedwise.plans.ingest import INGEST_REPORT, ingest, clean_with_metrics
from heedwise.plans.results import Results
from heedwise.plans.runs import CLEAN_TABLE, Scope, mark_latest, save_scope
from heedwise.sinks.markets import PartitionedMarketOutput, MarketOutput
from heedwise.sinks.output import Output
from heedwise.sources.inputs import Inputs

log = logging.getLogger(__name__)


def analyze(
    inputs: Inputs, output: Output, country: str | None = None
) -> dict[str, DataFrame]:
    """Clean the data, compute KPIs, detect anomalies and write the results; return each output as read back.

    If ``country`` is omitted or ``all``, outputs are written directly to the output folder. Otherwise they
    are written to that market's folder, leaving all other outputs untouched.
    """
    market = resolve_market(country)
    return (
        _analyze_all(inputs, output)
        if market == ALL_MARKETS
        else _analyze_market(inputs, output, market)
    )


def _analyze_all(inputs: Inputs, output: Output) -> dict[str, DataFrame]:
    clean = ingest(inputs, output)
    results = Results(clean, inputs.config)
    _log_summary(results, ALL_MARKETS)
    return {CLEAN_TABLE: clean} | results.save(output)


def _analyze_market(
    inputs: Inputs, output: Output, market: str
) -> dict[str, DataFrame]:
    # Scan a single column to fail fast on a mistyped country. The actual filter runs after deduplication,
    # because a suggestion's market is determined by its latest snapshot.
    market_output = MarketOutput(output, market)
    cleaning = clean_with_metrics(inputs)
    clean = None
    if not inputs.snapshots.filter(
        F.col(inputs.config.cleaning.product).startswith(market)
    ).isEmpty():
        clean = market_output.parquet_if_any(
            CLEAN_TABLE, cleaning.clean.filter(F.col("country") == market)
        )
    if clean is None:
        raise InputError(
            f"There are no actionable suggestions for the country {market}"
        )
    market_output.parquet(INGEST_REPORT, cleaning.report())
    save_scope(market_output, Scope.of(inputs, market))
    mark_latest(output, market)
    results = Results(clean, inputs.config)
    _log_summary(results, market)
    return {CLEAN_TABLE: clean} | results.save(market_output)


def _log_summary(results: Results, market: str) -> None:
    log.info(
        "Run summary for %s: %s",
        market,
        kpis.summarize_run(results.counts).first().asDict(),
    )


def analyze_each_market(inputs: Inputs, output: Output) -> DataFrame:
    """Write each market's outputs as a single-market run would, and return the run summary per market.

    The market is an additional grouping key, so the number of Spark jobs is independent of the market count.
    """
    partitioned_output = PartitionedMarketOutput(output)
    cleaning = clean_with_metrics(inputs)
    saved = partitioned_output.parquet(
        CLEAN_TABLE, with_market(cleaning.clean).filter("market != ''")
    )
    MarketOutput(output, ALL_MARKETS).parquet(INGEST_REPORT, cleaning.report())
    exact_market = F.when(F.col("market") == ALL_MARKETS, ALL_MARKETS).otherwise(
        F.col("country")
    )
    results = Results(
        saved.withColumn("market", exact_market), inputs.config, MARKET_SCOPE
    )
    scope = Scope.of(inputs)
    for (market,) in results.counts.select("market").distinct().collect():
        save_scope(MarketOutput(output, market), replace(scope, market=market))
    mark_latest(output, ALL_MARKETS)
    results.save_each(partitioned_output)
    return kpis.summarize_run(
        kpis.with_zero_row(results.counts).fillna({"market": ALL_MARKETS}), MARKET_SCOPE
    )


def count_output_rows(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each output of :func:`analyze`."""
    tagged = (
        table.selectExpr(f"'{name}' AS output_name", "1L AS rows")
        for name, table in outputs.items()
    )
    zero_rows = (
        outputs[CLEAN_TABLE]
        .sparkSession.range(1)
        .select(F.explode(F.lit(list(outputs))), F.lit(0))
    )
    return (
        reduce(DataFrame.union, [*tagged, zero_rows])
        .groupBy("output_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def union_kpi_groupings(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the eight KPI groupings returned by :func:`analyze` into one table."""
    tables = (
        outputs[f"kpi_{name}"].withColumn("kpi_table", F.lit(name))
        for name in kpis.GROUPINGS
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return combined.selectExpr("kpi_table", *kpis.DIMENSIONS, *kpis.MEASURES)
