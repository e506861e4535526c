"""CLI command handlers, each of which passes the configured inputs to a job.

A handler's docstring is used as its help text, and its keyword-only arguments define its command-specific options.
"""

from pyspark.sql import DataFrame

from heedwise.errors import ConfigError
from heedwise.operators import (
    audits,
    briefings,
    callouts,
    dedup,
    dismissals,
    kpis,
    routing,
    type_map,
    usecases,
)
from heedwise.operators.contributions import compute_trend_contributions
from heedwise.operators.markets import ALL_MARKETS, resolve_market, with_market
from heedwise.plans import (
    analysis,
    deck,
    generation,
    incremental,
    ingest,
    lake,
    messages,
    requests,
    screening,
    themes,
)
from heedwise.plans.runs import Run, saved_run
from heedwise.sinks.output import Output
from heedwise.sources.inputs import Inputs
from heedwise.streaming import extracts, replies, snapshots
from heedwise.streaming.watch import Watch
from heedwise.workspace import checkpoint


def run_ingest(inputs: Inputs, output: Output) -> None:
    """Clean the snapshots and save the clean table."""
    ingest.ingest(inputs, output)


def run_analysis(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Clean the snapshots, compute KPIs and detect anomalies, for one market or all markets combined."""
    analysis.analyze(inputs, output, country)


def run_each_market(inputs: Inputs, output: Output) -> None:
    """Analyze every market in one run, writing a separate output folder for each."""
    output.csv("market_summaries", analysis.analyze_each_market(inputs, output))


def run_audit(inputs: Inputs, output: Output) -> None:
    """Reconcile raw row counts and report invalid values, unmapped keys and unreachable owners."""
    cleaning = inputs.config.cleaning
    output.csv(
        "ingest_audit", audits.step_counts(inputs.snapshots, inputs.type_map, cleaning)
    )
    output.parquet(
        "quality_issues",
        audits.quality_issues(inputs.snapshots, inputs.type_map, cleaning),
    )
    if inputs.type_map is not None:
        latest_df = dedup.get_latest_snapshots(inputs.snapshots, cleaning)
        output.csv(
            "type_map_coverage",
            type_map.compute_mapping_coverage(latest_df, inputs.type_map, cleaning),
        )
    if inputs.config.paths.owners:
        output.csv(
            "owner_audit", routing.audit(routing.clean_owner_directory(inputs.owners))
        )


def run_requests(inputs: Inputs, output: Output) -> None:
    """Process all report requests, each for its own market and period."""
    requests.process_requests(inputs, output)


def run_report(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Build the report datasets for a country and period by running analyze, then deck."""
    run_analysis(inputs, output, country=country)
    run_deck(inputs, output, country=resolve_market(country))


def run_deck(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Write the slide deck datasets for a saved run."""
    deck.save_deck_datasets(
        saved_run(output, country), inputs.market_names, inputs.config
    )


def run_themes(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Rank the dismissal reasons of a saved run by theme."""
    run = saved_run(output, country)
    answered_df = dismissals.get_answered_dismissals(
        dismissals.with_reason(kpis.to_outcome_counts(run.clean)), "country"
    )
    per_market_df = run.scope.own_rows(with_market(answered_df))
    themes.rank_themes(
        per_market_df, inputs.reason_labels, run.output, inputs.config.themes
    )


def run_explanation(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Break down each trend anomaly of a saved run into brand and use case contributions."""
    run = saved_run(output, country)
    config = inputs.config
    counts_df = checkpoint(
        kpis.roll_up(
            kpis.to_outcome_counts(run.clean, config.usecases), *kpis.DIMENSIONS
        )
    )
    run.output.csv(
        "anomaly_drivers", compute_trend_contributions(counts_df, config.anomalies)
    )


def run_texts(
    inputs: Inputs, output: Output, *, country: str | None, append_to_log: bool
) -> None:
    """Generate the summaries and callout reasons for a saved run."""
    generated_df = generation.generate_market_texts(
        saved_run(output, country), inputs.market_names, inputs.config
    )
    if append_to_log:
        generation.as_log_rows(generated_df).write.mode("append").parquet(
            inputs.config.paths.required("replies")
        )


def run_screening(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Quarantine logged texts that violate a content rule or cite a number that a saved run does not support."""
    run = saved_run(output, country)
    config = inputs.config
    counts_df = _aggregate_counts(inputs, run)
    replies_df = run.scope.own_rows(inputs.replies)
    contexts_df = briefings.contexts(
        counts_df, inputs.market_names, run.scope.label("period_label"), config.usecases
    )
    screening.check_content(
        replies_df, usecases.usecase_kpis(counts_df), run.output, config
    )
    screening.check_figures(
        replies_df, contexts_df, usecases.usecase_kpis(counts_df), run.output, config
    )


def run_callouts(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Join the logged reasons to the callouts of a saved run."""
    run = saved_run(output, country)
    config = inputs.config
    usecase_kpis_df = run.scope.own_rows(
        usecases.usecase_kpis(_aggregate_counts(inputs, run))
    )
    callouts_df = callouts.callouts(usecase_kpis_df, config.usecases, config.layout)
    messages.explain_callouts(
        callouts_df, _get_screened_replies(inputs, run), run.output, config.text_service
    )


def run_cards(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Build the dashboard cards from a saved run and the logged summaries."""
    run = saved_run(output, country)
    counts_df = run.scope.own_rows(with_market(_aggregate_counts(inputs, run)))
    messages.build_dashboard_cards(
        counts_df, _get_screened_replies(inputs, run), run.output
    )


def run_outbox(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Draft the briefing message for each market of a saved run. Nothing is sent."""
    run = saved_run(output, country)
    config = inputs.config
    period = run.scope.label("period_label")
    owners_df = routing.clean_owner_directory(inputs.owners)
    contexts_df = briefings.contexts(
        _aggregate_counts(inputs, run), inputs.market_names, period, config.usecases
    )
    screened_df = _get_screened_replies(inputs, run)
    messages.prepare_outbox(
        contexts_df,
        owners_df,
        screened_df,
        inputs.store_objects,
        run.output,
        config.mail,
    )


def run_publish(inputs: Inputs, output: Output, *, country: str | None) -> None:
    """Publish the clean table partitioned by country, or overwrite a single country's partition."""
    market = resolve_market(country)
    clean_df = ingest.build_clean_table(inputs)
    if market == ALL_MARKETS:
        ingest.publish(clean_df, output)
    else:
        ingest.republish(clean_df, output, market)


def run_merge(inputs: Inputs, output: Output) -> None:
    """Upsert the period's snapshots into the stored latest records and refresh the KPI counts."""
    incremental.merge_snapshots(inputs.snapshots, output, inputs.config.cleaning)
    incremental.refresh_counts(
        inputs.snapshots, inputs.type_map, output, inputs.config.cleaning
    )


def run_stage(inputs: Inputs, output: Output) -> None:
    """Stage the period's lake partitions as a single raw extract."""
    lake.stage(_get_lake_path(inputs), output, inputs.config.period)


def run_compact(inputs: Inputs, output: Output) -> None:
    """Compact the period's lake partitions into fewer, larger files."""
    output.csv(
        "compaction_report",
        lake.compact(_get_lake_path(inputs), output, inputs.config.period),
    )


def stream_clean(inputs: Inputs, output: Output, *, watch: Watch) -> None:
    """Update the clean table as snapshots arrive in a watched folder."""
    snapshots.follow_clean_table(watch, inputs.type_map, output, inputs.config)


def stream_kpis(inputs: Inputs, output: Output, *, watch: Watch) -> None:
    """Update the KPIs per country and month as snapshots arrive in a watched folder."""
    snapshots.follow_monthly_kpis(watch, inputs.type_map, output, inputs.config)


def stream_alerts(inputs: Inputs, output: Output, *, watch: Watch) -> None:
    """Raise and clear alerts as snapshots arrive in a watched folder."""
    snapshots.follow_alerts(watch, inputs.type_map, output, inputs.config)


def stream_extracts(
    inputs: Inputs, output: Output, *, watch: Watch, pattern: str
) -> None:
    """Load text extracts into a raw table as they land."""
    extracts.follow_landed_extracts(watch, output, inputs.config.dialect, pattern)


def stream_replies(_: Inputs, output: Output, *, watch: Watch) -> None:
    """Count usable and failed replies per day as reply logs arrive in a watched folder."""
    replies.follow_reply_health(watch, output)


COMMANDS = {
    "ingest": run_ingest,
    "analyze": run_analysis,
    "analyze-each": run_each_market,
    "audit": run_audit,
    "requests": run_requests,
    "report": run_report,
    "deck": run_deck,
    "themes": run_themes,
    "explain": run_explanation,
    "texts": run_texts,
    "screen": run_screening,
    "callouts": run_callouts,
    "cards": run_cards,
    "outbox": run_outbox,
    "publish": run_publish,
    "merge": run_merge,
    "stage": run_stage,
    "compact": run_compact,
    "stream-clean": stream_clean,
    "stream-kpis": stream_kpis,
    "stream-alerts": stream_alerts,
    "stream-extracts": stream_extracts,
    "stream-replies": stream_replies,
}

# These jobs inherit their period from the saved run they read.
SAVED_RUN_JOBS = (
    run_deck,
    run_themes,
    run_explanation,
    run_texts,
    run_screening,
    run_callouts,
    run_cards,
    run_outbox,
)


def _aggregate_counts(inputs: Inputs, run: Run) -> DataFrame:
    counts_df = kpis.to_outcome_counts(run.clean, inputs.config.usecases)
    return checkpoint(kpis.roll_up(counts_df, "country", "medicine", "usecase"))


def _get_screened_replies(inputs: Inputs, run: Run) -> DataFrame:
    return screening.enforce_quarantine(inputs.replies, run.output)


def _get_lake_path(inputs: Inputs) -> str:
    lake_paths = [
        source.path
        for source in inputs.config.chosen_sources()
        if source.type == "lake"
    ]
    if len(lake_paths) != 1:
        raise ConfigError(
            "This job needs exactly one source of type lake; choose it with --source"
        )
    return lake_paths[0]
