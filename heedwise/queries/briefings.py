"""Queries that build market briefings and route them to market owners."""

from pyspark.sql import DataFrame, SparkSession

from heedwise.config import TextService
from heedwise.operators import briefings, routing, usecases
from heedwise.operators.markets import with_market
from heedwise.plans.generation import Client, generate_market_texts
from heedwise.plans.messages import build_dashboard_cards, prepare_outbox
from heedwise.plans.runs import Run, Scope
from heedwise.queries.folder import DataFolder, resolve_output
from heedwise.workspace import checkpoint


def flagged_usecases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's underperforming use cases with the first rule they violate and a low-volume flag."""
    return usecases.get_flagged_usecases(DataFolder(spark, data_dir).usecase_kpis)


def strong_usecases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's use cases with sufficient volume, high acceptance and low friction, best first."""
    return usecases.get_strong_usecases(DataFolder(spark, data_dir).usecase_kpis)


def usecase_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each country's use cases against other countries to distinguish local issues from design flaws."""
    return usecases.compute_peer_benchmark(DataFolder(spark, data_dir).counts)


def briefing_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one nested record of KPIs and use cases per market, and write its narrative request as JSON."""
    contexts = checkpoint(DataFolder(spark, data_dir).contexts)
    requests = contexts.select(
        "market", briefings.build_narrative_request().alias("request_json")
    )
    resolve_output(spark, output_dir).json("narrative_requests", requests)
    return contexts


def briefing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each market's briefing context as plain-text input for summary generation."""
    return DataFolder(spark, data_dir).contexts.select(
        "market", briefings.format_briefing_text().alias("briefing")
    )


def generate_market_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: TextService = TextService(),
    client: Client | None = None,
) -> DataFrame:
    """Generate each market's email, panel, narrative and callout reasons with the model or a rule-based fallback."""
    inputs = DataFolder(spark, data_dir, text_service=service)
    run = Run(resolve_output(spark, output_dir), Scope.of(inputs), inputs.clean)
    return generate_market_texts(run, inputs.market_names, inputs.config, client)


def owner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate codes and unresolved owners in the owner directory, to be fixed before sending messages."""
    return routing.audit(
        routing.clean_owner_directory(DataFolder(spark, data_dir).owners)
    )


def route_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner of each country that has suggestions, or the reason it cannot be routed."""
    inputs = DataFolder(spark, data_dir)
    return routing.build_routes(
        inputs.clean, routing.clean_owner_directory(inputs.owners)
    )


def market_briefing_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each country's briefing message or the reason it is blocked. Drafts are saved but not sent."""
    inputs = DataFolder(spark, data_dir)
    owners = routing.clean_owner_directory(inputs.owners)
    return prepare_outbox(
        inputs.contexts,
        owners,
        inputs.replies,
        inputs.store_objects,
        resolve_output(spark, output_dir),
    )


def dashboard_summary_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each market's dashboard card from its headline KPIs and, if usable, its latest generated summary."""
    inputs = DataFolder(spark, data_dir)
    return build_dashboard_cards(
        with_market(inputs.counts), inputs.replies, resolve_output(spark, output_dir)
    )
