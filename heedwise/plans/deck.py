"""Datasets for each market's slide deck. Rendering the slides is left to the presentation tool."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import Config
from heedwise.operators import (
    anomalies,
    callouts,
    dismissals,
    kpis,
    reach,
    scorecards,
    usecases,
)
from heedwise.operators.markets import MARKET_SCOPE, with_market, with_market_names
from heedwise.plans.results import summarize
from heedwise.plans.runs import Run
from heedwise.session import run_concurrently
from heedwise.workspace import checkpoint

# The cover and objective slides precede the first data slide.
TITLE_SLIDES = 2

# Maps each data slide to its dataset, in deck order. There is one use-case slide per page.
SLIDES = {
    "executive_view": "team_coverage",
    "adherence": "brand_ranking",
    "dismissal_reasons": "top_reasons",
    "heatmap": "heatmap",
    "usecases": "scorecard",
    "anomalies": "top_anomalies",
}

# Maps each report figure to its dataset, its slide, and the source columns for brand, item, detail and value.
FIGURES = {
    "customer_reach": (
        "customer_reach",
        "executive_view",
        None,
        "customer_type",
        None,
        "customers",
    ),
    "team_coverage": (
        "team_coverage",
        "executive_view",
        "medicine",
        "salesforce_sk",
        "customer_type",
        "reps",
    ),
    "brand_ranking": (
        "brand_ranking",
        "adherence",
        "medicine",
        None,
        None,
        "adherence_rate",
    ),
    "top_reasons": ("top_reasons", "dismissal_reasons", None, "reason", None, "pct"),
    "acceptance_heatmap": (
        "heatmap",
        "heatmap",
        "medicine",
        "usecase",
        None,
        "acceptance_rate_total",
    ),
    "usecase_scorecard": (
        "scorecard",
        "usecases",
        "medicine",
        "usecase",
        None,
        "total_suggestions",
    ),
    "threshold_callouts": (
        "callouts",
        "usecases",
        "medicine",
        "usecase",
        "label",
        "total_suggestions",
    ),
    "top_anomalies": ("top_anomalies", "anomalies", None, "position", "details", None),
}
_FIGURE_COLUMNS = {
    "medicine": "string",
    "item": "string",
    "detail": "string",
    "value": "double",
}
_PAGE_KEYS = ("brand_rank", "page_no")


def save_deck_datasets(
    run: Run, market_names: DataFrame, config: Config = Config()
) -> dict[str, DataFrame]:
    """Write each dataset for a saved run's markets to ``deck/<name>``, and return the datasets as read back."""
    output = run.output
    scope = run.scope
    clean = run.clean
    layout = config.layout
    counts, answered_dismissals = summarize(clean, config)
    per_market = with_market(counts)
    by_usecase = checkpoint(usecases.usecase_kpis(counts))

    def build_covers() -> DataFrame:
        labels = {
            "period": scope.label("period_label"),
            "period_long": scope.label("period_long"),
        }
        return with_market_names(
            kpis.kpi_table(per_market, "market"), market_names
        ).withColumns(labels)

    def get_top_anomalies() -> DataFrame:
        findings = anomalies.findings(per_market, config.anomalies, MARKET_SCOPE)
        return anomalies.get_top_findings(findings, MARKET_SCOPE, layout)

    builders = {
        "customer_reach": lambda: reach.compute_reach_by_customer_type(clean),
        "team_coverage": lambda: reach.get_top_teams(clean, layout),
        "top_anomalies": get_top_anomalies,
        "covers": build_covers,
        "brand_ranking": lambda: scorecards.rank_brands(counts),
        "top_reasons": lambda: dismissals.charted_reasons(
            with_market(answered_dismissals), MARKET_SCOPE, layout
        ),
        "heatmap": lambda: scorecards.build_heatmap(by_usecase, layout),
        "scorecard": lambda: scorecards.build_scorecard(by_usecase, layout),
        "callouts": lambda: callouts.callouts(
            by_usecase, config.usecases, layout
        ).filter("shown"),
    }

    def save_dataset(name: str) -> DataFrame:
        return output.parquet(f"deck/{name}", scope.own_rows(builders[name]()))

    saved = run_concurrently(output.spark, save_dataset, builders)
    derived = {
        "heatmap_matrix": scorecards.pivot_heatmap(saved["heatmap"], layout),
        "outline": _build_outline(saved),
    }
    return saved | run_concurrently(
        output.spark,
        lambda name: output.parquet(f"deck/{name}", derived[name]),
        derived,
    )


def build_figures_table(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all figures from the saved decks into one long-format table with deck labels and slide numbers."""
    brand_ranks = (
        datasets["scorecard"].select("market", "medicine", "brand_rank").distinct()
    )
    datasets = {
        **datasets,
        "callouts": datasets["callouts"].join(brand_ranks, ["market", "medicine"]),
    }
    parts = []
    for name, (dataset, slide, *source_columns) in FIGURES.items():
        page_exprs = (
            _PAGE_KEYS if slide == "usecases" else (f"0 AS {key}" for key in _PAGE_KEYS)
        )
        casts = (
            f"{dtype}({source or 'NULL'}) AS {alias}"
            for source, (alias, dtype) in zip(source_columns, _FIGURE_COLUMNS.items())
        )
        parts.append(
            datasets[dataset].selectExpr(
                "market",
                f"'{slide}' AS slide",
                *page_exprs,
                f"'{name}' AS dataset",
                *casts,
            )
        )
    covers = datasets["covers"].selectExpr(
        "market", "market_label", "period AS period_label", "period_long"
    )
    return (
        reduce(DataFrame.union, parts)
        .join(
            datasets["outline"].fillna(0, list(_PAGE_KEYS)),
            ["market", "slide", *_PAGE_KEYS],
        )
        .join(covers, "market")
        .select(
            "market_label",
            "period_label",
            "period_long",
            "slide_no",
            "dataset",
            *_FIGURE_COLUMNS,
        )
    )


def _build_outline(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per market and data slide, with a consecutive slide number and the slide's row count."""
    parts = []
    for position, (slide, name) in enumerate(SLIDES.items()):
        slide_exprs = ("market", f"{position} AS place", f"'{slide}' AS slide")
        if slide == "usecases":
            label = "if(page_no > 1, medicine || ' (cont.)', medicine) AS label"
            parts.append(
                datasets[name].selectExpr(
                    *slide_exprs, "1L AS rows", *_PAGE_KEYS, label
                )
            )
        else:
            parts.append(datasets[name].selectExpr(*slide_exprs, "1L AS rows"))
            parts.append(datasets["covers"].selectExpr(*slide_exprs, "0L AS rows"))
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    slide_no = (
        F.row_number().over(Window.partitionBy("market").orderBy("place", *_PAGE_KEYS))
        + TITLE_SLIDES
    )
    slides = combined.groupBy("market", "place", *_PAGE_KEYS, "slide", "label").agg(
        F.sum("rows").alias("data_rows")
    )
    return slides.select(
        "market", slide_no.alias("slide_no"), "slide", "label", "data_rows", *_PAGE_KEYS
    )
