"""Ranking, banding and pagination of each market's brands and use cases for the slide deck."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import Layout
from heedwise.functions.numbers import bucketize, format_percent
from heedwise.operators.groups import top_n_per_group
from heedwise.operators.kpis import HEADLINE_MEASURES, HEADLINE_RATES, kpi_table
from heedwise.operators.markets import with_market

# Dismissal and no-action rates at or below this threshold are displayed as 0%.
NEGLIGIBLE_RATE = 0.01


def rank_brands(counts: DataFrame) -> DataFrame:
    """Rank each market's brands by volume, with adherence broken down into acceptance and dismissal."""
    rank_window = Window.partitionBy("market").orderBy(
        F.desc("total_suggestions"), "medicine"
    )
    return kpi_table(with_market(counts), "market", "medicine").select(
        "market",
        F.row_number().over(rank_window).alias("brand_rank"),
        "medicine",
        "total_suggestions",
        "adherence_rate",
        "adherence_due_to_acceptance",
        "adherence_due_to_dismissal",
        F.expr("accept_count + dismiss_count AS responses"),
    )


def get_top_usecases(usecase_kpis: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Return each market's top use cases by volume, summed across brands."""
    volumes = usecase_kpis.groupBy("market", "usecase").agg(
        F.sum("total_suggestions").alias("total_suggestions"),
        F.count("*").alias("brands"),
    )
    order_by = [F.desc("total_suggestions"), "usecase"]
    ranked = top_n_per_group(
        volumes, ["market"], order_by, layout.heatmap_usecases, "usecase_rank"
    )
    return ranked.select(
        "market", "usecase_rank", "usecase", "total_suggestions", "brands"
    )


def build_heatmap(usecase_kpis: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Build one cell per brand and use case from :func:`get_top_usecases`; pairs with no data are blank.

    ``usecase_kpis`` is read three times.
    """
    brands = usecase_kpis.select("market", "medicine").distinct()
    top_usecases = get_top_usecases(usecase_kpis, layout).select(
        "market", "usecase", "usecase_rank"
    )
    cells = brands.join(top_usecases, "market").join(
        usecase_kpis, ["market", "medicine", "usecase"], "left"
    )
    rate = F.col("acceptance_rate_total")
    return cells.select(
        "market",
        "medicine",
        F.col("usecase_rank").alias("column_no"),
        "usecase",
        rate,
        bucketize(rate, layout.heatmap_bands).alias("band"),
        F.when(rate.isNull(), "").otherwise(format_percent(rate)).alias("label"),
    )


def pivot_heatmap(cells: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Pivot the output of :func:`build_heatmap` to one row per market and brand and one column per use-case rank."""
    ranks = list(range(1, layout.heatmap_usecases + 1))
    pivoted = (
        cells.groupBy("market", "medicine")
        .pivot("column_no", ranks)
        .max("acceptance_rate_total")
    )
    return pivoted.withColumnsRenamed({str(rank): f"usecase_{rank}" for rank in ranks})


def paginate_usecases(usecase_kpis: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Add ``brand_rank``, plus ``usecase_rank`` and ``page_no`` within each brand, all ordered by volume."""
    brand_window = Window.partitionBy("market", "medicine")
    brand_columns = {
        "brand_total": F.sum("total_suggestions").over(brand_window),
        "usecase_rank": F.row_number().over(
            brand_window.orderBy(F.desc("total_suggestions"), "usecase")
        ),
    }
    brand_rank_window = Window.partitionBy("market").orderBy(
        F.desc("brand_total"), "medicine"
    )
    pagination_columns = {
        "brand_rank": F.dense_rank().over(brand_rank_window),
        "page_no": F.ceil(F.col("usecase_rank") / layout.usecases_per_page).cast("int"),
    }
    return (
        usecase_kpis.withColumns(brand_columns)
        .withColumns(pagination_columns)
        .drop("brand_total")
    )


def build_scorecard(usecase_kpis: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Apply :func:`paginate_usecases` and add a colour band and a label for each of the three headline rates."""
    acceptance, dismissal, no_action = map(F.col, HEADLINE_RATES)
    return paginate_usecases(usecase_kpis, layout).select(
        "market",
        "medicine",
        "usecase",
        "brand_rank",
        "usecase_rank",
        "page_no",
        *HEADLINE_MEASURES,
        bucketize(acceptance, layout.acceptance_bands).alias("acceptance_band"),
        bucketize(dismissal, layout.dismissal_bands).alias("dismissal_band"),
        bucketize(no_action, layout.no_action_bands).alias("no_action_band"),
        format_percent(acceptance).alias("acceptance_label"),
        _friction_label(dismissal).alias("dismissal_label"),
        _friction_label(no_action).alias("no_action_label"),
    )


def _friction_label(rate: Column) -> Column:
    return F.when(rate <= NEGLIGIBLE_RATE, "0%").otherwise(format_percent(rate))
