"""Exact distinct counts of the customers and reps reached by suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.config import Layout
from heedwise.functions.fields import PROFESSIONAL, customer_type
from heedwise.operators.dedup import get_existing_columns
from heedwise.operators.groups import top_n_per_group
from heedwise.operators.kpis import summed
from heedwise.operators.markets import with_market

_REACH_COLUMNS = ("suggestions", "customers", "reps")
_AVERAGE_EXPRS = (
    "if(customers = 0, 0, suggestions DIV customers) AS per_customer",
    "if(reps = 0, 0, suggestions DIV reps) AS per_rep",
)


def compute_reach_by_customer_type(clean_df: DataFrame) -> DataFrame:
    """Compute reach per market and customer type. Only the row for professionals is zero-filled if missing."""
    reach_row = F.struct("customer_type", *_REACH_COLUMNS)
    professional_zero_row = F.struct(
        F.lit(PROFESSIONAL).alias("customer_type"),
        *(F.expr(f"0L AS {name}") for name in _REACH_COLUMNS),
    )
    return (
        _aggregate_reach(_count_contacts(clean_df), "customer_type")
        .select("market", F.inline(F.array(reach_row, professional_zero_row)))
        .groupBy("market", "customer_type")
        .agg(*summed(*_REACH_COLUMNS))
        .selectExpr("*", *_AVERAGE_EXPRS)
    )


def get_top_teams(clean_df: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Return each market's top combinations of sales team, customer type and brand by suggestion count."""
    keys = ("salesforce_sk", "customer_type", "medicine")
    reach = _aggregate_reach(
        _count_contacts(clean_df, "salesforce_sk", "medicine").dropna(
            subset=list(keys)
        ),
        *keys,
    )
    ranked = top_n_per_group(
        reach, ["market"], [F.desc("suggestions"), *keys], layout.teams, "team_rank"
    )
    top_teams = ranked.withColumn(
        "team", F.replace("salesforce_sk", F.lit(layout.team_prefix))
    )
    return top_teams.selectExpr(
        "market",
        "team_rank",
        "salesforce_sk",
        "team",
        "customer_type",
        "medicine",
        *_REACH_COLUMNS,
        *_AVERAGE_EXPRS,
    )


def _count_contacts(clean_df: DataFrame, *keys: str) -> DataFrame:
    """Count suggestions per market, ``keys``, customer and rep. Use ``rep_name`` if there is no ``rep_id`` column."""

    def resolve_column(*names: str) -> str:
        return f"{next(iter(get_existing_columns(clean_df, names)), 'string(NULL)')} AS {names[0]}"

    projected = clean_df.selectExpr(
        *map(resolve_column, ("country", *keys, "hcp_id")),
        resolve_column("rep_id", "rep_name"),
    )
    contact_counts = projected.groupBy(*projected.columns).agg(
        F.count("*").alias("suggestions")
    )
    return with_market(contact_counts).withColumn("customer_type", customer_type())


def _aggregate_reach(contacts: DataFrame, *keys: str) -> DataFrame:
    return contacts.groupBy("market", *keys).agg(
        F.sum("suggestions").alias("suggestions"),
        F.count_distinct("hcp_id").alias("customers"),
        F.count_distinct("rep_id").alias("reps"),
    )
