"""Market assignment and labels. A market is either a single country or all countries combined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.functions.text import render_template

# Cannot collide with a country code, which is the part of the product before the first underscore.
ALL_MARKETS = "ALL_MARKETS"
ALL_MARKETS_NAME = "All markets"

# User inputs (case-insensitive) that mean no country filter.
_NO_COUNTRY = ("", "ALL")

# Pass as an operator's scope to compute results for every market at once.
MARKET_SCOPE = ("market",)


def with_market(df: DataFrame) -> DataFrame:
    """Add ``market``, emitting each row once for ``ALL_MARKETS`` and once for its country if non-null."""
    exploded = df.withColumn(
        "market", F.expr(f"explode(array(country, '{ALL_MARKETS}'))")
    )
    return exploded.filter("market IS NOT NULL")


def resolve_market(country: str | None) -> str:
    """Resolve a job's country argument to a market code."""
    code = (country or "").upper()
    return ALL_MARKETS if code in _NO_COUNTRY else code


def resolve_market_column(country: Column) -> Column:
    """Resolve a country column to market codes, using the same rules as :func:`resolve_market`."""
    code = F.coalesce(F.upper(country), F.lit(""))
    return F.when(code.isin(*_NO_COUNTRY), ALL_MARKETS).otherwise(code)


def with_market_names(df: DataFrame, country_names: DataFrame) -> DataFrame:
    """Add ``market_name``, which falls back to the code, and a ``market_label`` like ``Italy (IT)``."""
    lookup = country_names.select(F.col("country_code").alias("market"), "country_name")
    name = F.coalesce("country_name", "market")
    when_all_markets = F.when(F.col("market") == ALL_MARKETS, ALL_MARKETS_NAME)
    labels = {
        "market_name": when_all_markets.otherwise(name),
        "market_label": when_all_markets.otherwise(
            render_template("{name} ({market})", name=name)
        ),
    }
    return df.join(lookup, "market", "left").withColumns(labels).drop("country_name")
