"""Clean raw snapshots into a table with the latest record for each actionable suggestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.config import Cleaning
from heedwise.functions.fields import dismissal_reason, product_parts
from heedwise.functions.numbers import parse_flag
from heedwise.functions.reuse import built_once
from heedwise.functions.text import strip
from heedwise.operators.dedup import (
    LAST_STATUS_COLUMN,
    get_existing_columns,
    deduplicate_snapshots,
    with_parsed_dates,
)
from heedwise.operators.type_map import is_actionable, with_suggestion_type
from heedwise.schemas import DISMISSAL_ANSWER_COLUMN


def clean_suggestions(
    snapshots: DataFrame, type_map: DataFrame | None, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Build the clean table with a single shuffle. Unknown columns pass through.

    Types are looked up after deduplication: filtering first would keep a stale snapshot of a
    suggestion that is no longer actionable. Without a type map every suggestion is kept.
    """
    latest = deduplicate_snapshots(
        with_parsed_dates(snapshots, cleaning), cleaning
    ).drop(LAST_STATUS_COLUMN)
    return apply_row_cleaning(latest, type_map, cleaning).filter(
        is_counted(type_map, cleaning)
    )


def apply_row_cleaning(
    df: DataFrame, type_map: DataFrame | None, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Apply all row-level cleaning steps except date parsing. No rows are dropped."""
    typed_df = df if type_map is None else with_suggestion_type(df, type_map, cleaning)
    return with_dismissal_reason(
        with_outcomes(with_normalized_text(typed_df, cleaning), cleaning)
    )


def is_counted(type_map: DataFrame | None, cleaning: Cleaning = Cleaning()) -> Column:
    """Return whether an :func:`apply_row_cleaning` row belongs in the clean table if deduplication keeps it."""
    return F.lit(True) if type_map is None else is_actionable(cleaning)


def with_normalized_text(df: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Trim whitespace from the configured columns and split the product into ``country`` and ``medicine``."""
    updates = {
        name: strip(name) for name in get_existing_columns(df, cleaning.stripped)
    }
    if cleaning.product in df.columns:
        updates["country"], updates["medicine"] = product_parts(cleaning.product)
    return df.withColumns(updates)


def with_dismissal_reason(df: DataFrame) -> DataFrame:
    """Add ``dismissal_reason_clean`` if the dismissal answer column is present."""
    if DISMISSAL_ANSWER_COLUMN not in df.columns:
        return df
    return df.withColumn(
        "dismissal_reason_clean", dismissal_reason(DISMISSAL_ANSWER_COLUMN)
    )


def with_outcomes(df: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Parse the raw flags as integers and add the five outcome columns. A missing flag column counts as false."""
    dtypes = dict(df.dtypes)
    flags = tuple(get_existing_columns(df, cleaning.flags))
    parsed_flags = {
        name: parse_flag(name, is_text=dtypes[name] == "string") for name in flags
    }
    return df.withColumns(parsed_flags).withColumns(
        _build_outcome_columns(flags, cleaning)
    )


@built_once
def _build_outcome_columns(
    flags: tuple[str, ...], cleaning: Cleaning
) -> dict[str, Column]:
    executed, completed, dismissed = (
        F.col(name) == 1 if name in flags else F.lit(False)
        for name in (cleaning.actioned, cleaning.completed, cleaning.dismissed)
    )
    accepted = executed | completed
    adhered = accepted | dismissed
    outcomes = {
        "is_accepted": accepted,
        "is_dismissed": dismissed,
        "is_adhered": adhered,
        "is_executed": executed,
        "is_ignored": ~adhered,
    }
    return {name: outcome.cast("int") for name, outcome in outcomes.items()}
