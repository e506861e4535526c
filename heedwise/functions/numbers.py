"""Parse numeric strings, and round, bucketize and format rates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from heedwise.functions.reuse import built_once

_DECIMAL = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# The number of significant digits a double preserves. The pattern matches each excess digit and captures its prefix.
_EXACT_DIGITS = 15
_EXCESS_DIGIT_PATTERN = (
    rf"(?<before>\A[^\d.]*+[0.]*+(?:\d\.?+){{{_EXACT_DIGITS}}}|(?!\A)\G\.?+)\d"
)

# Means and deviations have floating-point error. Values this close to a threshold or rounding tie count as equal to it.
FLOAT_TOLERANCE = 1e-9


def parse_number(text: Column, to_be_cut: bool = False) -> Column:
    """Parse a decimal string as a double. Special literals that Spark's cast accepts, such as ``nan``, become null.

    Set ``to_be_cut`` if the result will be truncated to an integer. Digits beyond double precision are then
    zeroed so that the cast cannot round the value up.
    """
    truncated = F.when(
        F.octet_length(text) > _EXACT_DIGITS,
        F.regexp_replace(text, _EXCESS_DIGIT_PATTERN, "${before}0"),
    )
    digits = truncated.otherwise(text) if to_be_cut else text
    return (
        F.when(text == "0", 0.0)
        .when(text == "1", 1.0)
        .when(text.rlike(_DECIMAL), digits.try_cast("double"))
    )


@built_once
def parse_flag(name: str, is_text: bool = True) -> Column:
    """Parse a flag column as an integer, truncating toward zero. Null and invalid values become 0."""
    number = parse_number(F.col(name), to_be_cut=True) if is_text else F.col(name)
    return F.coalesce(number.try_cast("int"), F.lit(0))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double in locale-independent fixed-point notation, rounding its exact binary value half to even."""
    return F.replace(F.format_number(value, decimals), F.lit(","), F.lit(""))


def round_to_thousandths(value: Column) -> Column:
    """Round the exact binary value to three decimal places, half to even."""
    # The double nearest to 0.0005 is slightly above the midpoint, but Java's formatter treats it as a tie.
    return F.when(value == 0.0005, 0.001).otherwise(
        format_fixed_point(value, 3).cast("double")
    )


def round_with_tolerance(value: Column, decimals: int) -> Column:
    """Round half to even, treating scaled values within :data:`FLOAT_TOLERANCE` of a midpoint as ties."""
    scaled = value * 10**decimals
    nearest_half = F.rint(scaled * 2) / 2
    return (
        F.rint(
            F.when(
                F.abs(scaled - nearest_half) <= FLOAT_TOLERANCE, nearest_half
            ).otherwise(scaled)
        )
        / 10**decimals
    )


def format_percent(rate: Column, decimals: int = 0) -> Column:
    """Format a rate as a percentage, such as ``64%`` or ``64.4%``, or ``N/A`` if it is null."""
    return F.coalesce(
        F.concat(format_fixed_point(rate * 100, decimals), F.lit("%")), F.lit("N/A")
    )


def format_percent_value(rate: Column) -> Column:
    """Format a rate as a percentage with no percent sign or trailing ``.0``, such as ``64.4`` or ``50``."""
    return F.regexp_replace(format_fixed_point(rate * 100, 1), r"\.0\z", "")


def format_thousands(count: Column) -> Column:
    """Format a count with thousands separators, such as ``12,408``, or ``N/A`` if it is null."""
    return F.coalesce(F.format_number(count, 0), F.lit("N/A"))


def bucketize(rate: Column, thresholds: Sequence[float]) -> Column:
    """Return a rate's bucket index, the number of thresholds it meets or exceeds. Null if the rate is null."""
    return sum(((rate >= threshold).cast("int") for threshold in thresholds), F.lit(0))
