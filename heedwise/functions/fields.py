"""Parse and normalize the coded and free-text fields of a suggestion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heedwise.functions.reuse import built_once
from heedwise.functions.text import empty_to_null, strip

ORGANISATION = "HCO"
PROFESSIONAL = "HCP"


@built_once
def product_parts(name: str) -> tuple[Column, Column]:
    """Split ``<country>_<medicine>`` into country and medicine. The medicine is null if there is no underscore."""
    product = F.col(name)
    underscore_pos = F.instr(product, "_")
    return F.substring_index(product, "_", 1), F.when(
        underscore_pos > 0, F.substr(product, underscore_pos + 1)
    )


@built_once
def dismissal_reason(name: str) -> Column:
    """Strip the numeric prefix, which varies by market, and trailing periods from an answer like ``3. Too soon.``."""
    without_prefix = strip(F.regexp_replace(name, r"\A\p{Nd}++\.", ""))
    return empty_to_null(F.rtrim(without_prefix, F.lit(".")))


def is_missing_reason(reason: Column) -> Column:
    """Check whether a reason has no letters or is only a null placeholder such as ``nan`` or ``n/a``."""
    return reason.rlike(r"(?i)\A\P{L}*+(?:(?:none|nan|n/a|null)\P{L}*+)?\z")


@built_once
def usecase(name: str, families: tuple[str, ...]) -> Column:
    """Map a use case name to the first matching prefix in ``families``, falling back to the name itself."""
    usecase_name = F.col(name)
    return F.coalesce(
        *(F.when(usecase_name.startswith(family), family) for family in families),
        usecase_name
    )


def customer_type(name: str = "hcp_id") -> Column:
    """Classify a customer as an organisation if its id ends in ``HCO``, otherwise as a professional."""
    return F.when(F.col(name).endswith(ORGANISATION), ORGANISATION).otherwise(
        PROFESSIONAL
    )
