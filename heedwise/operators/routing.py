"""Validation of the market owner directory and routing of each market's briefing to its recipients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.functions.text import SPACE, pieces, strip
from heedwise.schemas import OWNER_COLUMNS

# The directory's placeholder for an unassigned contact, and the regex for a valid email address.
PLACEHOLDER = "<TBD>"
_EMAIL_PATTERN = rf"\A[^@{SPACE}]+@[^@{SPACE}]+\.[^@{SPACE}]+\z"


def clean_owner_directory(entries: DataFrame) -> DataFrame:
    """Clean the entries and drop those without a country code. Duplicate codes are kept for the audit to report."""
    stripped = entries.withColumns(
        {name: F.ifnull(strip(name), F.lit("")) for name in OWNER_COLUMNS}
    )
    cc_emails = F.when(F.col("cc_emails") == PLACEHOLDER, "").otherwise(
        F.col("cc_emails")
    )
    return stripped.filter("country_code != ''").select(
        "line_no",
        F.upper("country_code").alias("country_code"),
        "owner_name",
        "owner_email",
        pieces(cc_emails, "[;,]").alias("cc"),
        "role",
        F.col("owner_email").rlike(_EMAIL_PATTERN).alias("is_resolved"),
    )


def audit(owners: DataFrame) -> DataFrame:
    """Return the status of each code from :func:`clean_owner_directory`, or one ``empty_directory`` row if empty."""
    fallback = owners.selectExpr(
        "'empty_directory' AS status", "count(*) AS entries", "0L AS resolved_entries"
    )
    return (
        _aggregate_by_country_code(owners)
        .drop("owner")
        .unionByName(fallback.filter("entries = 0"), allowMissingColumns=True)
    )


def with_owner(markets: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the routing ``status`` of each ``market``, and its owner if the directory has exactly one."""
    joined = markets.join(
        _aggregate_by_country_code(owners),
        F.upper(strip("market")) == F.col("country_code"),
        "left",
    )
    return joined.select(
        *markets.columns, F.expr("ifnull(status, 'no_route') AS status"), "owner.*"
    )


def build_routes(clean_df: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the suggestion count, routing status and owner of every country that has suggestions."""
    by_country = clean_df.filter("country IS NOT NULL").groupBy(
        F.col("country").alias("market")
    )
    return with_owner(by_country.agg(F.count("*").alias("suggestions")), owners)


def _aggregate_by_country_code(owners: DataFrame) -> DataFrame:
    owner = F.struct(
        "owner_name", "owner_email", F.array_join("cc", ", ").alias("cc"), "role"
    )
    n_entries = F.count("*")
    n_resolved = F.count_if("is_resolved")
    return owners.groupBy("country_code").agg(
        F.when(n_entries > 1, "duplicate")
        .when(n_resolved == 0, "unresolved")
        .otherwise("resolved")
        .alias("status"),
        n_entries.alias("entries"),
        n_resolved.alias("resolved_entries"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.when(n_entries == 1, F.min(owner)).alias("owner"),
    )
