"""Detect hallucinated numbers: every figure in generated text must match one in its request, allowing for rounding.

Figures are extracted from replies and requests with the same rule and compared as exact decimals. To avoid comparing
each figure with every fact of its market, values are bucketed by range. Each bucket (``cell``) lists the few facts
that can be nearest to a value in it, and each figure is joined to its bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import UsecaseRules
from heedwise.functions.text import escape_regex
from heedwise.operators.briefings import format_briefing_text
from heedwise.operators.callouts import PAGE_KEYS
from heedwise.operators.joins import salted_join
from heedwise.operators.replies import usable
from heedwise.workspace import spill

# A number with optional thousands separators and decimals, and the suffix that marks a percentage.
FIGURE_PATTERN = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"
_PERCENT_PATTERN = r"(?i: ?%| percent)"

# Maximum number of digits in a fact before and after the decimal point.
_WHOLE_DIGITS, _DECIMALS = 19, 15
_DECIMAL_TYPE = f"decimal({_WHOLE_DIGITS + _DECIMALS + 2}, {_DECIMALS + 1})"

_CELLS_PER_DOUBLING, _LAST_CELL = 4, 160
_ANCHOR_LENGTH = 4


def fact_check_replies(
    replies: DataFrame,
    contexts: DataFrame,
    callouts: DataFrame,
    usecase_kpis: DataFrame,
    rules: UsecaseRules = UsecaseRules(),
) -> DataFrame:
    """Check every figure in the log's usable replies using :func:`with_nearest_facts`.

    A ``reasons`` reply is checked against the callouts shown on its page, and any other reply against its market's
    briefing. A reply without a matching request has no facts.
    """
    page_key = F.when(
        F.col("brand").isNotNull() & F.col("page_no").isNotNull(),
        _topic_key("market", "brand", "page_no"),
    )
    topic = F.when(F.col("reply_kind") == "reasons", page_key).otherwise(
        _topic_key("market")
    )
    texts = (
        usable(replies)
        .select("reply_id", "reply_kind", "market", topic.alias("topic"), "clean_text")
        .distinct()
    )

    names = get_names_with_digits(usecase_kpis)
    briefings = contexts.select(
        _topic_key("market").alias("topic"),
        format_briefing_text(rules).alias("briefing"),
    )
    briefing_facts = extract_figures(briefings, "topic", "briefing", names).select(
        "topic", "is_percent", "value"
    )
    rates = (
        _percent_fact(F.col(rate))
        for rate in ("acceptance_rate", "dismissal_rate", "no_action_rate")
    )
    volume = F.struct(
        F.lit(False).alias("is_percent"),
        F.col("total_suggestions").cast(_DECIMAL_TYPE).alias("value"),
    )
    callout_facts = callouts.filter("shown").select(
        _topic_key(*PAGE_KEYS), F.inline(F.array(volume, *rates))
    )

    checked_figures = with_nearest_facts(
        extract_figures(texts, "reply_id", "clean_text", names),
        briefing_facts.union(callout_facts),
    )
    return checked_figures.select(
        "reply_id",
        "figure_no",
        "reply_kind",
        "market",
        "figure",
        "is_percent",
        "nearest_fact",
        "supported",
    )


def fact_check_answers(replies: DataFrame, usecase_kpis: DataFrame) -> DataFrame:
    """Check figures as :func:`fact_check_replies` does, for replies that include their ``request`` column.

    JSON requests express rates as fractions, which a reply may also report as percentages.
    """
    names = get_names_with_digits(usecase_kpis)
    usable_replies = usable(replies).withColumn("topic", F.col("reply_id"))
    request_facts = extract_figures(
        usable_replies.select("topic", "request"), "topic", "request", names
    )
    fractions = F.regexp_extract_all("request", F.lit(r'_rate":([0-9.E-]+)'))
    percent_facts = usable_replies.select(
        "topic", F.inline(F.transform(fractions, _percent_fact))
    )
    reply_figures = extract_figures(
        usable_replies.select("reply_id", "topic", "clean_text"),
        "reply_id",
        "clean_text",
        names,
    )
    return with_nearest_facts(
        reply_figures,
        request_facts.select("topic", "is_percent", "value").union(percent_facts),
    )


def get_unsupported_figures(checked_figures: DataFrame) -> DataFrame:
    """Return each ``reply_id`` that has unsupported figures, listed in ``invented_figures`` in order of appearance."""
    figure_text = F.concat("figure", F.expr("if(is_percent, '%', '')")).alias("written")
    sorted_figures = F.sort_array(F.collect_list(F.struct("figure_no", figure_text)))[
        "written"
    ]
    return (
        checked_figures.filter("NOT supported")
        .groupBy("reply_id")
        .agg(sorted_figures.alias("invented_figures"))
    )


def get_names_with_digits(usecase_kpis: DataFrame) -> DataFrame:
    """Return each brand or use case ``name`` containing a digit, with a row per possible figure prefix (``anchor``)."""
    names = usecase_kpis.select(
        F.explode(F.array("medicine", "usecase")).alias("name")
    ).distinct()
    prefix_patterns = (
        rf"(?=([0-9][0-9.,]{{{extra_chars}}}))" for extra_chars in range(_ANCHOR_LENGTH)
    )
    anchors = F.array_distinct(
        F.concat(
            *(
                F.regexp_extract_all("name", F.lit(pattern))
                for pattern in prefix_patterns
            )
        )
    )
    return spill(names.withColumn("anchor", F.explode(anchors)))


def extract_figures(
    texts: DataFrame, key: str, text_col: str, names: DataFrame
) -> DataFrame:
    """Explode ``text_col`` into one row per ``figure``, with ``figure_no``, ``is_percent`` and ``value``.

    Skips digits that directly follow a letter or underscore, as in ``Q3``, and digits inside a name from
    :func:`get_names_with_digits`. Signs are ignored. ``key`` must uniquely identify each text.
    """
    texts, passthrough_cols = spill(texts), [
        name for name in texts.columns if name != text_col
    ]
    passages = F.regexp_extract_all(
        text_col, F.lit(rf"\G[^0-9]*+{FIGURE_PATTERN}"), 0
    ).alias("passage")
    units = F.regexp_extract_all(
        text_col, F.lit(rf"{FIGURE_PATTERN}(?=({_PERCENT_PATTERN}|))")
    ).alias("unit")
    numbers = texts.select(
        *passthrough_cols, F.posexplode(F.arrays_zip(passages, units))
    ).select(
        *passthrough_cols,
        "pos",
        F.length("col.passage").alias("advance"),
        F.regexp_extract("col.passage", FIGURE_PATTERN, 0).alias("figure"),
        F.col("col.passage").rlike("[A-Za-z_][0-9]").alias("is_in_word"),
        (F.col("col.unit") != "").alias("is_percent"),
    )

    # Search for a name only in texts with a matching anchor, splitting them at the start of each occurrence.
    anchors = numbers.select(
        key, F.substring("figure", 1, _ANCHOR_LENGTH).alias("anchor")
    )
    candidates = (
        salted_join(anchors, names, ["anchor"], key)
        .select(key, "name")
        .distinct()
        .join(texts, key)
    )
    name_lookahead = F.concat(F.lit("(?="), escape_regex(F.col("name")), F.lit(")"))
    split_texts = candidates.withColumn(
        "parts", F.split(F.concat(F.lit("\n"), text_col), name_lookahead)
    )
    mentions = split_texts.select(
        key, "name", F.posexplode(F.slice("parts", 1, F.size("parts") - 1))
    )
    spans = numbers.unionByName(
        mentions.withColumn("advance", F.length("col")).drop("col"),
        allowMissingColumns=True,
    )

    end_offset = F.sum("advance").over(Window.partitionBy(key, "name").orderBy("pos"))
    position_window = Window.partitionBy(key).orderBy("start")
    return (
        spans.repartition(key)
        .withColumn("start", end_offset - F.ifnull(F.length("figure") - 1, F.lit(0)))
        .withColumn(
            "named_until",
            F.zeroifnull(
                F.max(F.col("start") + F.length("name")).over(position_window)
            ),
        )
        .filter("NOT is_in_word AND start + length(figure) > named_until")
        .select(
            *passthrough_cols,
            F.row_number().over(position_window).alias("figure_no"),
            "figure",
            "is_percent",
        )
        .withColumn("value", _parse_figure(F.col("figure")))
    )


def with_nearest_facts(figures: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the ``nearest_fact`` with the same ``topic`` and ``is_percent``, or null if there is none.

    Ties go to the smaller fact. A figure is ``supported`` if the fact is within half a unit of the figure's last digit.
    """
    group_keys = ["topic", "is_percent"]
    value = F.col("value")
    value_window = Window.partitionBy(*group_keys).orderBy("value")
    bucket_bounds = {
        "first_cell": _value_bucket(
            F.zeroifnull(F.lag("value").over(value_window) + value)
        ),
        "last_cell": _value_bucket(F.lead("value").over(value_window) + value),
    }
    bucketed_facts = facts.withColumns(bucket_bounds).withColumn(
        "cell", F.explode(F.sequence("first_cell", "last_cell"))
    )
    buckets = spill(
        bucketed_facts.groupBy(*group_keys, "cell").agg(
            F.collect_set("value").alias("facts")
        )
    )
    joined = salted_join(
        figures.withColumn("cell", _value_bucket(value + value)),
        buckets,
        [*group_keys, "cell"],
        "reply_id",
        "left",
    )

    distances = F.transform(
        "facts",
        lambda fact: F.struct(F.abs(fact - value).alias("gap"), fact.alias("fact")),
    )
    half_unit = F.concat(
        F.lit("0."),
        F.repeat(F.lit("0"), F.length(_fractional_digits(F.col("figure")))),
        F.lit("5"),
    )
    tolerance = F.substring(half_unit, 1, len("0.") + _DECIMALS + 1).cast(_DECIMAL_TYPE)
    return joined.withColumn("nearest", F.array_min(distances)).select(
        *figures.columns,
        F.col("nearest.fact").cast("string").cast("double").alias("nearest_fact"),
        F.ifnull(F.col("nearest.gap") <= tolerance, F.lit(False)).alias("supported"),
    )


def _topic_key(*keys: str) -> Column:
    return F.to_json(F.array(*(F.col(key).cast("string") for key in keys)))


def _percent_fact(rate: Column) -> Column:
    percentage = rate.try_cast(f"decimal({_DECIMALS + 4}, {_DECIMALS + 2})") * 100
    return F.struct(
        F.lit(True).alias("is_percent"), percentage.cast(_DECIMAL_TYPE).alias("value")
    )


def _fractional_digits(figure: Column) -> Column:
    return F.split_part(figure, F.lit("."), F.lit(2))


def _parse_figure(figure: Column) -> Column:
    """Parse a figure of any length into a decimal that preserves its ordering relative to every fact.

    Excess decimals collapse to one sticky digit that records whether any were non-zero. A figure whose integer part
    is too long is clamped to a value above all facts.
    """
    integer_part = F.ltrim(
        F.replace(F.substring_index(figure, ".", 1), F.lit(",")), F.lit("0")
    )
    fractional_part = F.regexp_replace(
        F.rtrim(_fractional_digits(figure), F.lit("0")),
        rf"(?<=\A.{{{_DECIMALS}}}).+",
        "1",
    )
    normalized = F.when(
        F.length(integer_part) <= _WHOLE_DIGITS,
        F.concat(F.lit("0"), integer_part, F.lit("."), fractional_part),
    )
    return normalized.otherwise(str(10**_WHOLE_DIGITS)).cast(_DECIMAL_TYPE)


def _value_bucket(doubled_value: Column) -> Column:
    """Return a value's log-scale bucket; null maps to the last one. Input is doubled so midpoints need no division."""
    return F.least(
        F.floor(F.log2(doubled_value.cast("double") + 1) * _CELLS_PER_DOUBLING),
        F.lit(_LAST_CELL),
    )
