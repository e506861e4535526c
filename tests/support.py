"""Test helpers for building small DataFrames and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heedwise.operators.cleaning import clean_suggestions
from heedwise.operators.kpis import COUNT_COLUMNS, DIMENSIONS
from heedwise.schemas import REPLIES_SCHEMA, SNAPSHOTS_SCHEMA, build_string_ddl_schema

Record = Mapping[str, Any]

TYPE_MAP_SCHEMA = "line_no bigint, metric_sk string, suggestion_type string"
TYPE_MAP = [
    (1, "CALL", "Schedule a Call"),
    (2, "MAIL", "Send a VAE"),
    (3, "INFO", "Insight"),
]

ACCEPTED = {"actioned_vod__c": "1"}
DISMISSED = {"dismissed_vod__c": "1"}


def make_arrow_table(schema: str, rows: Iterable[Record | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Record | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Record | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def make_snapshot_row(guid: str | None, **changes: Any) -> dict[str, Any]:
    """Build a snapshot row that defaults to an actionable suggestion with no response."""
    return {
        "guid": guid,
        "sugg_posted_date": "2025-01-05",
        "metric_group_sk": "CALL",
        "prod_name": "GB_ALPHA",
        "sugg_name": "Visit",
        "generated_date": date(2025, 1, 6),
        "source_file": "export",
    } | changes


def add_row_numbers(rows: Iterable[Record], start: int = 1) -> list[Record]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows, start)]


def snapshots(spark: SparkSession, *rows: Record) -> DataFrame:
    """Build a snapshots DataFrame with rows numbered in argument order."""
    return table(spark, SNAPSHOTS_SCHEMA, add_row_numbers(rows))


def type_map(spark: SparkSession) -> DataFrame:
    return table(spark, TYPE_MAP_SCHEMA, TYPE_MAP)


def make_clean_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return clean_suggestions(snapshots(spark, *rows), type_map(spark))


def make_counts_row(
    accepted: int = 0, dismissed: int = 0, ignored: int = 0, **dimensions: str | None
) -> Record:
    """Build one row of a KPI counts table."""
    adhered = accepted + dismissed
    measures = dict(
        zip(
            COUNT_COLUMNS,
            (adhered + ignored, accepted, dismissed, adhered, accepted, ignored),
            strict=True,
        )
    )
    return (
        {"country": "GB", "medicine": "ALPHA", "month": "2025-01", "usecase": "Visit"}
        | dimensions
        | measures
    )


def counts(spark: SparkSession, *rows: Record) -> DataFrame:
    key_schema = build_string_ddl_schema([*DIMENSIONS, "rep_id", "hcp_id"])
    return table(
        spark,
        ", ".join([key_schema, *(f"{name} bigint" for name in COUNT_COLUMNS)]),
        rows,
    )


def make_reply_log_df(
    spark: SparkSession, kind: str, texts: Iterable[str | None], **common_fields: Any
) -> DataFrame:
    """Build a reply log of one kind, using each text's index as its ID and duplicating every row."""
    rows = [
        {"reply_id": index, "reply_kind": kind, "reply_text": text} | common_fields
        for index, text in enumerate(texts)
    ]
    return table(spark, REPLIES_SCHEMA, rows * 2)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression on the ``value`` column and return one result per input value."""
    return collect_first_column(
        table(spark, f"value {data_type}", [(value,) for value in values]).select(
            expression
        )
    )


def collect_first_column(df: DataFrame) -> list:
    return [row[0] for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(_normalize_value, selected_df.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    actual_rows, expected_rows = (
        (
            collect_sorted_tuples(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(_normalize_value, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, Any]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0,)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


@contextmanager
def stages_per_job(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list filled on exit with the stage count of each job the block ran. A shuffle gives a count above 1."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stage_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_counts.extend(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group_id)
    )
