"""Process all requests from the report form in a single job."""

from contextlib import suppress

from pyspark.sql import DataFrame

from heedwise.config import Period
from heedwise.errors import NoFilesError
from heedwise.operators.periods import build_request_calendar, compute_request_kpis
from heedwise.schemas import LINEAGE_COLUMN_TYPES, build_ddl_schema
from heedwise.sinks.output import Output
from heedwise.sources.inputs import Inputs


def process_requests(inputs: Inputs, output: Output) -> DataFrame:
    """Write one result per request, plus a separate table of rejected requests and their reasons.

    Each request specifies its own period, so the configured period is ignored. Only requested days are read.
    """
    calendar = build_request_calendar(inputs.requests)
    snapshots = _read_snapshots_in_periods(inputs, calendar.covered)
    request_kpis = compute_request_kpis(
        inputs.requests, calendar, snapshots, inputs.type_map, inputs.config.cleaning
    )
    saved = output.parquet(
        "requested_reports", request_kpis.sortWithinPartitions("request_id")
    )
    rejected = saved.filter("status != 'ok'").selectExpr(
        "request_id", "market", "status AS reason"
    )
    output.csv("rejected_requests", rejected)
    return saved


def _read_snapshots_in_periods(inputs: Inputs, periods: list[Period]) -> DataFrame:
    """Read snapshots for the periods. A period without exports is not an error: its requests get ``no_data``."""
    if periods:
        with suppress(NoFilesError):
            return inputs.snapshots_in(periods)
    column_types = (
        dict.fromkeys(inputs.config.cleaning.counted, "string") | LINEAGE_COLUMN_TYPES
    )
    return inputs.spark.createDataFrame([], build_ddl_schema(column_types))
