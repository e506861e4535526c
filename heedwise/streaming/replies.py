"""Daily health metrics for the text service, computed from its reply stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.functions.generated import reply_status
from heedwise.schemas import REPLIES_SCHEMA
from heedwise.sinks.output import Output
from heedwise.sinks.upserts import VersionedTable
from heedwise.streaming.watch import Watch


def follow_reply_health(watch: Watch, output: Output) -> DataFrame:
    """Maintain counts of usable, missing and failed replies per day and kind, and return the latest totals.

    The state store holds every reply ID seen, without the text, so duplicates are dropped however late they arrive.
    """
    root = output.path("reply_health")
    table = VersionedTable(output.spark, f"{root}/totals")
    status_df = watch.parquet(output.spark, REPLIES_SCHEMA).select(
        "reply_id",
        F.to_date("received_at").alias("day"),
        "reply_kind",
        reply_status(F.col("reply_text")).alias("status"),
    )
    count_cols = (
        F.count_if(F.col("status") == name).alias(f"{name}_replies")
        for name in ("ok", "missing", "error")
    )
    grouped = status_df.dropDuplicates(["reply_id"]).groupBy("day", "reply_kind")
    watch.run(
        grouped.agg(F.count("*").alias("replies"), *count_cols),
        f"{root}/progress",
        lambda daily_df, _: table.commit(daily_df),
        output_mode="complete",
    )
    return table.latest().withColumn(
        "failure_rate", F.expr("(missing_replies + error_replies) / replies")
    )
