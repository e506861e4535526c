"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes the previous stage's output and the input table directory. All stages except the last
preserve the input schema, including extra columns. Every stage accepts an empty table. Text is never
truncated, so a stage may need up to about twenty times the size of a document in memory.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.llm import bpe, decontamination, language_id, near_duplicates, secret_scan
from heedwise.llm.tables import read_table
from heedwise.workspace import scratch_folder, spill


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    Rows without a ``lang`` are scored like any other. If no row is labelled, only texts without letters are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    return language_id.drop_rejected(docs, language_id.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per duplicate cluster, the one with the smallest id.

    Null and blank texts form a single cluster. Rows with a null id are always kept.
    """
    return near_duplicates.deduplicate_by_class(
        docs, near_duplicates.find_duplicate_classes(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap the ``benchmark`` table. Keeps null and empty texts, and does not deduplicate."""
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the modified texts. No rows are dropped."""
    return secret_scan.redact(docs, length="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to the original text. Null text yields no tokens."""
    return bpe.round_trip(
        docs.select("doc_id", "text"), bpe.Tokenizer.from_file()
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Intermediate files are cleaned up as soon as the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_stack = ExitStack()
    for name, stage in STAGES[:-1]:
        with previous_stack, ExitStack() as current_stack:
            docs = spill(
                stage(spark, docs, sf_dir),
                current_stack.enter_context(scratch_folder(spark, name)),
            )
            previous_stack = current_stack.pop_all()
    with previous_stack:
        return spill(STAGES[-1][1](spark, docs, sf_dir))
