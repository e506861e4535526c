"""Helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.llm.bpe import SPLIT_PATTERN, Tokenizer
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for each synthetic language.
SYLLABLES = {
    "open": "ka ke ki ko ku ta te ti na ni ma mo ra ri ya wa sa so".split(),
    "closed": "sch ung ein ber lich zw pf rz aub grün dt eld chs üh ß".split(),
    "cyrillic": "да не по ст ра ов ни ко ль ше ть вы".split(),
    "greek": "κα το με να ος πα ρι λη ου θε".split(),
}


def words(count: int, seed: object, language: str = "open") -> list[str]:
    rng = random.Random(f"{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object, language: str = "open") -> str:
    return " ".join(words(count, seed, language))


def replace_words(
    original: Sequence[str], positions: Iterable[int], seed: object = ""
) -> list[str]:
    """Return a copy of ``original`` with the words at ``positions`` replaced."""
    positions = set(positions)
    return [
        f"other{seed}x{position}" if position in positions else word
        for position, word in enumerate(original)
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_keyed_documents_df(spark, enumerate(texts))


def make_keyed_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def read_sample_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """Build a tiktoken encoding with the same vocabulary as ``tokenizer``."""
    return tiktoken.Encoding(
        "same",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def make_near_duplicates_with_boilerplate(num_pairs: int) -> list[list[str]]:
    """Generate consecutive near-duplicate pairs whose only shared shingles are in boilerplate common to all texts."""
    boilerplate = [f"passage{position}" for position in range(76)]
    return [
        boilerplate
        + [
            (
                f"pair{doc_id // 2}x{position}"
                if position % 3 == 1
                else f"own{doc_id}x{position}"
            )
            for position in range(24)
        ]
        for doc_id in range(2 * num_pairs)
    ]
