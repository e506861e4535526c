import random
import re
from itertools import combinations

import pytest

from heedwise.llm import queries
from heedwise.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    find_skipped_items,
)
from tests.llm.support import (
    make_documents_df,
    make_keyed_documents_df,
    generate_text,
    replace_words,
    read_sample_rows,
    with_extra_columns,
    words,
)
from tests.support import table, collect_sorted_tuples

BENCHMARK_WORDS = words(30, "item")


def make_benchmark_df(spark, *texts):
    return table(spark, "item_id long, text string", enumerate(texts))


def has_overlap_brute_force(doc, item):
    """Check for an overlap by comparing every window of the benchmark item at every document offset."""
    window_size = min(len(item), 13)
    min_matches = window_size - (window_size >= 8) - (window_size == 13)
    padded = [None] * 2 + doc + [None] * 2
    return len(item) >= 4 and any(
        sum(
            doc_word == item_word
            for doc_word, item_word in zip(
                padded[offset:], item[start : start + window_size]
            )
        )
        >= min_matches
        for start in range(len(item) - window_size + 1)
        for offset in range(len(padded))
    )


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(filter_cells=1)],
    ids=["roomy filter", "full filter"],
)
def test_overlaps_match_brute_force_search(spark, seeds):
    rng = random.Random(1)
    docs = [rng.choices("ab", k=rng.randrange(40)) for _ in range(60)]
    items = [rng.choices("ab", k=length) for length in range(3, 20)]
    overlaps_df = find_overlaps(
        make_documents_df(spark, map(" ".join, docs)),
        make_benchmark_df(spark, *map(" ".join, items)),
        seeds,
    )
    expected = {
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if has_overlap_brute_force(doc, item)
    }
    assert 50 < len(expected) < 700
    assert set(collect_sorted_tuples(overlaps_df, "doc_id", "item_id")) == expected


def test_tolerates_at_most_two_substitutions_per_window(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(["before", *replace_words(BENCHMARK_WORDS[:13], positions), "after"])
        for positions in substitutions
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, " ".join(BENCHMARK_WORDS[:13])),
    )
    assert collect_sorted_tuples(overlaps_df, "doc_id") == [
        (index,) for index, positions in enumerate(substitutions) if len(positions) == 2
    ]


def test_finds_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    text = (
        generate_text(200_000, "long")
        + "\n“"
        + ",\n".join(BENCHMARK_WORDS).upper()
        + "”"
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, [text]),
        make_benchmark_df(
            spark, generate_text(20, "unused"), " ".join(BENCHMARK_WORDS)
        ),
    )
    assert collect_sorted_tuples(
        overlaps_df, "item_id", "doc_word", "item_word", "words"
    ) == [(1, 200_000, 0, 30)]


def test_finds_short_and_cjk_items_and_reports_skipped_items(spark, caplog):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E78)))
    benchmark_df = make_benchmark_df(
        spark, " ".join(BENCHMARK_WORDS[:7]), cjk_text, "yes or no"
    )
    texts = [
        f"so {' '.join(BENCHMARK_WORDS[:7])} then",
        f"前文{cjk_text[:60]}，字{cjk_text[61:]}后文",
        " ".join(BENCHMARK_WORDS[1:7]),
        "yes or no",
    ]
    overlaps_df = find_overlaps(make_documents_df(spark, texts), benchmark_df)
    assert collect_sorted_tuples(overlaps_df, "doc_id", "item_id", "words") == [
        (0, 0, 7),
        (1, 1, 120),
    ]
    assert (
        collect_sorted_tuples(find_skipped_items(benchmark_df), "item_id") == [(2,)]
        and "1 benchmark items" in caplog.text
    )


def test_rows_with_null_or_duplicate_ids_are_flagged_independently(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    rows = [
        (None, leaked_text),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, leaked_text),
        (3, leaked_text),
        (3, "clean"),
    ]
    docs_df = with_extra_columns(
        make_keyed_documents_df(spark, rows),
        "item_id",
        "text_hash",
        "words",
        "seed",
        "n_items",
    )
    overlaps_df = find_overlaps(
        docs_df,
        with_extra_columns(
            make_benchmark_df(spark, None, "", leaked_text, leaked_text), "doc_id", "at"
        ),
    )
    clean = (False, 0, None, 0)
    flagged = (True, 2, 2, 30)
    assert collect_sorted_tuples(flag_contaminated(docs_df, overlaps_df)) == [
        (None, *clean),
        (None, *flagged),
        (1, *clean),
        (2, *clean),
        (3, *clean),
        (3, *flagged),
        (3, *flagged),
    ]
    decontaminated_df = drop_contaminated(docs_df, overlaps_df)
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_tuples(decontaminated_df, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = make_documents_df(spark, [" ".join(BENCHMARK_WORDS)])
    assert (
        drop_contaminated(
            docs_df, find_overlaps(docs_df, make_benchmark_df(spark))
        ).count()
        == 1
    )


@pytest.mark.parametrize("masks", [("11111111",), ("0111",), ("1" * 14,)])
def test_rejects_masks_that_could_miss_overlaps(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks=masks)


def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    find_overlaps(
        make_documents_df(spark, ["text"]),
        make_benchmark_df(spark, " ".join(BENCHMARK_WORDS)),
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    items = [row["text"] for row in read_sample_rows(data_dir, "benchmark")]
    docs = read_sample_rows(data_dir, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flags_by_id = dict(
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, str(data_dir)),
            "doc_id",
            "contaminated",
        )
    )
    assert len(flags_by_id) == len(docs)
    assert exact_match_ids and all(flags_by_id[doc_id] for doc_id in exact_match_ids)
    assert sum(flags_by_id.values()) < 0.05 * len(docs)
