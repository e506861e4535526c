import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from heedwise.llm import queries
from heedwise.llm.bpe import resolve_vocabulary_path
from heedwise.llm.packing import CapacityTree, PackingConfig, pack, sequences
from heedwise.llm.tokenizer_files import DEFAULT_TOKENIZER_FILE, LibraryTokenizer
from tests.llm.support import (
    make_documents_df,
    make_keyed_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "　",
    "'s",
    "'",
    "a",
    "Word",
    "é",
    "7",
    "!",
    "字",
    "🙂",
    "\x1c",
]
SMALL_PACKING_CONFIG = PackingConfig(
    end_of_document=1, window=50, pad=7, documents_per_group=40
)


@pytest.fixture(scope="module")
def own():
    return LibraryTokenizer.from_file()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_vocabulary_path(None, DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def expected_chunks(rows, encode, window):
    for doc_id, text in rows:
        ids = [*encode(text), 1]
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            yield doc_id, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")), len(
                ids
            ), tuple(chunk)


def get_sequence_lengths(chunks_df, window):
    """Return each sequence's token count, asserting that its chunks are contiguous and fit the window."""
    chunk_lengths = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_tuples(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(chunk_lengths[sequence_id]) <= window - length
        chunk_lengths[sequence_id].append(length)
    return list(map(sum, chunk_lengths.values()))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(own, ids_of, texts):
    assert own.encode_all(pa.array(texts, pa.string())).as_lists().to_pylist() == list(
        map(ids_of, texts)
    )


def test_normalizing_tokenizer_encodes_full_texts():
    path = resolve_vocabulary_path(None, "word_bpe_49k.json")
    texts = ["Two  WORDS, it's", ""]
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        LibraryTokenizer.from_file(path)
        .encode_all(pa.array(texts))
        .as_lists()
        .to_pylist()
        == expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 40))
def test_capacity_tree_matches_linear_best_fit_search(data, window):
    tree, capacities = CapacityTree(window), []
    for length in data.draw(st.lists(st.integers(1, window), max_size=60)):
        best_fit = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        capacities += [window] * (best_fit == window)
        sequence_id, offset = tree.place(length)
        assert capacities[sequence_id] == window - offset == best_fit
        capacities[sequence_id] -= length
    assert tree.opened == len(capacities)


def test_packs_group_by_best_fit_decreasing(spark, own):
    chunks_df = pack(
        make_documents_df(
            spark, [generate_text(seed % 23, seed) for seed in range(40)]
        ),
        own,
        SMALL_PACKING_CONFIG,
    )
    bin_loads = []
    for (length,) in reversed(collect_sorted_tuples(chunks_df, "length")):
        if candidates := [
            load for load in bin_loads if load + length <= SMALL_PACKING_CONFIG.window
        ]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    assert sorted(
        get_sequence_lengths(chunks_df, SMALL_PACKING_CONFIG.window)
    ) == sorted(bin_loads)


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(
    spark, own, ids_of
):
    rows = [(doc_id, generate_text(doc_id % 70, doc_id)) for doc_id in range(150)]
    rows += [
        (None, "no id"),
        (None, None),
        (-1, None),
        (-2, " a" * 49),
        (-3, " a" * 50),
        *[(7, "repeated")] * 30,
    ]
    docs_df = with_extra_columns(
        make_keyed_documents_df(spark, rows),
        "group",
        "length",
        "offset",
        "place",
        "token_ids",
    )
    chunks_df = pack(docs_df.repartition(5), own, SMALL_PACKING_CONFIG)
    assert Counter(row[:6] for row in collect_sorted_tuples(chunks_df)) == Counter(
        expected_chunks(rows, ids_of, SMALL_PACKING_CONFIG.window)
    )
    assert collect_sorted_tuples(chunks_df) == collect_sorted_tuples(
        pack(docs_df.coalesce(1), own, SMALL_PACKING_CONFIG)
    )
    assert collect_sorted_tuples(chunks_df.filter("doc_id = 9")) == [
        row for row in collect_sorted_tuples(chunks_df) if row[0] == 9
    ]
    assert (
        np.mean(get_sequence_lengths(chunks_df, SMALL_PACKING_CONFIG.window))
        > 0.95 * SMALL_PACKING_CONFIG.window
    )
    assert pack(docs_df.limit(0), own, SMALL_PACKING_CONFIG).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two(spark, own, ids_of):
    texts = [" a" * (num_tokens - 1) for num_tokens in (32, 33, 40, 10)]
    sequences_df = sequences(
        pack(make_documents_df(spark, texts), own, SMALL_PACKING_CONFIG),
        SMALL_PACKING_CONFIG,
    )
    expected = [((0,), (32,), 0), ((1,), (33,), 17), ((2, 3), (40, 10), 0)]
    assert (
        collect_sorted_tuples(sequences_df, "doc_ids", "lengths", "padding") == expected
    )
    for doc_ids, token_ids, padding in collect_sorted_tuples(
        sequences_df, "doc_ids", "token_ids", "padding"
    ):
        assert (
            list(token_ids)
            == [token for doc_id in doc_ids for token in (*ids_of(texts[doc_id]), 1)]
            + [7] * padding
        )


def test_documents_can_be_reconstructed_from_sequences(spark, own, ids_of):
    texts = [None, " a" * 49, *(generate_text(seed % 45, seed) for seed in range(90))]
    chunks_df = pack(make_documents_df(spark, texts), own, SMALL_PACKING_CONFIG)
    reconstructed = defaultdict(dict)
    for sequence in sequences(chunks_df, SMALL_PACKING_CONFIG).collect():
        segment_lengths = [*sequence.lengths, sequence.padding]
        assert sequence.position_ids == [
            position
            for segment_length in segment_lengths
            for position in range(segment_length)
        ]
        tokens = iter(sequence.token_ids)
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths, strict=True
        ):
            reconstructed[doc_id].update(zip(range(start, start + length), tokens))
        assert list(tokens) == [SMALL_PACKING_CONFIG.pad] * sequence.padding
    assert reconstructed == {
        doc_id: dict(enumerate([*ids_of(text), 1])) for doc_id, text in enumerate(texts)
    }
    assert sequences(chunks_df.limit(0), SMALL_PACKING_CONFIG).isEmpty()


def test_splits_long_text_into_full_windows(spark, own, ids_of):
    passage = f" {generate_text(1000, 'long')}"
    repeats = 1500
    chunks_df = pack(
        make_documents_df(spark, [passage * repeats]), own, queries.PACKING_CONFIG
    )
    ids = np.append(np.tile(ids_of(passage), repeats), 1).astype("<u4")
    windows = np.split(ids, range(2048, len(ids), 2048))
    starts = accumulate(map(len, windows), initial=0)
    assert collect_sorted_tuples(chunks_df, "start", "ids_crc32") == list(
        zip(starts, map(zlib.crc32, windows))
    )


def test_packs_sample_documents_with_little_padding(spark, data_dir, ids_of):
    chunks_df = queries.packed_documents(spark, str(data_dir)).checkpoint()
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(data_dir, "documents")
    ]
    assert [row[:5] for row in collect_sorted_tuples(chunks_df)] == sorted(
        row[:5] for row in expected_chunks(rows, ids_of, 2048)
    )
    assert np.mean(get_sequence_lengths(chunks_df, 2048)) > 0.995 * 2048
