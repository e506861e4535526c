import hashlib

import numpy as np
import pytest

from heedwise.llm import queries, store
from heedwise.llm.permutation import FeistelPermutation
from heedwise.llm.token_shards import (
    Manifest,
    iterate_sequences,
    read_sequences,
    write_training_order,
)
from tests.llm.support import (
    make_documents_df,
    make_keyed_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import settings, collect_sorted_tuples

ROWS = [
    (None, "no id"),
    (-5, None),
    (1, ""),
    (2, "twice"),
    (2, "twice"),
    (3, generate_text(3000, "long")),
    *((doc_id, generate_text(doc_id % 17, doc_id)) for doc_id in range(10, 200)),
]
LAYOUT = {"sequence_length": 64, "sequences_per_shard": 10}


def read_token_stream(shard_dir):
    """Return all stored token IDs in their original, unshuffled order."""
    manifest = Manifest.of(str(shard_dir))
    sequences = np.array(list(iterate_sequences(str(shard_dir))))
    slots = FeistelPermutation(manifest.sequences, manifest.key).forward(
        np.arange(manifest.sequences)
    )
    return sequences[slots].ravel().tolist()


def build_padded_token_stream(texts, encoder, sequence_length):
    ids = [
        token
        for text in texts
        for token in [*encoder.encode_ordinary(text or ""), encoder.n_vocab]
    ]
    return ids + [encoder.n_vocab] * (-len(ids) % sequence_length)


def read_shards(shard_dir):
    return {path.name: path.read_bytes() for path in sorted(shard_dir.glob("shard-*"))}


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    docs_df = with_extra_columns(
        make_keyed_documents_df(spark, ROWS), "slot", "offset", "tokens", "file"
    )
    write_training_order(docs_df, tokenizer, str(shard_dir), "key", **LAYOUT)
    return shard_dir


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_invertible_for_any_size(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_permutations_are_uncorrelated_with_input_and_across_keys():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(10**13, key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_shards_contain_every_token_exactly_once(folder, library):
    assert read_token_stream(folder) == build_padded_token_stream(
        [text for _, text in ROWS], library, 64
    )
    *full_shard_sizes, last_shard_size = map(len, read_shards(folder).values())
    assert set(full_shard_sizes) == {10 * 64 * 2} and last_shard_size % (64 * 2) == 0


def test_index_maps_every_slot_to_its_shard_offset(spark, folder):
    shards = read_shards(folder)
    index_rows = spark.read.parquet(str(folder / "index")).orderBy("slot").collect()
    sequence_ids = [row.sequence_id for row in index_rows]
    assert (
        [row.slot for row in index_rows]
        == sorted(sequence_ids)
        == list(range(len(index_rows)))
        != sequence_ids
    )
    assert sum(row.n_tokens for row in index_rows) == Manifest.of(str(folder)).tokens
    for row in index_rows:
        assert (
            hashlib.sha256(shards[row.shard][row.byte_offset :][:128]).hexdigest()
            == row.tokens_sha256
        )


@pytest.mark.parametrize("start", [0, 13, 20, 10**6])
def test_reading_resumes_at_any_slot(spark, folder, start):
    expected = list(
        enumerate(sequence.tobytes() for sequence in iterate_sequences(str(folder)))
    )[start:]
    assert [
        sequence.tobytes() for sequence in iterate_sequences(str(folder), start)
    ] == [data for _, data in expected]
    assert collect_sorted_tuples(read_sequences(spark, str(folder), start)) == expected


def test_shards_are_independent_of_input_order_and_partitioning(
    spark, tokenizer, folder, tmp_path
):
    docs_df = make_keyed_documents_df(spark, ROWS[::-1]).repartition(5)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        write_training_order(docs_df, tokenizer, tmp_path.as_uri(), "key", **LAYOUT)
    assert read_shards(tmp_path) == read_shards(folder)


def test_rejects_directory_with_existing_output(spark, tokenizer, folder):
    with pytest.raises(FileExistsError):
        write_training_order(
            make_documents_df(spark, ["more"]), tokenizer, str(folder), "key"
        )


def test_shard_writes_are_atomic_and_retryable(tmp_path):
    with pytest.raises(InterruptedError), store.open_output(
        f"{tmp_path}/shard-0"
    ) as output:
        output.write(b"half")
        raise InterruptedError
    assert read_shards(tmp_path) == {}
    for _ in range(2):
        with store.open_output(f"{tmp_path}/shard-0") as output:
            output.write(b"whole")
    assert read_shards(tmp_path) == {"shard-0": b"whole"}


def test_sample_documents_can_be_reconstructed_from_shards(
    spark, data_dir, library, tmp_path
):
    index_df = queries.training_order(spark, str(data_dir), str(tmp_path))
    docs = sorted(
        read_sample_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    manifest = Manifest.of(str(tmp_path))
    assert read_token_stream(tmp_path) == build_padded_token_stream(
        [doc["text"] for doc in docs], library, manifest.sequence_length
    )
    assert index_df.count() == manifest.sequences
