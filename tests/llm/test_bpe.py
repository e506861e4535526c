import hashlib
import os
import random
import struct
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heedwise.llm import bpe, queries
from heedwise.llm.ragged import Ragged
from tests.llm.support import (
    make_keyed_documents_df,
    to_tiktoken_encoding,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import table, collect_sorted_tuples

FRAGMENTS = [
    *(
        "'s",
        "'ll",
        "'",
        "the",
        "ing",
        "A",
        "é",
        "é",
        "ß",
        "中文",
        "🙂",
        "‍",
        "<|endoftext|>",
    ),
    *(" ", "  ", "\n", "\r\n", "\t", "\x00", "\x1c", "\x85", "\xa0", " ", " ", "　"),
    *("0", "123", "½", ".", "!!", "—", "“"),
]
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_bpe_encode(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[pair], i)
        for i, pair in enumerate(map(b"".join, pairwise(parts)))
        if pair in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def ragged_to_lists(ragged):
    return [row.tolist() for row in ragged.rows()]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
def test_token_ids_match_tiktoken(tokenizer, library, texts):
    assert tokenizer.encode_all(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize(
    "rank_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_very_long_pretokens_match_tiktoken(rank_file):
    tokenizer = bpe.Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], rank_file))
    unspaced_texts = [
        generate_text(2000, 1, language).replace(" ", "")
        for language in ("open", "closed", "cyrillic")
    ]
    texts = [
        *unspaced_texts,
        "a" * 5001,
        "=" * 4099,
        " " * 3000 + "x",
        "0123456789" * 500,
        "🙂" * 999,
    ]
    expected = list(map(to_tiktoken_encoding(tokenizer).encode_ordinary, texts))
    assert tokenizer.encode_all(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(10))
def test_joined_encodings_match_encoding_of_concatenated_bytes(seed):
    # Random ranks make a merge at the boundary cascade far into both halves.
    rng = random.Random(seed)
    tokens = rng.sample(
        [bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)],
        40,
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    tokenizer = bpe.Tokenizer(ranks)
    halves = [
        bytes(rng.choices(b"ab", [1, seed + 1], k=rng.randrange(40)))
        for _ in range(200)
    ]
    concatenated = [left + right for left, right in zip(halves[::2], halves[1::2])]
    expected = [reference_bpe_encode(data, ranks) for data in concatenated]

    encoded = [reference_bpe_encode(half, ranks) for half in halves]
    encoded_halves = Ragged(
        np.array(sum(encoded, [])),
        np.array(list(accumulate(map(len, encoded), initial=0))),
    )
    assert ragged_to_lists(tokenizer.join(encoded_halves)) == expected
    assert (
        ragged_to_lists(tokenizer.reduce(Ragged.of_bytes(pa.array(concatenated))))
        == expected
    )


def test_round_trip_handles_edge_case_rows(spark, tokenizer, library):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(200_000, "long", "closed")),
    ]
    docs_df = with_extra_columns(
        make_keyed_documents_df(spark, rows), "token_ids", "decoded", "note"
    )
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    assert (
        collect_sorted_tuples(result_df)
        == collect_sorted_tuples(bpe.round_trip(docs_df, tokenizer))
        == [
            (
                doc_id,
                text,
                tuple(library.encode_ordinary(text or "")),
                (text or "").encode(),
                "note",
            )
            for doc_id, text in rows
        ]
    )


def test_round_trip_uses_single_python_udf(spark, tokenizer, capsys):
    bpe.round_trip(make_keyed_documents_df(spark, [(1, "text")]), tokenizer).explain()
    assert capsys.readouterr().out.count("in_python(") == 1


def test_decode_handles_empty_partial_and_invalid_token_ids(spark, tokenizer, library):
    partial_char_ids = library.encode_ordinary("🙂")[:1]
    id_lists = [None, [], partial_char_ids, [1, None], [-1], [tokenizer.size]]
    decoded_df = bpe.decode(
        table(spark, "place int, token_ids array<int>", enumerate(id_lists)), tokenizer
    )
    expected = [b"", b"", library.decode_bytes(partial_char_ids), None, None, None]
    assert collect_sorted_tuples(decoded_df, "place", "decoded") == list(
        enumerate(expected)
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Tokenizer({b"a": 0})


def test_sample_document_digests_match_tiktoken(spark, data_dir, library):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sorted(map(build_expected_row, read_sample_rows(data_dir, "documents")))
    assert (
        collect_sorted_tuples(queries.token_round_trip(spark, str(data_dir)))
        == expected
    )


def test_pretoken_boundaries_match_tiktoken_for_every_code_point():
    # With this vocabulary, a character merges with the preceding one if and only if both are in the same pretoken.
    merges = [
        prefix + bytes([byte]) for prefix in (b"a", b"1", b"!") for byte in range(256)
    ]
    tokenizer = bpe.Tokenizer(
        SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(merges, 256)}
    )
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    encoding = to_tiktoken_encoding(tokenizer)
    for prefix in "a1!":
        text = prefix.join(["", *characters])
        boundaries = np.flatnonzero(
            bpe._find_pretoken_boundaries(
                Ragged.of_bytes(pa.array([text])), tokenizer._stand_ins
            )
        )
        ids = np.concatenate(
            [
                encoding.encode_to_numpy(text[i : i + 200])
                for i in range(0, len(text), 200)
            ]
        )
        merge_offsets = ((ids > 255) + 1).cumsum()[ids > 255] - 1
        data = np.frombuffer(text.encode(), np.uint8)
        non_ascii_offsets = np.flatnonzero(data >= 0xC0)
        assert (
            np.isin(non_ascii_offsets, boundaries)
            != np.isin(non_ascii_offsets, merge_offsets)
        ).all()


def test_recent_unicode_letters_and_chunked_texts_match_tiktoken(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr("heedwise.llm.ragged.PARTS_AT_ONCE", 7)
    texts = [
        "",
        *(f"{chr(code_point)}'s" for code_point in (0x558, 0x88F, 0x1C89, 0x33478)),
        generate_text(100, "parts"),
        "",
    ]
    assert tokenizer.encode_all(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )
