"""Tokenization with a Hugging Face ``tokenizer.json`` file and a per-word cache."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from heedwise.llm.bpe import find_safe_boundaries, resolve_vocabulary_path
from heedwise.llm.ragged import Ragged

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 64
WORDS_PER_CALL = 500


class LibraryTokenizer:
    """A ``tokenizers`` wrapper matching ``encode(text, add_special_tokens=False)``, without truncation or padding.

    With standard byte-level pre-tokenization, tokens never cross word boundaries, so texts are split into words
    and token ids are cached per word. This is several times faster. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._splits_at_words = _splits_at_words(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._library: tokenizers.Tokenizer | None = None
        self._token_bytes = np.empty(0, int)
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "LibraryTokenizer":
        """Load a tokenizer file, by default from ``$TOKENIZER_DIR``. Executors do not need access to the file."""
        return cls(
            resolve_vocabulary_path(path, DEFAULT_TOKENIZER_FILE).read_text(
                encoding="utf-8"
            )
        )

    def encode_all(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text. The input must not contain nulls."""
        if self._library is None:
            self._load()
        if not self._splits_at_words:
            encoded = (
                self._library.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            return Ragged.of_lists(pa.array(encoded, pa.large_list(pa.int32())))
        data = Ragged.of_bytes(texts)
        is_boundary = find_safe_boundaries(data)
        for token in self._added:
            # Added tokens are matched before pre-tokenization, which also separates them from a preceding space.
            for match in re.finditer(b"(?=%b)" % re.escape(token), data.values):
                is_boundary[max(match.start() - 1, 0) : match.start() + len(token)] = (
                    False
                )
        return data.map_parts(is_boundary, self._encode_words)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_library": None, "_known": {}}

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(self._definition)
        self._library.no_truncation()
        self._library.no_padding()
        # A byte-level vocabulary represents each byte as one character, except in added tokens.
        sizes = {
            token_id: len(token)
            for token, token_id in self._library.get_vocab().items()
        }
        sizes |= {
            self._library.token_to_id(token.decode()): len(token)
            for token in self._added
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def _encode_words(self, distinct_words: Ragged) -> Ragged:
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest cache entries, since frequent words tend to be seen first.
            for _ in range(len(self._known) - MAX_CACHED_WORDS * 3 // 4):
                self._known.popitem()
        words = distinct_words.as_binary().to_numpy(False).tolist()
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._ask([words[i] for i in batch_indices])
            ):
                packed_ids[i] = ids
                if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                    self._known[words[i]] = ids
        data, bounds = Ragged.of_bytes(pa.array(packed_ids, pa.large_binary()))
        return Ragged(data.view(np.int32), bounds // 4)

    def _ask(self, words: list[bytes]) -> list[bytes]:
        """Encode each word as packed int32 token ids, using byte lengths to split the library's flat output."""
        (encoding,) = self._library.encode_batch_fast(
            [list(map(bytes.decode, words))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        ends = (
            self._token_bytes[ids]
            .cumsum()
            .searchsorted(np.cumsum(list(map(len, words))), "right")
        )
        data = ids.tobytes()
        bounds = [0, *(4 * ends).tolist()]
        return [data[start:end] for start, end in zip(bounds, bounds[1:])]


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
