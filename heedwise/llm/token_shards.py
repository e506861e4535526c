"""Binary shards of token ids, pre-shuffled into training order.

Documents are concatenated in id order, each followed by an end-of-text token. The stream is split into
fixed-length sequences, and a keyed permutation assigns each one a slot (its position in training order).
A shard is a raw little-endian array of consecutive slots, so a trainer can read sequentially and resume
at any slot by computing its offset. Output depends on the documents, layout and key, but not on partitioning.

Texts are tokenized once and staged as compressed blocks on shared storage. Stream offsets are computed by
sorting only the per-document metadata; the tokens themselves are shuffled just once, by slot.
"""

import hashlib
import json
import secrets
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.llm import store
from heedwise.llm.batches import batch_rows, map_partitions, whole_text
from heedwise.llm.bpe import Tokenizer
from heedwise.llm.permutation import FeistelPermutation
from heedwise.operators.groups import with_running_sum
from heedwise.session import get_shuffle_partitions
from heedwise.workspace import scratch_folder, spill

BLOCK_TEXT_BYTES = 8 * 1024 * 1024

INDEX_SCHEMA = "slot long, sequence_id long, shard string, byte_offset long, n_tokens int, first_doc_id long, tokens_sha256 string"
_BLOCK_KEYS = ("file", "block_start", "block_bytes")
_EXTENT_SCHEMA = "doc_id long, content long, file long, block_start long, block_bytes long, first long, tokens long"
_FRAGMENT_SCHEMA = (
    "slot long, position int, sequence_id long, doc_id long, packed binary"
)


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. It is written last, so a missing manifest indicates incomplete output."""

    key: str
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    tokens: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def address(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, index_in_shard = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", index_in_shard * self.stride

    @classmethod
    def of(cls, folder: str) -> "Manifest":
        with store.open_input(f"{folder}/manifest.json") as source:
            return cls(**json.loads(source.read()))


def write_training_order(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str,
    sequence_length: int = 8192,
    sequences_per_shard: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the shards, ``index`` and ``manifest.json`` to an empty directory and return the index (one row per slot).

    The end-of-text token uses the first id after the vocabulary and also pads the last sequence. A null or
    empty text contributes only that token. Null document ids sort first, ties are broken by content hash, and
    duplicate rows are preserved. Other columns are ignored; empty input produces no shards.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("Sequences and shards cannot be empty")
    folder = store.to_absolute_location(folder)
    store.require_empty_dir(folder)
    dtype = "<u2" if tokenizer.size < 1 << 16 else "<u4"

    with scratch_folder(docs.sparkSession, "tokens") as blocks:
        texts = docs.select(F.col(doc_id).cast("long"), whole_text(text).alias("text"))
        extents = spill(
            map_partitions(
                texts,
                partial(_write_token_blocks, tokenizer, dtype, blocks),
                _EXTENT_SCHEMA,
            )
        )
        total_tokens = extents.agg(F.sum("tokens")).first()[0] or 0
        manifest = Manifest(
            key,
            sequence_length,
            sequences_per_shard,
            dtype,
            tokenizer.size,
            total_tokens,
        )

        with_offsets = with_running_sum(
            extents, "offset", "tokens", ["doc_id", "content", *_BLOCK_KEYS, "first"]
        )
        by_block = _repartition_by_keys(
            with_offsets.select(*_BLOCK_KEYS, "first", "tokens", "offset", "doc_id"),
            *_BLOCK_KEYS,
        )
        fragments = map_partitions(
            by_block.sortWithinPartitions(*_BLOCK_KEYS, "offset"),
            partial(_split_blocks, manifest, blocks),
            _FRAGMENT_SCHEMA,
        )
        by_slot = _partition_by_slot_range(fragments, manifest).sortWithinPartitions(
            "slot", "position"
        )
        index = spill(
            map_partitions(
                by_slot, partial(_write_shards, manifest, folder), INDEX_SCHEMA
            ),
            f"{folder}/index",
        )

    with store.open_output(f"{folder}/manifest.json") as output:
        output.write(json.dumps(asdict(manifest), indent=2).encode())
    return index


def iterate_sequences(
    folder: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the sequences in slots ``[start, stop)`` in order, for use by a trainer without Spark."""
    manifest = Manifest.of(folder)
    addresses = map(manifest.address, range(manifest.sequences)[start:stop])
    for shard, shard_addresses in groupby(addresses, itemgetter(0)):
        offsets = [offset for _, offset in shard_addresses]
        with store.open_input(f"{folder}/{shard}") as source:
            data = source.read_at(len(offsets) * manifest.stride, offsets[0])
        yield from np.frombuffer(data, manifest.dtype).reshape(
            len(offsets), manifest.sequence_length
        )


def read_sequences(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Read the sequences from slot ``start`` onwards as a DataFrame of ``slot`` and ``tokens`` (raw bytes)."""
    folder = store.to_absolute_location(folder)
    manifest = Manifest.of(folder)
    shard_size = manifest.sequences_per_shard

    def read_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
        for (shard,) in shards:
            first_slot = max(start, shard * shard_size)
            for slot, sequence in enumerate(
                iterate_sequences(folder, first_slot, (shard + 1) * shard_size),
                first_slot,
            ):
                yield slot, sequence.tobytes()

    return map_partitions(
        spark.range(start // shard_size, manifest.shards),
        read_shards,
        "slot long, tokens binary",
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count so AQE does not coalesce small but expensive partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _partition_by_slot_range(fragments: DataFrame, manifest: Manifest) -> DataFrame:
    """Partition fragments into equal, shard-aligned slot ranges. Slots are dense, so the bounds need no sampling."""
    num_shards = max(manifest.shards, 1)
    shards_per_task = -(-num_shards // get_shuffle_partitions(fragments.sparkSession))
    partition_id = F.expr(
        f"int(slot DIV {shards_per_task * manifest.sequences_per_shard})"
    )
    return fragments.repartitionById(-(-num_shards // shards_per_task), partition_id)


def _write_token_blocks(
    tokenizer: Tokenizer, dtype: str, blocks: str, docs: Iterable[tuple]
) -> Iterator[tuple]:
    """Tokenize a partition into its own file of compressed blocks and yield the location of each document's tokens."""
    file_id, block_start = secrets.randbits(63), 0
    compressor = zstandard.ZstdCompressor(level=6)
    with store.open_output(f"{blocks}/{file_id}") as output:
        for batch in batch_rows(docs, BLOCK_TEXT_BYTES):
            encoded = tokenizer.encode_all(
                pa.array([text for _, text in batch], pa.large_string())
            )
            bounds = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(dtype), bounds[1:], tokenizer.size
            )
            bounds = (bounds + np.arange(len(bounds))).tolist()
            block_bytes = output.write(compressor.compress(ids))
            for (doc_id, _), doc_start, doc_end in zip(batch, bounds, bounds[1:]):
                content_hash = xxhash.xxh3_64_intdigest(ids[doc_start:doc_end]) >> 1
                yield doc_id, content_hash, file_id, block_start, block_bytes, doc_start, doc_end - doc_start
            block_start += block_bytes


def _split_blocks(
    manifest: Manifest, blocks: str, extents: Iterable[tuple]
) -> Iterator[tuple]:
    """Split blocks at sequence boundaries and stream offset gaps, yielding each fragment with its slot and position."""
    permutation = FeistelPermutation(manifest.sequences, manifest.key)
    compressor = zstandard.ZstdCompressor(level=3)
    seq_len = manifest.sequence_length
    for (file_id, block_start, block_bytes), docs in groupby(
        extents, itemgetter(0, 1, 2)
    ):
        with store.open_input(f"{blocks}/{file_id}") as source:
            ids = np.frombuffer(
                zstandard.decompress(source.read_at(block_bytes, block_start)),
                manifest.dtype,
            )

        fragments, prev_end = [], None
        for *_, doc_start, num_tokens, offset, doc_id in docs:
            bounds = [
                offset,
                *range((offset // seq_len + 1) * seq_len, offset + num_tokens, seq_len),
                offset + num_tokens,
            ]
            for start, end in zip(bounds, bounds[1:]):
                if start != prev_end or start % seq_len == 0:
                    fragments.append((start, doc_id, []))
                fragments[-1][2].append(
                    ids[doc_start + start - offset : doc_start + end - offset]
                )
                prev_end = end

        slots = permutation.forward(
            np.array([start // seq_len for start, _, _ in fragments])
        )
        for slot, (start, doc_id, chunks) in zip(slots.tolist(), fragments):
            yield slot, start % seq_len, start // seq_len, doc_id, compressor.compress(
                b"".join(chunks)
            )


def _write_shards(
    manifest: Manifest, folder: str, fragments: Iterable[tuple]
) -> Iterator[tuple]:
    """Write fragments to shards and yield one index row per slot. Input must be sorted by slot and position."""
    pad_token = np.array(manifest.end_of_text, manifest.dtype).tobytes()
    decompressor = zstandard.ZstdDecompressor()
    for shard, shard_fragments in groupby(
        fragments, lambda fragment: manifest.address(fragment[0])[0]
    ):
        with store.open_output(f"{folder}/{shard}") as output:
            for slot, slot_fragments in groupby(shard_fragments, itemgetter(0)):
                _, _, sequence_ids, doc_ids, compressed = zip(*slot_fragments)
                data = b"".join(map(decompressor.decompress, compressed))
                num_tokens = len(data) // len(pad_token)
                data += pad_token * (manifest.sequence_length - num_tokens)
                output.write(data)
                digest = hashlib.sha256(data).hexdigest()
                yield slot, sequence_ids[0], *manifest.address(
                    slot
                ), num_tokens, doc_ids[0], digest
