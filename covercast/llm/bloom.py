"""Bloom filters that are built across the cluster and probed entirely in the JVM.

All bits for a hash are stored in one 64-bit word, so a probe is a single array lookup.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.llm.tasks import store
from covercast.llm.words import is_run_start
from covercast.operators.joins import fits_in_broadcast, join_dimension

MAX_BYTES = 128 << 20

_BITS_PER_ROW = 16
_BITS_PER_HASH = 5
# The filter is merged per shard and broadcast as one small block of words per row.
_SHARDS = 256
_BLOCK_WORDS = 32


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, allowing false positives but no false negatives."""

    blocks: DataFrame
    words: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        repeated: bool = False,
        max_bytes: int = MAX_BYTES,
    ) -> "BloomFilter":
        """Build a filter of the hashes in ``key``, or only the duplicated ones if ``repeated``.

        Uses two bytes per row, for a false positive rate of about 0.5%. The size is capped at
        ``max_bytes`` (rounded up to 64 KB), beyond which the false positive rate increases.
        """
        size_bytes = min(max(df.count(), 1) * _BITS_PER_ROW // 8, max_bytes)
        shard_words = -(-size_bytes // (8 * _SHARDS * _BLOCK_WORDS)) * _BLOCK_WORDS
        num_words = _SHARDS * shard_words
        blocks_df = (
            df.select(key.alias("key"))
            .select(_word(num_words).alias("word"), _bit_mask().alias("mask"))
            .mapInArrow(
                partial(_build_partial_filters, shard_words),
                "shard long, word array<long>, once array<long>, twice array<long>",
            )
            .repartition("shard")
            .mapInArrow(
                partial(_merge_partial_filters, shard_words, repeated),
                "block long, bits array<long>",
            )
        )
        return cls(store(blocks_df, "bloom"), num_words)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches without a shuffle."""
        word_index, mask = _word(self.words), _bit_mask()
        probed_df = df.select(F.struct("*").alias("row"), key.alias("key")).join(
            F.broadcast(self.blocks),
            F.col("block") == F.floor(word_index / _BLOCK_WORDS),
            "left",
        )
        bits = F.get("bits", (word_index % _BLOCK_WORDS).cast("int"))
        is_hit = bits.bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.where(is_hit).select("row.*"), probed_df.where(~is_hit).select(
            "row.*"
        )


def bloom_left_join(df: DataFrame, dimension_df: DataFrame, key: str) -> DataFrame:
    """Left-join wide rows to a dimension table with one row per key for a subset of their keys.

    If the dimension table is too large to broadcast, a Bloom filter on its join key excludes
    nearly all unmatched rows from the shuffle.
    """
    if fits_in_broadcast(dimension_df):
        return join_dimension(df, dimension_df, key, "left")
    key_hash = F.xxhash64(key)
    candidates_df, unmatched_df = BloomFilter.of(dimension_df, key_hash).split(
        df, key_hash
    )
    joined_df = join_dimension(candidates_df, dimension_df, key, "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _word(num_words: int) -> Column:
    return F.shiftrightunsigned("key", 6 * _BITS_PER_HASH) % num_words


def _bit_mask() -> Column:
    bits = (
        f"shiftleft(1L, int(shiftright(key, {6 * n}) & 63))"
        for n in range(_BITS_PER_HASH)
    )
    return reduce(Column.bitwiseOR, map(F.expr, bits))


def _build_partial_filters(
    shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partial filter for each batch and shard.

    Each holds the updated word indices, with masks of the bits set at least once and at least twice.
    """
    for batch in batches:
        word_indices, masks = (
            column.to_numpy() for column in batch.sort_by("word").columns
        )
        run_starts = np.flatnonzero(is_run_start(word_indices))
        bits = np.unpackbits(masks.view(np.uint8)).reshape(-1, 64)
        bit_counts = np.add.reduceat(bits, run_starts, dtype=np.int32)
        once, twice = (
            np.packbits(bit_counts >= min_count).view(np.int64) for min_count in (1, 2)
        )
        shard_ids, offsets = np.divmod(word_indices[run_starts], shard_words)
        bounds = np.append(np.flatnonzero(is_run_start(shard_ids)), len(shard_ids))
        arrays = [
            pa.ListArray.from_arrays(bounds, values)
            for values in (offsets, once, twice)
        ]
        yield pa.record_batch(
            [shard_ids[bounds[:-1]], *arrays], ["shard", "word", "once", "twice"]
        )


def _merge_partial_filters(
    shard_words: int, repeated: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge each shard's partial filters and yield the nonzero blocks."""
    shards = defaultdict(lambda: np.zeros((2, shard_words), np.int64))
    for batch in batches:
        for shard_id, *arrays in zip(*batch.columns):
            offsets, once, twice = (array.values.to_numpy() for array in arrays)
            seen_bits, repeated_bits = shards[shard_id.as_py()]
            repeated_bits[offsets] |= twice | (seen_bits[offsets] & once)
            seen_bits[offsets] |= once
    for shard_id, (seen_bits, repeated_bits) in shards.items():
        blocks = (repeated_bits if repeated else seen_bits).reshape(-1, _BLOCK_WORDS)
        nonzero_indices = np.flatnonzero(blocks.any(axis=1))
        bits = pa.array(list(blocks[nonzero_indices]), pa.list_(pa.int64()))
        yield pa.record_batch(
            [shard_id * len(blocks) + nonzero_indices, bits], ["block", "bits"]
        )
