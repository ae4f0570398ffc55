"""Compute exact counts of all frequent phrases with dynamic itemset counting (Brin et al., 1997).

The corpus is split into shards that are scanned round-robin. Words are counted from the first step.
A longer phrase is counted from the step after both its (n-1)-word prefix and its (n-1)-word suffix
have reached the threshold. One scan therefore counts phrases of several lengths, and each count
stops once it has covered every shard.

Candidates are never materialised. A scan looks up the step at which each n-gram's subphrases
reached the threshold in a fixed-size hash table with one byte per cell. On a collision, the cell
keeps the earliest step. This can start a count early or unnecessarily, but every count still covers
exactly one cycle, so the table size affects only shuffle volume.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.phrase_counters import BLOCK_SCHEMA, Counters, sum_by_bucket
from covercast.llm.tasks import store
from covercast.llm.terms import Terms, group_by_language, make_normalization_table
from covercast.llm.words import Words, mix64
from covercast.sources.scratch import materialize, release_materialized, create_small_df

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = make_normalization_table(b"\t", PHRASE_DELIMITERS)
_NEVER = 255
_CELLS_SCHEMA = "cells array<long>"
# Bytes of input text per bucket, which bounds the number of counters in a bucket.
_BUCKET_BYTES = 4 << 20
# The size of Spark's bitmaps.
_BITSET_BITS = 32_768


@dataclass(frozen=True)
class DynamicPhraseCounter:
    """Finds the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    With more ``shards``, longer phrases start counting sooner, but partial counts are carried over
    more steps. The broadcast table is about the size of the corpus, capped at ``max_table_bytes``.
    """

    min_count: int = 10
    max_words: int = 3
    shards: int = 3
    max_table_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if min(self.min_count, self.max_words, self.shards, self.max_table_bytes) < 1:
            raise ValueError(f"all settings must be at least 1: {self}")
        if self.max_words * self.shards >= _NEVER:
            raise ValueError(f"max_words times shards must be below {_NEVER}: {self}")

    def frequent_phrases(self, docs: DataFrame) -> DataFrame:
        """Return each frequent ``phrase`` with its ``length`` and ``count``, per ``lang``.

        ``docs`` needs ``lang`` and binary ``text``. Phrases are ASCII-lowercased and space-joined.
        Overlapping occurrences all count. The empty phrase (length 0) counts a language's words.
        """
        spark = docs.sparkSession
        shard = F.pmod(F.xxhash64("text"), self.shards).cast("int").alias("shard")
        sharded = docs.select("lang", "text", F.length("text").alias("bytes"), shard)
        corpus = materialize(sharded, "shards", partitionBy="shard", compression="zstd")
        corpus_bytes = corpus.agg(F.sum("bytes")).first()[0] or 1
        threshold_steps = np.full(
            min(corpus_bytes, self.max_table_bytes), _NEVER, np.uint8
        )
        num_buckets = -(-corpus_bytes // _BUCKET_BYTES)
        num_partitions = min(
            num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

        counters = create_small_df(spark, [], BLOCK_SCHEMA)
        step, last_step = 0, self.shards - 1
        table = spark.sparkContext.broadcast(threshold_steps[:1].copy())
        while step <= last_step:
            texts = corpus.where(F.col("shard") == step % self.shards).select(
                "lang", "text"
            )
            merged = (
                texts.mapInArrow(
                    partial(self._scan, table, step, num_buckets), BLOCK_SCHEMA
                )
                .union(counters.drop("cells"))
                .repartitionById(num_partitions, F.col("bucket").cast("int"))
                .sortWithinPartitions("bucket", "lang")
                .mapInArrow(
                    partial(self._add, step, len(threshold_steps)),
                    f"{BLOCK_SCHEMA}, {_CELLS_SCHEMA}",
                )
            )
            previous_counters = counters
            counters = store(merged, "phrase-counts")
            release_materialized(previous_counters)
            cells = _collect_distinct_cells(counters)
            if len(new_cells := cells[threshold_steps[cells] == _NEVER]):
                threshold_steps[new_cells], last_step = step, step + self.shards
                table.destroy()
                table = spark.sparkContext.broadcast(threshold_steps)
            step += 1
        table.destroy()
        schema = "lang string, phrase binary, length long, count long"
        frequent = store(counters.mapInArrow(_unpack_counters, schema), "phrases")
        release_materialized(corpus, counters)
        return frequent

    def _scan(
        self,
        table: Broadcast,
        step: int,
        num_buckets: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield counter blocks for the phrases active at this step, per batch and phrase length."""
        for language, docs in group_by_language(batches):
            terms = Terms(docs["text"].to_pylist(), _NORMALIZATION_TABLE)
            word_ids, vocab = terms.distinct()
            if step < self.shards:
                word_total = Counters(
                    pa.array([b"\n"]), np.zeros(1), np.array([len(word_ids)])
                )
                yield word_total.blocks(language, 0)
            word_hashes = Words(
                [b" ".join(vocab.to_numpy(zero_copy_only=False))]
            ).hashes
            active = self._active(
                table.value, step, language, word_hashes[word_ids], terms.lines
            )
            for length, (starts, hashes, start_steps) in enumerate(active, start=1):
                in_progress = np.flatnonzero(start_steps > step - self.shards)
                unique_indices, counts = _count_distinct_ngrams(
                    word_ids, starts[in_progress], length
                )
                indices = in_progress[unique_indices]
                buckets = (hashes[indices] % num_buckets).astype(
                    np.min_scalar_type(num_buckets)
                )
                order = np.argsort(buckets, kind="stable")
                indices = indices[order]
                counts = counts[order]
                buckets = buckets[order]
                phrases = _format_ngrams(vocab, word_ids, starts[indices], length)
                yield Counters(phrases, start_steps[indices], counts).blocks(
                    language, buckets
                )

    def _active(
        self,
        threshold_steps: np.ndarray,
        step: int,
        language: str,
        word_hashes: np.ndarray,
        segment_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the offsets, hashes and start steps of the activated n-grams of each length."""
        starts = np.arange(len(segment_ids))
        hashes = mix64(word_hashes, _language_seed(language))
        start_steps = np.zeros(len(starts), np.int16)
        has_next = np.append(np.diff(segment_ids) == 0, False)
        yield starts, hashes, start_steps
        for length in range(2, self.max_words + 1):
            # After a hash collision, a cell may hold a step from before this n-gram was activated.
            ready_steps = np.maximum(
                threshold_steps[_hashes_to_cells(hashes, len(threshold_steps))]
                + np.int16(1),
                start_steps,
            )
            start_steps = np.maximum(ready_steps[:-1], ready_steps[1:])
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & has_next[starts[:-1]] & (start_steps <= step)
            )
            starts = starts[extendable]
            start_steps = start_steps[extendable]
            hashes = mix64(word_hashes[starts + length - 1], hashes[extendable])
            yield starts, hashes, start_steps

    def _add(
        self, step: int, table_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge counters and prune those that finish their cycle below the threshold.

        Each block includes the table ``cells`` of its subphrases that are frequent at this step.
        """
        for bucket, language, counters in sum_by_bucket(batches):
            is_frequent = counters.counts >= self.min_count
            retained = counters.where(
                is_frequent | (counters.since > step + 1 - self.shards)
            )
            if len(retained.counts):
                active_frequent = counters.phrases.filter(
                    is_frequent & (counters.since > step - self.shards)
                )
                lengths, hashes = _lengths_and_hashes(active_frequent, language)
                cells = _hashes_to_cells(
                    hashes[(lengths > 0) & (lengths < self.max_words)], table_size
                )
                cells_column = pa.ListArray.from_arrays([0, len(cells)], cells)
                yield retained.blocks(language, bucket).append_column(
                    "cells", cells_column
                )


def _language_seed(language: str) -> int:
    return crc32(language.encode())


def _hashes_to_cells(hashes: np.ndarray, table_size: int) -> np.ndarray:
    return ((hashes >> 32) * table_size >> 32).view(np.int64)


def _lengths_and_hashes(
    phrases: pa.Array, language: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's word count and hash, computed word by word to match the scan."""
    words = Words(phrases.to_numpy(zero_copy_only=False))
    hashes = np.full(len(phrases), _language_seed(language), np.uint64)
    for offset in range(words.counts.max(initial=0)):
        indices = np.flatnonzero(words.counts > offset)
        hashes[indices] = mix64(
            words.hashes[words.bounds[indices] + offset], hashes[indices]
        )
    return words.counts, hashes


def _count_distinct_ngrams(
    word_ids: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index into ``starts`` and a count for each distinct n-gram."""
    ngram_ids = word_ids[starts]
    for offset in range(1, length):
        pairs = pa.array(ngram_ids * len(word_ids) + word_ids[starts + offset])
        ngram_ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
    counts = np.bincount(ngram_ids)
    unique_indices = np.empty(len(counts), np.int64)
    unique_indices[ngram_ids] = np.arange(len(ngram_ids))
    return unique_indices[counts > 0], counts[counts > 0]


def _format_ngrams(
    vocab: pa.Array, word_ids: np.ndarray, starts: np.ndarray, length: int
) -> pa.Array:
    """Format each n-gram as space-separated words with a trailing newline."""
    parts = [
        part for n in range(length) for part in (vocab.take(word_ids[starts + n]), b" ")
    ]
    return pc.binary_join_element_wise(*parts[:-1], b"\n", b"")


def _collect_distinct_cells(counters: DataFrame) -> np.ndarray:
    """Return the distinct ``cells`` of all blocks, collecting them to the driver as bitmaps."""
    bitmaps = (
        counters.select(F.explode("cells").alias("cell"))
        .groupBy(F.expr(f"cell div {_BITSET_BITS}"))
        .agg(F.bitmap_construct_agg(F.col("cell") % _BITSET_BITS))
        .collect()
    )
    cells = [
        index * _BITSET_BITS
        + np.flatnonzero(np.unpackbits(bytearray(bitmap), bitorder="little"))
        for index, bitmap in bitmaps
    ]
    return np.concatenate([np.empty(0, np.int64), *cells])


def _unpack_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, blocks in group_by_language(batches):
        lines, _, counts = Counters.sum_of([blocks])
        phrases = pc.replace_substring(lines, "\n", "")
        lengths = Words(phrases.to_numpy(zero_copy_only=False)).counts
        columns = [pa.repeat(language, len(counts)), phrases, lengths, counts]
        yield pa.record_batch(columns, ["lang", "phrase", "length", "count"])
