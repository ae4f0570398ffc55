"""Remove all duplicated passages while hashing only about a quarter of the word positions.

A difference cover is a set of residues modulo a period whose differences produce every residue.
For any two positions, some common offset smaller than the period therefore puts both in the cover.
Anchors are n-grams of ``window - period + 1`` words, hashed only at covered positions, so two
identical windows always contain an identical anchor at the same offset.

Each duplicated anchor is then extended to its context, the span of all windows that contain it:

- If the full context is also duplicated, all of it matches and no further check is needed.
- If the occurrences have different contexts (a fork), the windows around the anchor are compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covercast.llm.tasks import apply_in_slices, slice_batches, store, to_utf8
from covercast.llm.words import Words, mix64, is_run_start

# Surrogate key: a 128-bit hash of a document's id and text, since ids may be null or non-unique.
_DOCUMENT_KEY = ["high", "low"]
_OCCURRENCE_SCHEMA = (
    "position int, key long, context long, repeats boolean, forks boolean"
)
_RESULT_SCHEMA = (
    "struct<text: string, n_words: long, n_removed: long,"
    " removed: array<struct<start: long, end: long>>>"
)
_OCCURRENCE_BATCH_SIZE = 500_000

# Returns the start word index, key and context hash of each occurrence in a slice of documents.
OccurrenceFinder = Callable[
    [Words, pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every sequence of ``window`` consecutive words that occurs more than once.

    Duplicates within a document count, and all occurrences are removed. Windows are compared by
    128-bit hash, without normalization. ``cover`` must be a difference cover modulo ``period``.
    """

    window: int = 35
    period: int = 21
    cover: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self):
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period:
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )
        if self.window < self.period:
            raise ValueError("the window must be at least as long as the period")

    def remove(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``text``, ``n_words``, ``n_removed`` and ``removed`` ranges.

        The output text is the remaining words joined by single spaces. Ranges are zero-based word
        offsets with an exclusive end. Null and empty texts have no words, and no text is truncated.
        Duplicate rows match each other's passages. Ids may be null or non-unique. Other columns
        are ignored, and empty input produces an empty result.
        """
        key_cols = {
            name: F.xxhash64(F.lit(name), "id", "text") for name in _DOCUMENT_KEY
        }
        keyed_docs = (
            docs.select(id_column, to_utf8(text))
            .toDF("id", "text")
            .withColumns(key_cols)
        )
        anchors = _group_duplicate_occurrences(keyed_docs, self._anchors, by=["key"])
        anchors = store(
            anchors.agg(
                _collect_flagged_positions("repeats"),
                _collect_flagged_positions("forks"),
            ),
            "anchors",
        )
        docs_with_forks = _join_marks(
            keyed_docs, anchors.where(F.size("forks") > 0).drop("repeats"), "inner"
        )
        windows = _group_duplicate_occurrences(
            docs_with_forks, self._windows_around_forks, by=["key", "context"]
        )
        windows = store(
            windows.agg(_collect_flagged_positions("repeats").alias("windows")),
            "windows",
        )
        marked_docs = _join_marks(
            keyed_docs, store(_join_marks(anchors, windows, "left"), "matches"), "left"
        )
        result_col = apply_in_slices(
            self._cut, _RESULT_SCHEMA, *map(F.col, ("text", "repeats", "windows"))
        )
        return marked_docs.select("id", result_col.alias("cut")).select(
            F.col("id").alias(id_column), "cut.*"
        )

    def _context(
        self, words: Words, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each anchor's context, clipped to its document."""
        doc_indices = words.owner[anchors]
        starts = np.maximum(anchors - self.period + 1, words.bounds[doc_indices])
        return starts, np.minimum(anchors + self.window, words.bounds[doc_indices + 1])

    def _anchors(self, words: Words, _batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), np.mod(self.cover, self.period))
        starts = words.windows(anchor_length)
        doc_indices = words.owner[starts]
        residues = (starts - words.bounds[doc_indices]) % self.period
        anchors = starts[
            in_cover[residues] & (words.counts >= self.window)[doc_indices]
        ]
        context_starts, context_ends = self._context(words, anchors)
        context_hashes = mix64(
            words.hash_runs(context_starts, context_ends, seed=1),
            anchors - context_starts,
        )
        return (
            anchors,
            words.hash_runs(anchors, anchors + anchor_length),
            context_hashes,
        )

    def _windows_around_forks(
        self, words: Words, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        context_starts, context_ends = self._context(
            words, _to_global_word_indices(words, batch["forks"].to_pylist())
        )
        starts = np.flatnonzero(
            words.covered(context_starts, context_ends - self.window + 1)
        )
        return starts, *(
            words.hash_runs(starts, starts + self.window, seed) for seed in (0, 1)
        )

    def _cut(self, texts: list[bytes], anchors: list, windows: list) -> list[tuple]:
        return [self._cut_one(*document) for document in zip(texts, anchors, windows)]

    def _cut_one(
        self, text: bytes, anchors: list[int] | None, windows: list[int] | None
    ) -> tuple:
        words = text.split()
        matches = [
            (max(pos - self.period + 1, 0), pos + self.window) for pos in anchors or ()
        ]
        matches += [(pos, pos + self.window) for pos in windows or ()]
        kept_words, removed_ranges, cursor = [], [], 0
        for start, end in sorted(matches):
            if start > cursor or not removed_ranges:
                kept_words += words[cursor:start]
                removed_ranges.append({"start": start})
            cursor = removed_ranges[-1]["end"] = min(max(cursor, end), len(words))
        kept_words += words[cursor:]
        return (
            b" ".join(kept_words).decode(errors="replace"),
            len(words),
            len(words) - len(kept_words),
            removed_ranges,
        )


def _group_duplicate_occurrences(
    docs: DataFrame, find: OccurrenceFinder, by: list[str]
) -> GroupedData:
    """Return the occurrences with a duplicate key, grouped by document."""
    schema = StructType(
        [*docs.select(_DOCUMENT_KEY).schema, *StructType.fromDDL(_OCCURRENCE_SCHEMA)]
    )
    occurrences = docs.mapInArrow(partial(_find_occurrences, find), schema)
    window_spec = Window.partitionBy(*by)
    is_duplicate = F.count("*").over(window_spec) > 1
    contexts_differ = F.min("context").over(window_spec) != F.max("context").over(
        window_spec
    )
    repeats = F.col("repeats") | (is_duplicate & ~contexts_differ)
    forks = F.max("forks").over(window_spec) | contexts_differ
    flagged_df = occurrences.withColumns({"repeats": repeats, "forks": forks})
    return flagged_df.where("repeats OR forks").groupBy(_DOCUMENT_KEY)


def _find_occurrences(
    find: OccurrenceFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in slice_batches(batches):
        words = Words(batch["text"].to_pylist())
        starts, keys, context_hashes = find(words, batch)
        doc_indices = words.owner[starts]
        columns = {name: batch[name].take(doc_indices) for name in _DOCUMENT_KEY}
        columns["position"] = (starts - words.bounds[doc_indices]).astype(np.int32)
        buffer.append(
            pa.record_batch(
                columns | {"key": keys, "context": context_hashes.view(np.int64)}
            )
        )
        if sum(map(len, buffer)) >= _OCCURRENCE_BATCH_SIZE:
            yield from _mark_local_duplicates(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield from _mark_local_duplicates(pa.concat_batches(buffer))


def _mark_local_duplicates(occurrences: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Flag duplicates within a batch and salt repeated keys to avoid shuffle skew.

    Only a key's first occurrence must be compared across batches: the rest are either already
    flagged as forks, or share its context and need no separate extension. However frequent a
    passage is, each batch therefore sends at most one row to any post-shuffle group.
    """
    occurrences = occurrences.take(np.argsort(occurrences["key"].to_numpy()))
    keys = occurrences["key"].to_numpy()
    context_hashes = occurrences["context"].to_numpy()
    is_group_start = is_run_start(keys)
    group_ids = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    forks = (
        np.bincount(
            group_ids, context_hashes != context_hashes[group_starts][group_ids]
        )[group_ids]
        > 0
    )
    columns = {name: occurrences[name] for name in occurrences.column_names}
    columns["key"] = mix64(keys, np.arange(len(keys)) - group_starts[group_ids]).view(
        np.int64
    )
    columns |= {
        "repeats": (np.bincount(group_ids)[group_ids] > 1) & ~forks,
        "forks": forks,
    }
    return pa.table(columns).to_batches(max_chunksize=50_000)


def _collect_flagged_positions(flag_col: str) -> Column:
    return F.collect_set(F.when(F.col(flag_col), F.col("position"))).alias(flag_col)


def _join_marks(df: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    key_aliases = {name: f"marked_{name}" for name in _DOCUMENT_KEY}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(marks.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _to_global_word_indices(words: Words, positions: list[list[int]]) -> np.ndarray:
    """Convert per-document word positions to indices into the batch's concatenated words."""
    doc_offsets = np.repeat(words.bounds[:-1], list(map(len, positions)))
    return np.fromiter(chain.from_iterable(positions), np.int64) + doc_offsets
