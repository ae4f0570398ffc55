"""Exact top-k nearest neighbour search by inner product, using histogram-based selection.

Every query is scored against every candidate, but the score matrix is never stored or shuffled.
Each iteration builds equal-width histograms and merges them across tasks to find the bin with each
query's k-th highest score. A query is resolved if that score is the bin's minimum or maximum;
otherwise the next iteration subdivides that range. A final scan filters by the k-th score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.functions import alias_columns
from covercast.functions.numbers import is_finite
from covercast.llm.tasks import share
from covercast.llm.words import is_run_start, expand_group_indices
from covercast.operators.ordering import POSITION, add_row_index
from covercast.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
)

# Approximate number of scores, or candidate vector components, a task holds in memory at once.
_TILE_SIZE = 1 << 20
# Integer sums below this limit are exact in float64, where matrix multiplication is much faster.
_EXACT_FLOAT_LIMIT = 2**52
_MAX_SCORE = 9.2e18
_BIN_SCHEMA = "query long, rank long, bin long, count long, low long, high long"
_MATCH_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null, infinite or NaN."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, is_finite), quantized)


class _QueryBlock(NamedTuple):
    """A block of queries with an upper bound on the absolute value of their scores."""

    ids: np.ndarray
    vectors: np.ndarray
    bound: int


class _ScoreRanges(NamedTuple):
    """Per-query bounds ``[low, high]`` on the k-th score, and its descending ``rank`` within them."""

    low: np.ndarray
    high: np.ndarray
    rank: np.ndarray

    def open(self) -> np.ndarray:
        """Return the indices of the queries whose k-th score is still unresolved."""
        return np.flatnonzero(self.low < self.high)

    def narrow(self, query_idx: np.ndarray, *bin_stats: np.ndarray) -> None:
        """Narrow each query's range to its selected bin, given as low, high, rank and count."""
        low, high, rank, count = bin_stats
        self.low[query_idx] = np.where(rank == 1, high, low)
        self.high[query_idx] = np.where(rank >= count, low, high)
        self.rank[query_idx] = rank


@dataclass(frozen=True)
class HistogramSearch:
    """Finds the top ``k`` candidates for each query, using ``2 ** bin_bits`` bins per iteration.

    Candidates are never shuffled. Queries are broadcast in blocks of at most ``block_bytes``, so
    memory use and shuffle size stay bounded regardless of the size of either input.
    """

    k: int = 5
    bin_bits: int = 10
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.k < 1 or not 1 <= self.bin_bits <= 16:
            raise ValueError(f"k must be at least 1, and bin_bits from 1 to 16: {self}")

    def search(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "vector",
    ) -> DataFrame:
        """Return the top candidates per ``query_id``: 1-based ``rank``, ``vec_id`` and ``score``.

        Both inputs need integer ids and integer arrays, such as those from :func:`quantize`. Ties
        go to the smaller id, self-matches (same id) are excluded, and a query with fewer than ``k``
        candidates returns all of them.

        Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, so an
        empty vector scores 0. Queries are deduplicated; duplicate candidates are ranked separately.
        Other columns are ignored, and the result is empty if either input is empty. The job fails
        if a score overflows 64 bits.
        """
        spark = candidates.sparkSession
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        candidate_df = _select_valid_vectors(
            candidates, id_column, vector_column
        ).withColumn("length", norm)
        candidate_df = materialize(candidate_df, "vectors")
        max_norm = candidate_df.agg(F.max("length")).first()[0] or 0.0
        query_df = materialize(
            _select_valid_vectors(queries, id_column, vector_column).distinct(),
            "queries",
        )
        indexed_df, num_queries = add_row_index(query_df, ["id", "vector"])
        dim = query_df.agg(F.max(F.size("vector"))).first()[0] or 0
        block_size = max(1, self.block_bytes // (8 * (dim + 1)))

        output_dir = create_scratch_folder(spark, "matches")
        for start in range(0, num_queries, block_size):
            block = indexed_df.where(
                F.col(POSITION).between(start, start + block_size - 1)
            ).toArrow()
            vectors = _to_matrix(block["vector"].combine_chunks(), dim)
            norm_bound = 1.001 * max_norm * np.linalg.norm(vectors, axis=1).max()
            bound = math.ceil(min(norm_bound, _MAX_SCORE))
            block_bc = share(spark, _QueryBlock(block["id"].to_numpy(), vectors, bound))
            thresholds = self._kth_scores(
                candidate_df.drop("length"), block_bc, len(block), bound
            )
            self._matches(
                candidate_df.drop("length"), block_bc, thresholds
            ).write.parquet(f"{output_dir}/{start}")
            block_bc.destroy()
        release_materialized(candidate_df, query_df)
        reader = spark.read.schema("query_id long, rank int, vec_id long, score long")
        return reader.option("recursiveFileLookup", True).parquet(output_dir)

    def _kth_scores(
        self, candidates: DataFrame, queries: Broadcast, num_queries: int, bound: int
    ) -> np.ndarray:
        """Return each query's k-th highest score, or its lowest if it has fewer than k."""
        ranges = _ScoreRanges(
            *(np.full(num_queries, value) for value in (-bound, bound, self.k))
        )
        while len(unresolved := ranges.open()):
            bins = self._chosen_bins(candidates, queries, ranges)
            # Collapse the ranges first so that queries with no candidates, and so no bin, resolve.
            ranges.high[unresolved] = ranges.low[unresolved]
            ranges.narrow(*(column.to_numpy() for column in bins.columns))
        return ranges.low

    def _chosen_bins(
        self, candidates: DataFrame, queries: Broadcast, ranges: _ScoreRanges
    ) -> pa.Table:
        """Find the bin containing each unresolved query's k-th score, and its rank in that bin."""
        window = Window.partitionBy("query").orderBy(F.desc("bin"))
        count_above = F.sum("count").over(window) - F.col("count")
        return (
            candidates.mapInArrow(
                partial(self._histograms, queries, ranges), _BIN_SCHEMA
            )
            .groupBy("query", "rank", "bin")
            .agg(
                *alias_columns(
                    {
                        "count": F.sum("count"),
                        "low": F.min("low"),
                        "high": F.max("high"),
                    }
                )
            )
            .withColumn("rank", F.col("rank") - count_above)
            .where("rank > 0")
            .groupBy("query")
            .agg(F.min(F.struct("low", "high", "rank", "count")).alias("bin"))
            .select("query", "bin.*")
            .toArrow()
        )

    def _histograms(
        self,
        queries: Broadcast,
        ranges: _ScoreRanges,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial histograms for unresolved queries: the count, min and max score per bin.

        Scores are binned by ``score >> shift``. A bin with enough higher scores locally can't hold
        the global k-th score, so it is pruned from the output and from the task's later tiles.
        """
        spans = (
            high - low for low, high in zip(ranges.low.tolist(), ranges.high.tolist())
        )
        shifts = np.array([max(0, span.bit_length() - self.bin_bits) for span in spans])
        top_bins = ranges.high >> shifts
        cutoffs = ranges.low.copy()
        num_bins = (1 << self.bin_bits) + 1
        for query_idx, _, scores, is_self_match in self._tiles(
            queries.value, ranges.open(), batches
        ):
            in_range = (scores >= cutoffs[query_idx, None]) & (
                scores <= ranges.high[query_idx, None]
            )
            valid_idx = np.flatnonzero(in_range & ~is_self_match)
            row = valid_idx // scores.shape[1]
            values = scores.ravel()[valid_idx]
            cells = (
                row * num_bins
                + top_bins[query_idx][row]
                - (values >> shifts[query_idx][row])
            )
            counts = np.bincount(cells, minlength=len(query_idx) * num_bins).reshape(
                -1, num_bins
            )
            remaining_rank = ranges.rank[query_idx, None] - counts.cumsum(axis=1)
            emit_mask = (remaining_rank + counts > 0).ravel()[cells]
            order = np.lexsort((values[emit_mask], cells[emit_mask]))
            cells = cells[emit_mask][order]
            values = values[emit_mask][order]

            starts = np.flatnonzero(is_run_start(cells))
            query = query_idx[cells[starts] // num_bins]
            count = counts.ravel()[cells[starts]]
            low, high, shift = values[starts], values[starts + count - 1], shifts[query]
            is_cutoff_bin = remaining_rank.ravel()[cells[starts]] <= 0
            np.maximum.at(
                cutoffs, query[is_cutoff_bin], (low >> shift << shift)[is_cutoff_bin]
            )
            columns = [query, ranges.rank[query], low >> shift, count, low, high]
            yield pa.record_batch(
                columns, ["query", "rank", "bin", "count", "low", "high"]
            )

    def _matches(
        self, candidates: DataFrame, queries: Broadcast, thresholds: np.ndarray
    ) -> DataFrame:
        matches = candidates.mapInArrow(
            partial(self._reaching, queries, thresholds), _MATCH_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(F.col("rank") <= self.k)

    def _reaching(
        self,
        queries: Broadcast,
        thresholds: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield matches above each query's k-th score, plus the k smallest tied ids per tile."""
        all_indices = np.arange(len(thresholds))
        for query_idx, ids, scores, is_self_match in self._tiles(
            queries.value, all_indices, batches
        ):
            row, col = np.nonzero(
                (scores >= thresholds[query_idx, None]) & ~is_self_match
            )
            ties = np.flatnonzero(scores[row, col] == thresholds[query_idx[row]])
            _, tie_ranks = expand_group_indices(np.bincount(row[ties]))
            row, col = np.delete([row, col], ties[tie_ranks >= self.k], axis=1)
            query = query_idx[row]
            columns = [query, queries.value.ids[query], ids[col], scores[row, col]]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    def _tiles(
        self,
        queries: _QueryBlock,
        selected_idx: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield score tiles as (query indices, sorted candidate ids, scores, self-match mask)."""
        dim = queries.vectors.shape[1]
        for batch in batches:
            for chunk in (
                pa.table(batch).sort_by("id").to_batches(_TILE_SIZE // (dim + 1) + 1)
            ):
                ids = chunk["id"].to_numpy()
                candidates = _to_matrix(chunk["vector"], dim).T
                float_candidates = candidates.astype(float)
                queries_per_tile = _TILE_SIZE // max(len(ids), 1 << self.bin_bits) + 1
                for start in range(0, len(selected_idx), queries_per_tile):
                    query_idx = selected_idx[start : start + queries_per_tile]
                    is_self_match = queries.ids[query_idx, None] == ids
                    scores = queries.vectors[query_idx].astype(float) @ float_candidates
                    if queries.bound >= _EXACT_FLOAT_LIMIT:
                        if (np.abs(scores[~is_self_match]) >= _MAX_SCORE).any():
                            raise OverflowError(
                                "an inner product does not fit in 64 bits"
                            )
                        scores = queries.vectors[query_idx] @ candidates
                    yield query_idx, ids, scores.astype(np.int64), is_self_match


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector_df = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    )
    return vector_df.toDF("id", "vector").where(
        F.isnotnull("id") & F.forall("vector", F.isnotnull)
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to ``dim`` columns."""
    row, col = expand_group_indices(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), dim), np.int64)
    in_bounds = col < dim
    matrix[row[in_bounds], col[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix
