"""Measure how term distributions differ between the sources of a corpus.

The corpus is scanned twice: once to build each language's vocabulary, and once to count terms with
its transducers. Later steps represent terms as ordinals, which preserve the terms' sort order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.llm.tasks import store, to_utf8
from covercast.llm.vocabulary import MAX_BROADCAST_BYTES, SHARD_TERMS, Vocabulary
from covercast.operators.joins import join_dimension
from covercast.sources.scratch import release_materialized

# Shares (relative term frequencies) are fixed-point integers with this scale.
_FIXED_POINT_SCALE = 1_000_000_000
_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class SourceDivergence:
    """Compares each source with the other sources of its language, and with the whole language.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its documents.
    Given N total occurrences, a term with count c has a smoothed share, in parts per billion, of
    ``1 + floor(10**9 * (c + smoothing) / (N + smoothing * V))``. The distance between shares p
    and q is ``floor((p - q)**2 / (p + q))``. All calculations use exact integer arithmetic.

    The remaining settings only affect the execution plan. Sources are compared in tiles of about
    ``tile_sources`` by ``tile_sources``, over blocks of ``block_terms`` terms, so that a large
    source or language never ends up in a single task.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    block_terms: int = 4096
    tile_sources: int = 64
    shard_terms: int = SHARD_TERMS
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def audit(
        self,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        source: str = "source",
    ) -> DataFrame:
        """Return two rankings per ``lang`` and ``source``: ``part``, ``item``, ``value``, ``rank``.

        Part ``pair`` ranks the language's other sources by distance, summed over the vocabulary.
        Part ``term`` ranks the ``top_terms`` terms most over-represented in the source relative to
        its language. Ranks start at 1, and ties are broken by item in ascending byte order.

        A null text, language or source is treated as empty, and texts are not truncated. Sources
        with no terms are still compared, and all distances are 0 if the vocabulary is empty.
        Duplicate rows count as separate documents. Other columns are ignored, and empty input
        produces an empty result.
        """
        key_cols = [
            F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (lang, source)
        ]
        docs = docs.select(*key_cols, to_utf8(text)).toDF(*_GROUP_KEYS, "text")
        vocabulary = Vocabulary.of(docs, self.min_documents, self.shard_terms)
        counts = vocabulary.recount(docs, self.max_broadcast_bytes)
        groups = store(self._groups(docs, counts, vocabulary.terms), "sources")
        blocks = store(self._blocks(counts, groups), "term-blocks")
        release_materialized(counts)
        parts = {
            "pair": self._pairs(blocks),
            "term": self._excess_terms(blocks, vocabulary.terms),
        }
        pairs, terms = (
            part_df.select(
                *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", "rank"
            )
            for part, part_df in parts.items()
        )
        return pairs.union(terms)

    def _share(self, count: Column, total_col: str) -> Column:
        numerator = (count + self.smoothing).cast("decimal(28)") * _FIXED_POINT_SCALE
        denominator = F.greatest(
            F.col(total_col) + self.smoothing * F.col("size"), F.lit(1)
        )
        return 1 + F.call_function("div", numerator, denominator)

    def _groups(
        self, docs: DataFrame, counts: DataFrame, terms: DataFrame
    ) -> DataFrame:
        """Return each (language, source) group with its ``total`` and language-level statistics."""
        zero_counts = docs.select(*_GROUP_KEYS, F.lit(0).alias("count"))
        totals = counts.drop("ordinal").union(zero_counts).groupBy(_GROUP_KEYS)
        totals = store(totals.agg(F.sum("count").alias("total")), "sources")
        n_tiles = F.ceil(F.count("*") / self.tile_sources).alias("tiles")
        lang_stats = totals.groupBy("lang").agg(
            F.sum("total").alias("lang_total"), n_tiles
        )
        ordinal_ranges = terms.groupBy("lang").agg(F.min("ordinal"), F.count("*"))
        ordinal_ranges = ordinal_ranges.toDF("lang", "first", "size")
        return join_dimension(
            totals, lang_stats.join(ordinal_ranges, "lang", "left").fillna(0), "lang"
        )

    def _blocks(self, counts: DataFrame, groups: DataFrame) -> DataFrame:
        """Return one row per group and block of its language's ordinals, even with no ``cells``."""
        step = self.block_terms
        block_counts = counts.groupBy(
            *_GROUP_KEYS, F.expr(f"ordinal div {step}").alias("block")
        ).agg(F.collect_list(F.struct("ordinal", "count")).alias("cells"))
        block_ids = F.expr(
            f"sequence(first div {step}, (first + greatest(size, 1) - 1) div {step})"
        )
        block_start = F.col("block") * step
        vocab_end = F.col("first") + F.col("size")
        return (
            groups.withColumn("block", F.explode(block_ids))
            .join(block_counts.hint("merge"), [*_GROUP_KEYS, "block"], "left")
            .withColumn(
                "width",
                F.least(block_start + step, vocab_end)
                - F.greatest(block_start, "first"),
            )
        )

    def _pairs(self, blocks: DataFrame) -> DataFrame:
        tile = F.pmod(F.xxhash64("source"), "tiles")
        other_tile = F.col("other")
        tiled_blocks = blocks.withColumn(
            "other", F.explode(F.expr("sequence(0, tiles - 1)"))
        ).select(
            *_GROUP_KEYS,
            "block",
            "width",
            tile.alias("tile"),
            F.least(tile, other_tile).alias("left"),
            F.greatest(tile, other_tile).alias("right"),
            F.col("cells.ordinal").alias("ordinals"),
            F.transform("cells.count", lambda count: self._share(count, "total")).alias(
                "shares"
            ),
            self._share(F.lit(0), "total").alias("absent"),
        )
        distances = (
            tiled_blocks.groupBy("lang", "block", "left", "right")
            .applyInArrow(
                _compute_tile_distances,
                "lang string, source string, item string, value long",
            )
            .groupBy(*_GROUP_KEYS, "item")
            .agg(F.sum("value").alias("value"))
        )
        return _add_rank(distances, ties="item")

    def _excess_terms(self, blocks: DataFrame, terms: DataFrame) -> DataFrame:
        counts = blocks.select(
            *_GROUP_KEYS, "total", "lang_total", "size", F.inline("cells")
        )
        lang_shares = counts.groupBy("ordinal", "lang_total", "size").agg(
            F.sum("count").alias("count")
        )
        lang_shares = lang_shares.select(
            "ordinal", self._share(F.col("count"), "lang_total").alias("q")
        )
        source_shares = counts.select(
            *_GROUP_KEYS, "ordinal", self._share(F.col("count"), "total").alias("p")
        )
        excess = join_dimension(
            source_shares, store(lang_shares, "term-shares"), "ordinal"
        ).where("p > q")
        excess = excess.withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
        top_ranked = _add_rank(excess, ties="ordinal").where(
            F.col("rank") <= self.top_terms
        )
        term_lookup = terms.select(
            "ordinal", F.col("term").cast("string").alias("item")
        )
        return top_ranked.join(term_lookup, "ordinal")


def _add_rank(rows: DataFrame, ties: str) -> DataFrame:
    window_spec = Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("value"), ties)
    return rows.withColumn("rank", F.row_number().over(window_spec))


def _compute_tile_distances(rows: pa.Table) -> pa.Table:
    """Compute distances in both directions between two tiles' sources over one block of terms.

    The share matrix has one column per term in use, plus one weighted column for all unused terms.
    """
    ordinals, sparse_shares = (
        rows[name].combine_chunks() for name in ("ordinals", "shares")
    )
    used_terms, col_indices = np.unique(
        ordinals.flatten().to_numpy(), return_inverse=True
    )
    shares = np.repeat(rows["absent"].to_numpy()[:, None], len(used_terms) + 1, axis=1)
    shares[ordinals.value_parent_indices().to_numpy(), col_indices] = (
        sparse_shares.flatten().to_numpy()
    )
    weights = np.append(
        np.ones(len(used_terms), np.int64), rows["width"][0].as_py() - len(used_terms)
    )

    tiles, left, right = (rows[name].to_numpy() for name in ("tile", "left", "right"))
    pair_mask = np.triu((tiles[:, None] != tiles) | (left == right), k=1)
    distances = np.zeros(pair_mask.shape, np.int64)
    for i, row_mask in enumerate(pair_mask):
        p, q = shares[i], shares[row_mask]
        distances[i, row_mask] = ((p - q) ** 2 // (p + q)) @ weights
    source_indices, item_indices = np.nonzero(pair_mask | pair_mask.T)
    key_cols = [
        rows["lang"].take(source_indices),
        rows["source"].take(source_indices),
        rows["source"].take(item_indices),
    ]
    return pa.table(
        [*key_cols, (distances + distances.T)[source_indices, item_indices]],
        [*_GROUP_KEYS, "item", "value"],
    )
