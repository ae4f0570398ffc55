"""Cluster near-duplicates using DartMinHash LSH, verifying every edge with exact similarity.

1. Identical texts are collapsed into one node, which gets one bucket per signature band.
2. Each bucket member is compared with the most central member, the pivot. This takes linear time
   and connects a text to all its close duplicates, however many there are.
3. Large buckets also arise when many different texts share a passage. Members with too many unique
   shingles to match any other text are pruned, also in linear time.
4. Remaining bucket members that are not known to be connected are compared pairwise in tiles of
   bounded size, so no match is lost. Each tile returns at most one edge per member.
5. The connected components of the resulting graph are the clusters (``class_id`` in the output).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.llm.bloom import BloomFilter
from covercast.llm.components import connected_components
from covercast.llm.dart_minhash import Shingles
from covercast.llm.tasks import apply_in_slices, slice_batches, store, to_utf8
from covercast.llm.words import mix64
from covercast.sources.scratch import release_materialized

# Floating-point tolerance, so a similarity equal to the threshold passes in any summation order.
_EPSILON = 1e-9
# Number of slots per block. A long text occupies several.
_BLOCK_SIZE = 512


@dataclass(frozen=True)
class NearDeduplicator:
    """Cluster texts whose shingles have a weighted Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` lowercase words, weighted by ``1 + ln(count)``. With the default
    bands, the false negative rate is 1 in 20,000 at similarity 0.8 and 1 in two million at 0.85.
    Pruning applies to buckets with at least ``crowd`` members, and a tile is two blocks of about
    ``block_bytes`` of text. Neither setting changes the result.

    A text shorter than ``shingle_words`` words is a single shingle, so null, empty and blank texts
    form one cluster. Texts are never truncated. Empty input produces an empty result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5
    crowd: int = 64
    block_bytes: int = 1 << 20

    def classes(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the id, ``class_id``, ``class_size`` and ``kept`` for each input row.

        A cluster is identified by its smallest id, and the row with that id is kept. Null ids are
        ignored unless the cluster has no other id. Duplicate rows are each counted and get the
        same result. Other columns are ignored.
        """
        rows = docs.select(F.col(id_column).alias("id"), _digest(text).alias("digest"))
        return rows.join(self._classify(docs, id_column, text), "digest").select(
            F.col("id").alias(id_column),
            "class_id",
            "class_size",
            (F.col("leads") & F.col("id").eqNullSafe(F.col("class_id"))).alias("kept"),
        )

    def drop(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return exactly one row per cluster, preserving all columns regardless of their names.

        Rows in singleton clusters are not shuffled.
        """
        duplicates = self._classify(docs, id_column, text).where("class_size > 1")
        duplicate_filter = BloomFilter.of(duplicates, F.xxhash64("digest"))
        rows = docs.select(F.struct("*"), id_column, _digest(text)).toDF(
            "doc", "id", "digest"
        )
        candidates, unique_rows = duplicate_filter.split(rows, F.xxhash64("digest"))
        rank = F.struct(F.isnull("id"), "id", F.xxhash64(F.col("doc").cast("string")))
        return (
            candidates.groupBy("digest")
            .agg(F.min_by("doc", rank).alias("doc"))
            .join(duplicates.where("NOT leads"), "digest", "left_anti")
            .select("doc.*")
            .union(unique_rows.select("doc.*"))
        )

    def _classify(self, docs: DataFrame, id_column: str, text: str) -> DataFrame:
        """Return ``digest``, ``class_id``, ``class_size`` and ``leads`` for each distinct text.

        ``leads`` is true for the cluster's representative.
        """
        rows = docs.select(id_column, _digest(text), to_utf8(text)).toDF(
            "id", "digest", "text"
        )
        nodes = store(self._nodes(rows), "nodes")
        memberships = store(_find_candidate_buckets(nodes), "buckets")
        texts = store(_get_candidate_texts(rows, nodes, memberships), "candidates")
        pivots = memberships.groupBy("bucket").agg(
            F.max(F.struct("reach", "node")).alias("hub")
        )
        non_pivots = memberships.join(store(pivots, "pivots"), "bucket").where(
            "node != hub.node"
        )
        pivot_edges = store(self._links_to_pivots(non_pivots, texts), "links")
        tile_edges = (
            self._tiles(
                store(self._undecided(non_pivots, pivot_edges, texts), "buckets")
            )
            .join(texts, "node")
            .select("bucket", F.explode("tiles").alias("tile"), "node", "text")
            .groupBy("bucket", "tile")
            .applyInArrow(
                lambda tile: self._spanning_links(tile), "node long, pivot long"
            )
        )
        roots = connected_components(
            tile_edges.union(pivot_edges.select("node", "hub.node"))
        )
        members = nodes.join(roots, "node", "left").select(
            "digest", "id", "copies", F.coalesce("root", "node").alias("root")
        )
        rank = F.struct(F.isnull("id").alias("unnamed"), "id", "digest")
        clusters = members.groupBy("root").agg(
            F.min(rank).alias("leader"), F.sum("copies").alias("class_size")
        )
        assignments = members.join(store(clusters, "classes"), "root").select(
            "digest",
            F.col("leader.id").alias("class_id"),
            "class_size",
            (F.col("digest") == F.col("leader.digest")).alias("leads"),
        )
        assignments = store(assignments, "classes")
        release_materialized(nodes, memberships, texts, pivot_edges)
        return assignments

    def _nodes(self, rows: DataFrame) -> DataFrame:
        """Build one node per distinct text. Node ids are stable only once materialized."""
        buckets = apply_in_slices(self._buckets, "array<long>", F.col("text"))
        return (
            rows.withColumns({"buckets": buckets, "size": F.length("text")})
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.first("size").alias("size"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _links_to_pivots(self, non_pivots: DataFrame, texts: DataFrame) -> DataFrame:
        pairs = non_pivots.select(
            "node", "hub", F.col("hub.node").alias("pivot")
        ).distinct()
        is_match = apply_in_slices(
            self._are_linked, "boolean", F.col("text"), F.col("pivot_text")
        )
        return (
            pairs.join(texts, "node")
            .join(texts.toDF("pivot", "pivot_text"), "pivot")
            .where(is_match)
            .select("node", "hub")
        )

    def _undecided(
        self, non_pivots: DataFrame, pivot_edges: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the bucket members that may still match each other.

        Members of the same pivot group (``party``) are already connected.
        """
        pivot_groups = pivot_edges.groupBy("node").agg(
            F.max("hub")["node"].alias("party")
        )
        is_large_bucket = F.col("members") >= self.crowd
        unique_weights = (
            texts.join(non_pivots.where(is_large_bucket), "node", "left_semi")
            .mapInArrow(self._holders, "shingle long, node long, share double, n long")
            .groupBy("shingle")
            .agg(
                *(F.min(name).alias(name) for name in ("node", "share")),
                F.sum("n").alias("n")
            )
            .where("n = 1")
            .groupBy("node")
            .agg(F.sum("share").alias("unshared"))
        )
        can_meet_threshold = 1 - F.zeroifnull("unshared") >= self.threshold - _EPSILON
        return (
            non_pivots.where("members > 2")
            .join(unique_weights, "node", "left")
            .where(can_meet_threshold | ~is_large_bucket)
            .join(pivot_groups, "node", "left")
            .select(
                "bucket", "node", "size", F.coalesce("party", "node").alias("party")
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign comparison ``tiles`` to each member of a bucket with multiple pivot groups.

        The largest group is hash-partitioned across the last blocks, which need not be compared
        with each other. The other members go to the first blocks, which are compared with all.
        """
        slots = F.floor(F.col("size") / self.block_bytes * _BLOCK_SIZE) + 1
        load = F.least(slots, F.lit(_BLOCK_SIZE))
        block_plans = (
            members.groupBy("bucket", "party")
            .agg(F.sum(load).alias("load"))
            .groupBy("bucket")
            .agg(
                F.max_by("party", F.struct("load", "party")).alias("largest"),
                F.ceil((F.sum("load") - F.max("load")) / _BLOCK_SIZE).alias("loose"),
                F.ceil(F.max("load") / _BLOCK_SIZE).alias("settled"),
            )
            .where("loose > 0")
        )
        n_unresolved = F.col("loose")
        n_resolved = F.col("settled")
        block = F.col("block")
        node_hash = F.xxhash64("node")
        resolved_block = F.when(
            F.col("party") == F.col("largest"),
            n_unresolved + F.pmod(node_hash, n_resolved),
        )
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(block < n_unresolved, n_unresolved + n_resolved).otherwise(
                n_unresolved
            )
            - 1,
        )
        tiles = F.transform(
            paired_blocks,
            lambda other: F.greatest(block, other) * n_unresolved
            + F.least(block, other),
        )
        return (
            members.join(store(block_plans, "tiles"), "bucket")
            .withColumn(
                "block", resolved_block.otherwise(F.pmod(node_hash, n_unresolved))
            )
            .select("bucket", "node", tiles.alias("tiles"))
        )

    def _shingles(self, texts: list[bytes]) -> Shingles:
        lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
        return Shingles(lowercased, self.shingle_words)

    def _buckets(self, texts: list[bytes]) -> list[np.ndarray]:
        n_hashes = self.bands * self.band_width
        hashes = mix64(self._shingles(texts).signatures(n_hashes), np.arange(n_hashes))
        return list(
            hashes.reshape(-1, self.bands, self.band_width).sum(axis=2).view(np.int64)
        )

    def _holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate each batch slice to one row per distinct shingle.

        Each row holds one node containing the shingle, the shingle's share of that node's weight,
        and its document frequency. Members of a large bucket have most of their shingles in
        common, so the output is small.
        """
        for batch in slice_batches(batches):
            shingles = self._shingles(batch["text"].to_pylist())
            hashes, first_idx, counts = np.unique(
                shingles.hashes, return_index=True, return_counts=True
            )
            doc_idx = shingles.owner[first_idx]
            weight_shares = shingles.weights[first_idx] / shingles.totals[doc_idx]
            columns = [
                hashes.view(np.int64),
                batch["node"].take(doc_idx),
                weight_shares,
                counts,
            ]
            yield pa.record_batch(columns, ["shingle", "node", "share", "n"])

    def _are_linked(self, texts: list[bytes], other_texts: list[bytes]) -> np.ndarray:
        similarity = self._shingles(texts).similarity_to(self._shingles(other_texts))
        return similarity >= self.threshold - _EPSILON

    def _spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return edges linking each tile member to the first member of its connected component."""
        nodes = tile["node"].to_numpy()
        similarity = self._shingles(tile["text"].to_pylist()).similarity_matrix()
        adjacency = similarity >= self.threshold - _EPSILON
        labels = np.arange(len(nodes))
        while True:
            min_labels = np.where(adjacency, labels, len(nodes)).min(axis=1)
            if np.array_equal(min_labels, labels):
                is_non_root = nodes != nodes[labels]
                return pa.table(
                    {"node": nodes[is_non_root], "pivot": nodes[labels][is_non_root]}
                )
            labels = min_labels[min_labels]


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(to_utf8(text), 256))


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of all multi-member buckets, deduplicating buckets with the same members.

    A node's ``reach`` is the total size of its buckets. It measures centrality: an original scores
    higher than its near-duplicates.
    """
    memberships = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = (
        memberships.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .where("members > 1")
        .groupBy("members", "first", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    candidates = memberships.join(
        store(buckets.select("bucket", "members"), "buckets"), "bucket"
    )
    return candidates.withColumn(
        "reach", F.sum("members").over(Window.partitionBy("node"))
    )


def _get_candidate_texts(
    rows: DataFrame, nodes: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the text of each node that shares a bucket, Bloom-filtered to reduce the shuffle."""
    candidates = store(
        nodes.join(memberships, "node", "left_semi").select("node", "digest"),
        "candidates",
    )
    key = F.xxhash64("digest")
    prefiltered, _ = BloomFilter.of(candidates, key).split(rows.drop("id"), key)
    return (
        prefiltered.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "text")
    )
