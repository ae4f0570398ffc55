"""Build per-language vocabularies of frequent terms as transducers, and count terms by ordinal.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.tasks import apply_in_slices, share, store
from covercast.llm.terms import Terms, group_by_language, make_normalization_table
from covercast.llm.transducer import Transducer
from covercast.llm.words import is_run_start
from covercast.operators.joins import join_dimension
from covercast.operators.ordering import POSITION, add_row_index
from covercast.sources.scratch import release_materialized

SHARD_TERMS = 1 << 18
MAX_BROADCAST_BYTES = 32 << 20
LOOKUPS_PER_PARTITION = 1 << 20

# Split a shard early after this many bytes of terms, to bound the memory needed to build it.
_SHARD_BYTES = 4 << 20
_LETTERS_ONLY = make_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)
_SHARD_SCHEMA = (
    "lang string, first_term binary, first_ordinal long, arcs binary, finals binary"
)
_COUNT_SCHEMA = "lang string, source string, ordinal long, count long"


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``terms`` with their ``lang`` and ``ordinal``, indexed by sharded transducers.

    Ordinals are global and 0-based, ordered by language and then by term bytes. Each of the
    ``shards`` is a minimal transducer for one ordinal range, built in its own task.
    """

    terms: DataFrame
    shards: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int, shard_terms: int = SHARD_TERMS
    ) -> "Vocabulary":
        """Build a vocabulary from the binary ``text`` column.

        Only terms that occur in at least ``min_documents`` rows of their ``lang`` are included.
        """
        frequent_terms = (
            docs.select("lang", "text")
            .mapInArrow(
                _count_document_frequencies, "lang string, term binary, documents long"
            )
            .groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents)
        )
        indexed = add_row_index(
            store(frequent_terms.select("lang", "term"), "terms"), ["lang", "term"]
        )
        terms = indexed.rows.withColumnRenamed(POSITION, "ordinal")
        shards = (
            terms.withColumn("range", F.expr(f"ordinal div {shard_terms}"))
            .repartition("lang", "range")
            .sortWithinPartitions("ordinal")
            .mapInArrow(_build_shards, _SHARD_SCHEMA)
            .withColumn("bytes", F.length("arcs") + F.length("finals"))
        )
        return cls(terms, store(shards, "transducers"))

    def recount(
        self,
        docs: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        part_lookups: int = LOOKUPS_PER_PARTITION,
    ) -> DataFrame:
        """Count occurrences of vocabulary terms by ``lang``, ``source`` and ``ordinal``.

        If the transducers fit in ``max_broadcast_bytes``, they are broadcast for a map-side lookup.
        Otherwise, terms are pre-aggregated by source and shuffled to their shards. To mitigate skew,
        each shard is replicated once per ``part_lookups`` lookups, spreading hot shards over tasks.
        """
        total_bytes = self.shards.agg(F.sum("bytes")).first()[0] or 0
        if total_bytes <= max_broadcast_bytes:
            return store(_sum_counts(self._in_place(docs)), "term-counts")
        lookups = self._lookups(docs)
        counts = (
            self._dealt(lookups, part_lookups)
            .repartition("first_ordinal", "part")
            .sortWithinPartitions("first_ordinal", F.isnull("arcs"))
            .mapInArrow(_lookup_sharded_terms, _COUNT_SCHEMA)
        )
        counts = store(counts, "term-counts")
        release_materialized(lookups)
        return counts

    def _in_place(self, docs: DataFrame) -> DataFrame:
        shards = defaultdict(list)
        for shard in self.shards.collect():
            transducer = Transducer(bytes(shard.arcs), bytes(shard.finals))
            shards[shard.lang].append((shard.first_ordinal, transducer))
        lookup_terms = partial(
            _lookup_text_terms, share(docs.sparkSession, dict(shards))
        )
        return docs.select("lang", "source", "text").mapInArrow(
            lookup_terms, _COUNT_SCHEMA
        )

    def _lookups(self, docs: DataFrame) -> DataFrame:
        """Count terms by language and source, and assign each to the shard whose range covers it."""
        bounds = self.shards.select("first_ordinal", "lang", "first_term").collect()
        starts = {
            (lang, bytes(term)): ordinal for ordinal, lang, term in sorted(bounds)
        }
        shard_key = apply_in_slices(
            partial(_find_term_shards, starts), "long", F.col("lang"), F.col("term")
        )
        schema = "lang string, source string, term binary, count long"
        counts = _sum_counts(
            docs.select("lang", "source", "text").mapInArrow(_count_terms, schema)
        )
        return store(counts.withColumn("first_ordinal", shard_key), "lookups")

    def _dealt(self, lookups: DataFrame, part_lookups: int) -> DataFrame:
        """Salt the lookups with a ``part`` column and union them with one shard replica per salt."""
        lookups = lookups.where("first_ordinal IS NOT NULL")
        num_salts = F.ceil(F.count("*") / part_lookups).alias("parts")
        salt_counts = store(lookups.groupBy("first_ordinal").agg(num_salts), "parts")
        salt = F.pmod(F.xxhash64("source", "term"), "parts")
        all_salts = F.explode(F.expr("sequence(0, parts - 1)"))
        salted = join_dimension(lookups, salt_counts, "first_ordinal").withColumn(
            "part", salt
        )
        replicas = self.shards.join(salt_counts, "first_ordinal").withColumn(
            "part", all_salts
        )
        return salted.unionByName(replicas, allowMissingColumns=True)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for language, docs in group_by_language(batches):
        terms = Terms(docs["text"].to_pylist(), _LETTERS_ONLY)
        term_ids, unique_terms = terms.distinct()
        term_doc_keys = np.sort(term_ids * len(docs) + terms.lines)
        doc_frequencies = np.bincount(
            term_doc_keys[is_run_start(term_doc_keys)] // len(docs)
        )
        columns = [
            pa.repeat(language, len(unique_terms)),
            unique_terms,
            doc_frequencies,
        ]
        yield pa.record_batch(columns, ["lang", "term", "documents"])


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def assign_shard_keys() -> Iterator[tuple]:
        total_bytes = 0
        for batch in batches:
            for language, term, ordinal, range_id in zip(*batch.to_pydict().values()):
                total_bytes += len(term)
                yield (language, range_id, total_bytes // _SHARD_BYTES), term, ordinal

    for (language, *_), rows in groupby(assign_shard_keys(), key=lambda row: row[0]):
        _, terms, ordinals = zip(*rows)
        transducer = Transducer.of(terms)
        metadata = {
            "lang": [language],
            "first_term": terms[:1],
            "first_ordinal": ordinals[:1],
        }
        serialized = {
            "arcs": [transducer.arcs.tobytes()],
            "finals": [transducer.finals.tobytes()],
        }
        yield pa.record_batch(metadata | serialized)


def _lookup_text_terms(
    shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, docs in group_by_language(batches):
        terms = Terms(docs["text"].to_pylist(), _LETTERS_ONLY)
        unmatched = np.arange(len(terms.starts))
        for first_ordinal, transducer in shards.value.get(language, ()):
            result = transducer.ordinals(
                terms.codes, terms.starts[unmatched], terms.stops[unmatched]
            )
            matched = unmatched[result >= 0]
            unmatched = unmatched[result < 0]
            sources, ordinals, counts = _count_by_source(
                docs, terms.lines[matched], result[result >= 0]
            )
            columns = [
                pa.repeat(language, len(counts)),
                sources,
                first_ordinal + ordinals,
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "source", "ordinal", "count"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, docs in group_by_language(batches):
        terms = Terms(docs["text"].to_pylist(), _LETTERS_ONLY)
        term_ids, unique_terms = terms.distinct()
        sources, term_ids, counts = _count_by_source(docs, terms.lines, term_ids)
        columns = [
            pa.repeat(language, len(counts)),
            sources,
            unique_terms.take(term_ids),
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "source", "term", "count"])


def _count_by_source(
    docs: pa.RecordBatch, doc_idx: np.ndarray, term_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Count ``term_ids`` by source. ``doc_idx`` gives the row in ``docs`` of each occurrence."""
    sources = docs["source"].dictionary_encode()
    keys = term_ids * len(docs) + sources.indices.to_numpy()[doc_idx]
    keys, counts = np.unique(keys, return_counts=True)
    return sources.dictionary.take(keys % len(docs)), keys // len(docs), counts


def _find_term_shards(
    starts: dict[tuple[str, bytes], int], languages: list[str], terms: list[bytes]
) -> list[int | None]:
    """Return the first ordinal of the shard whose range covers each term, or None if none does."""
    bounds, shard_keys = list(starts), []
    for language, term in zip(languages, terms):
        idx = bisect_right(bounds, (language, term)) - 1
        shard_keys.append(
            starts[bounds[idx]] if idx >= 0 and bounds[idx][0] == language else None
        )
    return shard_keys


def _lookup_sharded_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Look up term ordinals. Term rows must directly follow one or more replicas of their shard."""
    for batch in batches:
        group_starts = np.flatnonzero(is_run_start(batch["first_ordinal"].to_numpy()))
        for start, stop in zip(group_starts, [*group_starts[1:], len(batch)]):
            rows = batch[start:stop]
            if rows["arcs"][0].is_valid:
                transducer = Transducer(
                    rows["arcs"][0].as_py(), rows["finals"][0].as_py()
                )
                rows = rows[len(rows) - rows["arcs"].null_count :]
            terms = Terms(rows["term"].to_pylist(), _LETTERS_ONLY)
            local_ordinals = transducer.ordinals(terms.codes, terms.starts, terms.stops)
            ordinals = pa.array(rows["first_ordinal"].to_numpy() + local_ordinals)
            rows = rows.select(["lang", "source", "count"]).add_column(
                2, "ordinal", ordinals
            )
            yield rows.filter(local_ordinals >= 0)
