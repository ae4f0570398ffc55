"""Two-pass exact text deduplication that avoids shuffling most rows.

The first pass builds a Bloom filter of the hashes that may occur more than once. The second groups
only the matching rows by SHA-256; all other rows bypass the shuffle. The filter affects shuffle
size but never the result.

Texts are compared in full without normalization, and null is treated as an empty string. Among
duplicates, the row with the largest id is kept; null ids rank lowest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.bloom import MAX_BYTES, BloomFilter
from covercast.llm.tasks import store, to_utf8


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Duplicate rows each count towards the group size, and all rows that tie for the largest id are
    marked as kept. Other columns are ignored. Empty input produces an empty result.
    """
    sha256 = F.sha2(to_utf8(text), 256).alias("text_sha256")
    digests = store(docs.select(F.col(id_column).alias("id"), sha256), "digests")
    key = F.xxhash64("text_sha256")
    duplicate_filter = BloomFilter.of(
        digests, key, repeated=True, max_bytes=filter_bytes
    )
    candidates, unique_rows = duplicate_filter.split(digests, key)
    groups = candidates.groupBy("text_sha256").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return (
        candidates.join(store(groups, "copies"), "text_sha256")
        .unionByName(
            unique_rows.withColumns({"keep_id": F.col("id"), "group_size": F.lit(1)})
        )
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns regardless of their names.

    Ties for the largest id are broken by a hash of the whole row.
    """
    key = F.xxhash64(to_utf8(text))
    duplicate_filter = BloomFilter.of(docs, key, repeated=True, max_bytes=filter_bytes)
    candidates, unique_rows = duplicate_filter.split(docs, key)
    row = F.struct("*")
    rank = F.struct(id_column, F.xxhash64(row.cast("string")))
    return (
        candidates.select(F.sha2(to_utf8(text), 256), row, rank)
        .toDF("digest", "row", "rank")
        .groupBy("digest")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
        .union(unique_rows)
    )
