"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covercast.operators.partitions import estimate_size_bytes, repartition_by_entity
from covercast.sources.scratch import create_small_df

# Number of salts per key when hot key detection is disabled.
NUM_SALTS = 32

# Hot keys are split so that this many splits add up to one task's share of the rows.
_SPLITS_PER_TASK = 8
_MAX_SPLITS = 1 << 15
# Keys are sharded across this many sketches so that no single task has to merge them all.
_NUM_SKETCHES = 64
# Bloom filter size in 64-bit words, independent of the number of keys.
_SIEVE_WORDS = 1 << 17


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left"] = "inner",
    detect_skew: bool = True,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with one row per join key.

    A small dimension is broadcast. A large one uses a salted join: dimension rows are replicated
    once per salt, and each fact row matches one replica. An initial scan of the fact keys sets each
    key's salt count from its frequency; most keys need only one. With ``detect_skew`` disabled, the
    scan is skipped and every key gets :data:`NUM_SALTS` salts.

    The salt is a hash of the row's values and partition ID, so duplicate rows are spread out and
    task retries assign the same salts.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_in_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    hot_keys = F.broadcast(find_hot_keys(facts, keys)) if detect_skew else None
    # Equal keys only produce the same hash if their data types match.
    key_schema = facts.select(keys).schema.toNullable()
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_salts", F.lit(NUM_SALTS))
        joined = df.withColumn("_hash", key_hash).join(hot_keys, "_hash", "left")
        return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop("_hash")

    row_salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), "_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_facts = with_salt_count(facts).withColumn("_salt", row_salt).drop("_salts")
    salted_dimension = (
        with_salt_count(dimension).withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_hash`` and salt count (``_salts``) of each key too frequent for one task.

    Uses frequent-items sketches in a single scan, shuffling only the sketches. Sketch size and the
    number of hot keys are bounded by the shuffle partition count rather than the data volume.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(_SPLITS_PER_TASK * num_partitions, _MAX_SPLITS)
    k = 2 * num_splits // _NUM_SKETCHES + 16
    top_k = F.expr(f"approx_top_k(_hash, {k}, {8 * k})")
    hashes = df.select(F.xxhash64(*keys).alias("_hash"))
    sketches = (
        hashes.groupBy(F.pmod("_hash", _NUM_SKETCHES))
        .agg(F.count("*"), top_k)
        .collect()
    )
    num_rows = sum(count for _, count, _ in sketches)
    salt_counts = [
        (key, -(-n * num_splits // num_rows)) for *_, top in sketches for key, n in top
    ]
    hot_keys = [(key, num_salts) for key, num_salts in salt_counts if num_salts > 1]
    return create_small_df(df.sparkSession, hot_keys, "_hash bigint, _salts int")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose string ``key`` is not in ``keys_df``, without shuffling ``df``.

    Broadcasts a single-hash Bloom filter of bounded size. Matching rows are always kept, but hash
    collisions cause false positives, so an exact join must follow.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bit.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "semi")


def remap_keys(
    df: DataFrame, mapping_df: DataFrame, source: str, target: str
) -> DataFrame:
    """Replace each ``source`` ID with its mapped ``target`` ID and drop unmapped rows.

    The job fails if a source ID has multiple mappings, since its rows would be double-counted.
    """
    mapping_count = F.count("*").over(Window.partitionBy(source))
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"{source} is linked more than once: "), source)
    )
    unique_target = F.when(mapping_count > 1, duplicate_error).otherwise(F.col(target))
    validated_mapping = mapping_df.select(source, unique_target.alias(target))
    columns = [target if name == source else name for name in df.columns]
    return join_dimension(df, validated_mapping, source).select(columns)


def max_per_key(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``rank_by`` columns for each key.

    Nulls sort lowest. Partial aggregation keeps one candidate per key in each task, so hot keys add
    no shuffle cost.
    """
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*rank_by)).alias("_best"))
    return max_df.select(*keys, "_best.*")


def join_with_prefixes(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    keys: Sequence[str],
    num_partitions: int = 0,
) -> DataFrame:
    """Left-join tables with one row per join key, renaming their columns to ``<prefix>_<column>``.

    ``tables`` maps each prefix to its table. If ``num_partitions`` is set, all tables are combined
    in a single shuffle on the first key, and the result keeps that partitioning. A regular join
    would partition on all keys, spreading an entity's rows across partitions.
    """
    if num_partitions:
        return _join_by_entity(df, tables, list(keys), num_partitions)
    for prefix, table in tables.items():
        renames = {
            name: f"{prefix}_{name}" for name in table.columns if name not in keys
        }
        df = df.join(table.withColumnsRenamed(renames), list(keys), "left")
    return df


def _join_by_entity(
    df: DataFrame, tables: Mapping[str, DataFrame], keys: list[str], num_partitions: int
) -> DataFrame:
    combined = df.withColumn("_is_left", F.lit(True))
    lookups = {}
    right_cols = []
    for prefix, table in tables.items():
        value_cols, struct_col = table.drop(*keys).columns, f"_{prefix}_values"
        packed = table.dropna(subset=keys).select(
            *keys, F.struct(value_cols).alias(struct_col)
        )
        combined = combined.unionByName(packed, allowMissingColumns=True)
        lookups[struct_col] = F.first(struct_col, ignorenulls=True).over(
            Window.partitionBy(keys)
        )
        right_cols += [
            F.col(struct_col)[name].alias(f"{prefix}_{name}") for name in value_cols
        ]
    joined = (
        repartition_by_entity(combined, keys[0], num_partitions)
        .withColumns(lookups)
        .where("_is_left")
    )
    return joined.select(*keys, *df.drop(*keys).columns, *right_cols)
