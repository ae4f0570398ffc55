"""Versioned Parquet tables maintained through incremental loads."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from covercast.conventions import STORE_ID
from covercast.functions import alias_columns
from covercast.functions.dates import month_key
from covercast.operators.joins import fits_in_broadcast
from covercast.operators.partitions import repartition_by_entity, num_partitions_by_size
from covercast.sources.filesystem import Location
from covercast.sources.schemas import InputError
from covercast.sources.scratch import create_small_df
from covercast.sources.versions import VersionedFolder

# Segment count that triggers compaction of the newest segments.
MAX_SEGMENTS = 8
# Default bucket count for tables looked up by store. Use more for larger tables.
NUM_BUCKETS = 8

# Lookups of up to this many dates or ids are pushed down as an IN filter to skip Parquet pages.
_MAX_FILTER_VALUES = 100
_PARTITION_COLUMN = "part"
_SEGMENT_COLUMN = "_written_in"


class LoadId(NamedTuple):
    """Idempotency key for a load, so that replaying it is a no-op.

    Use a unique name per load, or increasing numbers under one name, as streaming jobs do.
    """

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    """A version's segments with their sizes, oldest first, and the last load number per name."""

    segments: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    buckets: int = 0


class StoredTable:
    """A merge-on-read table in a :class:`VersionedFolder`. Write cost scales with the batch size.

    Each batch is written as a separate segment. Its rows and load id are committed atomically, so
    a failure at any point leaves the table consistent and a retry does not double-count.

    With ``keys``, each batch must have one row per key, and reads return one row per key: the
    latest, or the result of the ``combine`` aggregates, which must be associative. Segments are
    partitioned by the month of ``partition_by``, or by its value if it is a small integer. With
    ``buckets`` they are hash-partitioned on it instead, and the bucket count can't change later.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: str,
        keys: Sequence[str] = (),
        combine: Mapping[str, Column] | None = None,
        partition_by: str | None = None,
        buckets: int = 0,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, root)
        self._schema = StructType.fromDDL(columns)
        self._keys = list(keys)
        self._partition_by = partition_by
        self._buckets = buckets
        value_cols = [name for name in self._schema.names if name not in keys]
        self._combine = combine or {
            name: F.max_by(name, _SEGMENT_COLUMN) for name in value_cols
        }

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined to ``among`` on all of its columns.

        If the table has keys, those columns must be a subset of them. Partitions are pruned if
        they include ``partition_by``. Later writes don't affect the returned DataFrame.
        """
        return self._read(list(self._contents().segments), among)

    def holds(self, load_id: LoadId) -> bool:
        """Return whether the load has already been committed."""
        return self._contents().loads.get(load_id.name, -1) >= load_id.number

    def add(
        self, df: DataFrame, load_id: LoadId | None = None, balanced: bool = False
    ) -> None:
        """Write ``df`` as a new segment, unless ``load_id`` has already been committed.

        Set ``balanced`` to skip the shuffle if ``df`` already has even, well-sized partitions.
        """
        if load_id and self.holds(load_id):
            return
        manifest = self._contents()
        if len(manifest.segments) >= MAX_SEGMENTS:
            manifest = self._compact(manifest)
        loads = manifest.loads | ({load_id.name: load_id.number} if load_id else {})
        self._publish(df, replace(manifest, loads=loads), balanced)

    def superseded_folders(self) -> list[str]:
        """Return the folders of earlier versions that the table no longer references.

        They are never deleted here. A retention job can expire them once no reader needs them.
        """
        active_segments = self._contents().segments
        older_versions = [
            name
            for name in self._versions.names()
            if name < max(active_segments, default="")
        ]
        return [
            f"{self._versions.root}/{name}"
            for name in older_versions
            if name not in active_segments
        ]

    def _contents(self) -> _Manifest:
        version = self._versions.latest()
        manifest = (
            _Manifest(**version.notes) if version else _Manifest(buckets=self._buckets)
        )
        if manifest.buckets != self._buckets:
            raise InputError(
                f"{version.path} has {manifest.buckets} buckets, not {self._buckets}"
            )
        return manifest

    def _compact(self, manifest: _Manifest) -> _Manifest:
        """Compact segments, starting at the oldest that is no larger than all newer ones combined.

        This limits write amplification: a row is rewritten only once the data has doubled.
        """
        names = list(manifest.segments)
        sizes = list(manifest.segments.values())
        candidates = (
            i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start = next(candidates, None)
        if start is None:
            return manifest
        base_manifest = replace(manifest, segments=dict(zip(names[:start], sizes)))
        return self._publish(self._read(names[start:]), base_manifest)

    def _partition(self) -> Column:
        if self._partition_by is None:
            return F.lit(0)
        if self._buckets:
            return F.pmod(
                F.xxhash64(F.col(self._partition_by).cast("string")), self._buckets
            )
        is_integral = isinstance(
            self._schema[self._partition_by].dataType, IntegralType
        )
        return F.zeroifnull(
            self._partition_by if is_integral else month_key(self._partition_by)
        )

    def _read(
        self, segments: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        if not self._keys or len(segments) < 2:
            return self._scan(segments, among).drop(_SEGMENT_COLUMN)
        if among is None and fits_in_broadcast(updates_df := self._scan(segments[1:])):
            # Broadcast the keys of small updates to avoid shuffling unchanged rows.
            base_df = self._scan(segments[:1])
            updated_keys = F.broadcast(updates_df.select(self._keys))
            merged_df = self._resolve(
                _null_safe_filter_join(base_df, updated_keys, "semi").union(updates_df)
            )
            return (
                _null_safe_filter_join(base_df, updated_keys, "anti")
                .drop(_SEGMENT_COLUMN)
                .union(merged_df)
            )
        return self._resolve(self._scan(segments, among))

    def _resolve(self, df: DataFrame) -> DataFrame:
        if self._buckets and self._partition_by in self._keys:
            # Adjacent rows in a file are similar, so co-locating them improves shuffle compression.
            df = repartition_by_entity(
                df, self._partition_by, num_partitions_by_size(df)
            )
        return (
            df.groupBy(self._keys)
            .agg(*alias_columns(self._combine))
            .select(self._schema.names)
        )

    def _scan(
        self, segments: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        roots = [f"{self._versions.root}/{segment}" for segment in segments]
        entries = [
            (root, name)
            for root in roots
            for name in Location(self._spark, root).children()
        ]
        partitions, predicate = {
            name for _, name in entries if name.startswith(f"{_PARTITION_COLUMN}=")
        }, F.lit(True)
        if partitions and among is not None and self._partition_by in among.columns:
            partitions, predicate = self._places_of(among)
        schema_ddl = f"{self._schema.toDDL()}, {_SEGMENT_COLUMN} int"
        paths = [f"{root}/{name}" for root, name in entries if name in partitions]
        if not paths:
            return create_small_df(self._spark, [], schema_ddl)
        df = self._spark.read.schema(schema_ddl).parquet(*paths).where(predicate)
        return (
            df
            if among is None
            else _null_safe_filter_join(df, among.distinct(), "semi")
        )

    def _places_of(self, among: DataFrame) -> tuple[set[str], Column]:
        """Return the partitions that a lookup needs and a predicate to push down to the scan."""
        column = F.col(self._partition_by)
        predicate = F.lit(True)
        lookup_df = among.select(
            self._partition().alias(_PARTITION_COLUMN), column
        ).distinct()
        lookup_rows = lookup_df.limit(_MAX_FILTER_VALUES + 1).collect()
        if len(lookup_rows) > _MAX_FILTER_VALUES:
            lookup_rows = lookup_df.select(_PARTITION_COLUMN).distinct().collect()
        elif isinstance(
            self._schema[self._partition_by].dataType, (DateType, StringType)
        ):
            values = [value for _, value in lookup_rows]
            predicate = predicate if None in values else column.isin(values)
        return {f"{_PARTITION_COLUMN}={row[0]}" for row in lookup_rows}, predicate

    def _publish(
        self, df: DataFrame, base_manifest: _Manifest, balanced: bool = False
    ) -> _Manifest:
        df = df.select(
            [F.col(column.name).cast(column.dataType) for column in self._schema]
        )
        df = df.withColumn(_PARTITION_COLUMN, self._partition())
        if self._partition_by:
            # Rebalance to write few files per partition while letting AQE split large partitions.
            df = df if balanced else df.hint("rebalance", _PARTITION_COLUMN)
            df = df.sortWithinPartitions(_PARTITION_COLUMN, self._partition_by)
        with self._versions.new_version() as version:
            df = df.withColumn(_SEGMENT_COLUMN, F.lit(version.number))
            df.write.partitionBy(_PARTITION_COLUMN).parquet(version.path)
            size = Location(self._spark, version.path).size()
            manifest = replace(
                base_manifest, segments=base_manifest.segments | {version.name: size}
            )
            version.notes.update(asdict(manifest))
        return manifest


def open_store_bucketed_table(
    spark: SparkSession, root: str, columns: str, buckets: int, keys: Sequence[str] = ()
) -> StoredTable:
    """Open a table bucketed by air store id, so store lookups scan only the matching buckets."""
    return StoredTable(
        spark, root, columns, keys, partition_by=STORE_ID, buckets=buckets
    )


def _null_safe_filter_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys_df``."""
    conditions = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys_df.columns]
    return df.join(
        keys_df.toDF(*(f"_{name}" for name in keys_df.columns)), conditions, how
    )
