"""Pack documents into training sequences using streaming best-fit bin packing in bounded memory.

Each partition keeps a fixed number of context windows open. A chunk goes to the window where it
leaves the least free space. If it fits in none, the fullest window is emitted and a new one is
opened. Only windows still open at the end are shuffled and repacked with those of other partitions.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covercast.llm.tasks import slice_batches, store, to_utf8
from covercast.llm.tokenization import ID_BYTES, BpeTokenizer, Codec, pack_token_id

_PLACEMENT_SCHEMA = (
    "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long,"
    " left_open boolean"
)
# Low bits of a sequence id used for its counter. The high bits hold its partition or merge group.
_NUMBER_BITS = 32
_WINDOWS_PER_BATCH = 128


class DocumentChunk(NamedTuple):
    """A whole document, or a slice of a document that is longer than a window."""

    id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_best_fit(
    chunks: Iterable[DocumentChunk], capacity: int, open_windows: float
) -> Iterator[tuple[list[DocumentChunk], bool]]:
    """Yield each packed window as it closes, with a flag for those still open at end of input."""
    active = []  # (free_space, arrival_index, window), fullest first
    for arrival_index, chunk in enumerate(chunks):
        best_fit = bisect_left(active, (chunk.length,))
        free_space, _, window = (
            active.pop(best_fit) if best_fit < len(active) else (capacity, 0, [])
        )
        window.append(chunk)
        if free_space == chunk.length:
            yield window, False
            continue
        if len(active) >= open_windows:
            yield active.pop(0)[2], False
        insort(active, (free_space - chunk.length, arrival_index, window))
    for _, _, window in active:
        yield window, True


@dataclass(frozen=True)
class SequencePacker:
    """Pack documents, each terminated by ``end_id``, into sequences of ``capacity`` tokens.

    A document is split only if it is longer than a sequence. Windows left open are repacked in
    groups of ``merged_partitions`` partitions, so no task holds more than
    ``merged_partitions * open_windows`` windows.
    """

    capacity: int = 4096
    end_id: int = 2
    open_windows: int = 128
    merged_partitions: int = 8

    def __post_init__(self):
        if min(self.capacity, self.open_windows, self.merged_partitions) < 1:
            raise ValueError(
                "capacity, open_windows and merged_partitions must be positive"
            )

    def pack(
        self,
        docs: DataFrame,
        tokenizer: BpeTokenizer,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Tokenize and pack documents into one row per chunk. Each token is in exactly one chunk.

        The columns are the document id, the chunk's ``start`` in the document, its ``length``, the
        document's ``doc_tokens``, the packed token ``ids``, and the chunk's ``sequence_id`` and
        ``offset``. Which documents share a sequence depends on the partitioning of ``docs``.

        Null or empty text produces only ``end_id``. Every row is packed, including duplicates and
        rows with a null id. Best-fit ties go to the least recently updated window. Other columns
        are ignored. Empty input produces an empty result.
        """
        rows = docs.select(id_column, to_utf8(text)).toDF("id", "text")
        schema = StructType([rows.schema["id"], *StructType.fromDDL(_PLACEMENT_SCHEMA)])
        arrow_schema = to_arrow_schema(schema)
        codec = tokenizer.codec

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            windows = pack_best_fit(
                self._pieces(codec.value, batches), self.capacity, self.open_windows
            )
            return _to_record_batches(
                windows, 2 * TaskContext.get().partitionId(), arrow_schema
            )

        def repack_open_windows(
            group_key: tuple[pa.Scalar], open_chunks: pa.Table
        ) -> pa.Table:
            order = [
                (name, "descending") for name in ("length", "sequence_id", "offset")
            ]
            columns = (
                open_chunks.sort_by(order)
                .select(DocumentChunk._fields)
                .to_pydict()
                .values()
            )
            windows = pack_best_fit(
                map(DocumentChunk, *columns), self.capacity, math.inf
            )
            batches = _to_record_batches(
                windows, 2 * group_key[0].as_py() + 1, arrow_schema
            )
            return pa.Table.from_batches(batches)

        packed = store(rows.mapInArrow(pack_partition, schema), "pieces")
        partition_id = F.shiftright("sequence_id", _NUMBER_BITS + 1)
        repacked = (
            packed.where("left_open")
            .groupBy(F.floor(partition_id / self.merged_partitions).alias("group"))
            .applyInArrow(repack_open_windows, schema)
        )
        chunks = packed.where("NOT left_open").union(repacked)
        return chunks.drop("left_open").withColumnRenamed("id", id_column)

    def sequences(self, chunks: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return the padded ``ids``, unpadded ``n_tokens`` and chunk ``offsets`` of each sequence.

        A sequence is padded to ``capacity`` unless its length is a power of two.
        """
        sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
            "pieces"
        )
        n_tokens = F.col("n_tokens")
        offsets = F.col("pieces.offset").alias("offsets")
        padded_len = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
            self.capacity
        )
        unpadded_ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        ids = F.rpad(
            unpadded_ids,
            (padded_len * ID_BYTES).cast("int"),
            F.lit(pack_token_id(pad_id)),
        )
        return (
            chunks.groupBy("sequence_id")
            .agg(sorted_chunks, F.sum("length").alias("n_tokens"))
            .select("sequence_id", ids.alias("ids"), n_tokens, offsets)
        )

    def _pieces(
        self, codec: Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[DocumentChunk]:
        for batch in slice_batches(batches):
            for doc_id, ids in zip(
                batch["id"].to_pylist(), codec.encode(batch["text"].to_pylist())
            ):
                ids += pack_token_id(self.end_id)
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, self.capacity):
                    chunk = ids[start * ID_BYTES : (start + self.capacity) * ID_BYTES]
                    yield DocumentChunk(
                        doc_id, start, len(chunk) // ID_BYTES, n_tokens, chunk
                    )


def _to_record_batches(
    windows: Iterator[tuple[list[DocumentChunk], bool]],
    source_id: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Convert windows to record batches with one row per chunk.

    ``source_id`` is even for partitions and odd for merge groups.
    """
    numbered_windows = enumerate(windows, source_id << _NUMBER_BITS)
    while window_batch := list(islice(numbered_windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, (window, left_open) in window_batch:
            offset = 0
            for chunk in window:
                rows.append((*chunk, sequence_id, offset, left_open))
                offset += chunk.length
        yield pa.record_batch(list(zip(*rows)), schema=schema)
