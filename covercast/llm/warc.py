"""Read and write dictionary-compressed WARC archives.

Compressing each record independently allows random access by offset, but cannot exploit redundancy
across records. A dictionary trained on the records recovers the lost compression ratio.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import accumulate, chain, islice

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from covercast.llm import warc_format
from covercast.llm.bloom import bloom_left_join
from covercast.llm.tasks import SLICE_BYTES, slice_batches, store, to_utf8
from covercast.llm.warc_format import Capture, Record, build_page_record
from covercast.sources.filesystem import Location

EXTENSION = ".warc.zst"

# Sampled pages are truncated so that at least this many fit in the dictionary training sample.
_MIN_SAMPLED_PAGES = 8
# Spark starts a new file after this many rows. Each row is a chunk of records or empty padding.
_ROWS_PER_ARCHIVE = 4096
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


@dataclass(frozen=True)
class WarcWriter:
    """Writes one record per page, starting a new archive per partition or after ``archive_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the others as revisits that refer to it. The dictionary is
    limited to ``dictionary_bytes``. It is trained on pages of any size, sampled in hash order up to
    ``dictionary_samples`` pages or ``sample_bytes``, with each page capped at an eighth of that.
    """

    min_revisit_bytes: int = 1000
    dictionary_bytes: int = 110 << 10
    dictionary_samples: int = 1000
    sample_bytes: int = 16 << 20
    level: int = 3
    archive_bytes: int = 64 << 20

    def write(
        self,
        pages: DataFrame,
        output_dir: str,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
        captured_at: datetime | None = None,
    ) -> None:
        """Write the pages as WARC archives to ``output_dir``, which must not already exist.

        The payload is the full HTML in UTF-8, or empty if null. A missing URL is written as
        ``about:blank``. Null ids rank lowest. Duplicate rows each get a record, and all rows tied
        for the largest id are written as responses. Other columns are ignored. An empty DataFrame
        produces a directory with no page records.
        """
        captured_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
        warc_date = captured_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
        page = F.struct(
            F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url")
        )
        payloads_df = pages.select(
            page.alias("page"), to_utf8(html_column).alias("payload")
        )
        compress = partial(
            self._compress,
            self._dictionary(payloads_df, warc_date),
            output_dir,
            warc_date,
        )
        # The text writer passes bytes through unchanged, and its commit protocol makes task retries
        # safe on any file system. It requires a line separator, so use an empty skippable frame.
        frames_df = self._with_originals(payloads_df).mapInArrow(
            compress, "frames binary"
        )
        writer = frames_df.select(F.col("frames").cast("string")).write
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_ARCHIVE)
        writer.text(
            output_dir, compression="none", lineSep=warc_format.EMPTY_FRAME.decode()
        )
        for name in Location(pages.sparkSession, output_dir).children():
            if name.endswith(".txt"):
                archive_path = f"{output_dir}/{name.removesuffix('.txt')}{EXTENSION}"
                Location(pages.sparkSession, f"{output_dir}/{name}").move_to(
                    archive_path
                )

    def _dictionary(self, df: DataFrame, warc_date: str) -> bytes:
        max_page_bytes = self.sample_bytes // _MIN_SAMPLED_PAGES
        row_hash = F.xxhash64("page", "payload")
        size = F.least(F.length("payload"), F.lit(max_page_bytes))
        hashes_df = df.select(row_hash.alias("lot"), size).distinct()
        candidates = hashes_df.orderBy("lot").limit(self.dictionary_samples).collect()
        cumulative_bytes = accumulate(size for _, size in candidates)
        sampled_hashes = [
            row.lot
            for row, total in zip(candidates, cumulative_bytes)
            if total <= self.sample_bytes
        ]
        sample_df = df.withColumn("lot", row_hash).where(
            F.col("lot") <= max(sampled_hashes, default=0)
        )
        sample_df = sample_df.withColumn(
            "payload", F.substring("payload", 1, max_page_bytes)
        )
        sample = sorted(sample_df.distinct().collect(), key=lambda row: row.lot)
        records = [
            build_page_record(Capture(*row.page), bytes(row.payload), warc_date)
            for row in sample
        ]
        empty_record = build_page_record(Capture(None, None), b"", warc_date)
        return warc_format.train_dictionary(
            records or [empty_record], self.dictionary_bytes
        )

    def _with_originals(self, df: DataFrame) -> DataFrame:
        """Add an ``original`` column with the page each revisit refers to, null for responses."""
        hashed_df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
        originals_df = (
            hashed_df.where(F.length("payload") >= self.min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        joined_df = bloom_left_join(
            hashed_df, store(originals_df.drop("copies"), "originals"), "digest"
        )
        is_revisit = ~F.col("page.id").eqNullSafe(F.col("original.id"))
        original = F.when(is_revisit, F.col("original"))
        return joined_df.select("page", "payload", original.alias("original"))

    def _compress(
        self,
        dictionary: bytes,
        output_dir: str,
        warc_date: str,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(
            self.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        ).compress

        def build_frame(page: dict, payload: bytes, original: dict | None) -> bytes:
            refers_to = original and Capture(*original.values())
            return compress(
                build_page_record(
                    Capture(*page.values()), payload, warc_date, refers_to
                )
            )

        chunks = (
            b"".join(map(build_frame, *batch.to_pydict().values()))
            for batch in slice_batches(batches)
        )
        for archive_index, first_chunk in enumerate(chunks):
            archive_name = (
                f"{output_dir} {TaskContext.get().partitionId()} {archive_index}"
            )
            warcinfo = compress(
                warc_format.build_warcinfo_record(archive_name, warc_date)
            )
            yield from self._archive(
                warc_format.build_dictionary_frame(dictionary) + warcinfo + first_chunk,
                chunks,
            )

    def _archive(
        self, first_chunk: bytes, chunks: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one file's rows. At the size limit, pad with empty rows to force a rollover."""
        total_bytes = 0
        for row_count, chunk in enumerate(
            islice(chain([first_chunk], chunks), _ROWS_PER_ARCHIVE), start=1
        ):
            yield pa.record_batch({"frames": [chunk]})
            total_bytes += len(chunk)
            if total_bytes >= self.archive_bytes and row_count < _ROWS_PER_ARCHIVE:
                yield pa.record_batch(
                    {"frames": [b""] * (_ROWS_PER_ARCHIVE - row_count)}
                )
                return


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of :class:`WarcWriter` archives, with one row per response or revisit.

    A revisit has a null ``payload``, but carries the ``payload_bytes`` and hex SHA-1
    ``payload_digest`` of the page it ``refers_to``. ``archive``, ``offset`` and ``length`` locate
    the record's frame. A payload that doesn't match its digest raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(input_dir)
    )
    return files_df.select("path", "content").mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in warc_format.read_records(content.as_buffer()):
                if record.headers["warc-type"] in ("response", "revisit"):
                    rows.append(_record_to_row(record, path))
                    buffered_bytes += len(record.block)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record, archive_path: str) -> dict[str, object]:
    headers = record.headers
    http_headers, payload = warc_format.parse_message(record.block)
    is_response = headers["warc-type"] == "response"
    digest = headers["warc-payload-digest"]
    if is_response and warc_format.payload_digest(payload) != digest:
        raise ValueError(
            f"the record at byte {record.offset} of {archive_path} fails its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "archive": archive_path,
        "offset": record.offset,
        "length": record.length,
    }
