"""Tests that WARC archives are well-formed and round-trip every page. All pages are synthetic."""

import io
import struct
from collections import Counter
from hashlib import sha1
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard
from pyspark.errors import AnalysisException

from covercast.llm.warc import WarcWriter, read_warc
from covercast.llm.warc_format import read_records
from tests.llm.samples import pages, prose

TEMPLATE = (
    f"<html><nav>{prose('menu', 80)}</nav><p>%s</p><footer>{prose('foot', 40)}</footer>"
)
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999

# (page_id, url, html, original page ID if a revisit record is expected)
CASES = [
    *((n, f"http://a.example/{n}", TEMPLATE % prose(n, 30), None) for n in range(200)),
    *(
        (n, f"http://b.example/{n}", AT_LIMIT, None if n == 399 else 399)
        for n in range(300, 400)
    ),
    (399, "http://b.example/399", AT_LIMIT, None),
    (None, "http://b.example/", AT_LIMIT, 399),
    *((n, "http://c.example/", BELOW_LIMIT, None) for n in (400, 401)),
    (402, None, None, None),
    (403, "", "", None),
    (
        404,
        "http://c.example/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\0\r\n\r\n",
        None,
    ),
    (405, "http://c.example/long", prose("long", 300_000), None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    WarcWriter().write(pages(spark, [case[:3] for case in CASES]), str(path))
    return path


@pytest.fixture(scope="module")
def records(spark, folder):
    return read_warc(spark, str(folder)).collect()


def read_zstd_dictionary(archive):
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(zstandard.decompress(archive[8 : 8 + size]))


def test_every_page_round_trips_as_response_or_revisit(records):
    expected = Counter()
    for page_id, _, html, original_id in CASES:
        payload = (html or "").encode()
        record = (
            ("revisit", original_id, None)
            if original_id
            else ("response", None, payload)
        )
        expected[(page_id, *record, len(payload), sha1(payload).hexdigest())] += 1
    assert Counter((row.page_id, *row[2:7]) for row in records) == expected


@pytest.mark.usefixtures("nothing_is_small")
def test_records_match_when_originals_are_not_broadcast(spark, tmp_path, records):
    WarcWriter().write(
        pages(spark, [case[:3] for case in CASES]), f"{tmp_path}/archives"
    )
    actual = read_warc(spark, f"{tmp_path}/archives").collect()
    assert Counter(row[:7] for row in actual) == Counter(row[:7] for row in records)


def test_large_partition_is_split_into_size_limited_archives(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxRecordsPerFile", "1")
    rows = [(n, None, prose(n, 5000)) for n in range(60)]
    WarcWriter(archive_bytes=100_000).write(
        pages(spark, rows, 1), f"{tmp_path}/archives"
    )
    sizes = [file.stat().st_size for file in tmp_path.glob("archives/*.warc.zst")]
    actual = read_warc(spark, f"{tmp_path}/archives").collect()

    assert len(sizes) > 2 and max(sizes) < 250_000
    assert sorted((row.page_id, None, row.payload.decode()) for row in actual) == rows


def test_record_decompresses_independently_but_requires_dictionary(records):
    row = next(row for row in records if row.page_id == 7)
    archive = Path(urlparse(row.archive).path).read_bytes()
    frame = archive[row.offset : row.offset + row.length]
    record = zstandard.ZstdDecompressor(read_zstd_dictionary(archive)).decompress(frame)

    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Target-URI: http://a.example/7\r\n" in record
    assert record.endswith(row.payload + b"\r\n\r\n")
    assert len(frame) < len(zstandard.compress(record)) / 2
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frame)


def test_archives_are_valid_streams_and_revisits_reference_existing_responses(folder):
    archives = [file.read_bytes() for file in folder.glob("*.warc.zst")]
    assert len(archives) > 1
    for archive in archives:
        decompressor = zstandard.ZstdDecompressor(read_zstd_dictionary(archive))
        content = decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    headers = [
        record.headers for archive in archives for record in read_records(archive)
    ]
    response_ids = {
        h["warc-record-id"] for h in headers if h["warc-type"] == "response"
    }
    assert {
        h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"
    } < response_ids


def test_truncated_or_corrupt_archive_raises(folder):
    archive = next(folder.glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(archive[:-20]))
    # Corrupt the archive by flipping one bit of the last record's checksum.
    with pytest.raises(zstandard.ZstdError):
        list(read_records(archive[:-10] + bytes([archive[-10] ^ 1]) + archive[-9:]))


def test_write_fails_if_output_directory_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        WarcWriter().write(pages(spark, []), str(folder))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_write_succeeds_with_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    WarcWriter().write(pages(spark, rows), f"{tmp_path}/archives")
    assert read_warc(spark, f"{tmp_path}/archives").count() == len(rows)


@pytest.mark.parametrize(
    "template_words, sample_bytes", [(5000, 16 << 20), (45_000, 4 << 20)]
)
def test_dictionary_is_trained_on_large_pages(
    spark, tmp_path, template_words, sample_bytes
):
    template = f"<nav>{prose('large menu', template_words)}</nav>"
    rows = [(n, f"http://a.example/{n}", template + prose(n, 30)) for n in range(40)]
    WarcWriter(sample_bytes=sample_bytes).write(
        pages(spark, rows, 1), f"{tmp_path}/archives"
    )
    records = read_warc(spark, f"{tmp_path}/archives").collect()
    (archive,) = tmp_path.glob("archives/*.warc.zst")

    assert min(row.payload_bytes for row in records) > 6.5 * template_words
    assert len(read_zstd_dictionary(archive.read_bytes())) > 30_000
    assert all(
        row.length < len(zstandard.compress(row.payload)) - 5000 for row in records
    )
