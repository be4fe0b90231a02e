"""Tests for lossless WARC round trips and format compliance. All pages are synthetic."""

import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelrank.llm import warc
from reelrank.llm.warc import NO_URL, read_warc, resolve_revisits, write_warc
from reelrank.llm.zstd_archive import read_archive, write_archive
from tests.llm.support import generate_text
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id bigint, url string, html string"
BODY = "é" * 50


def make_pages(spark, rows):
    conflicting_columns = {
        name: F.lit("other") for name in ("payload", "digest", "page", "original")
    }
    return spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(conflicting_columns)


def page(seed):
    return f"<html><nav>{generate_text(0, 150)}</nav><p>{generate_text(seed, 20)}</p></html>"


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, as_if_large
):
    url = "http://example.org/"
    cases = [
        ((3, url, BODY), "revisit", 1),
        ((1, url, BODY), "response", None),
        ((1, url, BODY), "response", None),
        ((1, f"{url}later", BODY), "revisit", 1),
        ((None, url, BODY), "revisit", 1),
        *(((n, url, "x" * 99), "response", None) for n in (4, 5)),
        ((6, None, None), "response", None),
        ((7, url, "\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n"), "response", None),
        ((8, url, generate_text(1, 900_000)), "response", None),
    ]
    output_dir = f"{tmp_path}/my archives"
    write_warc(make_pages(spark, [row for row, _, _ in cases]), output_dir)
    actual_df = resolve_revisits(
        read_warc(spark, output_dir), html=F.col("payload").cast("string")
    )
    assert_rows_equal(
        actual_df.select("page_id", "url", "html", "record_type", "refers_to"),
        [
            (n, url or NO_URL, html or "", record_type, refers_to)
            for (n, url, html), record_type, refers_to in cases
        ],
    )


def test_file_starts_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    rows = [
        (n, "http://example.org/a b\r\nWARC-Type: fake", page(n)) for n in range(1, 900)
    ]
    date = datetime(2024, 5, 6, tzinfo=UTC)
    files_df = write_warc(
        make_pages(spark, rows), f"{tmp_path}/out", date, max_file_bytes=100_000
    )
    assert sum(file.n_records for file in files_df.collect()) == len(rows)

    record = read_warc(spark, f"{tmp_path}/out").orderBy(F.desc("offset")).first()
    content = (tmp_path / "out" / record.file_name).read_bytes()
    magic, size = struct.unpack("<II", content[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[record.offset :]
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0

    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    header, block = decompressed.split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Type"]) == ("WARC/1.1", "response")
    assert fields["WARC-Date"] == "2024-05-06T00:00:00Z"
    assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert len(frame) < len(zstandard.compress(decompressed)) / 2


def test_reads_from_offset_and_rejects_truncated_archive():
    records = [page(n).encode() for n in range(1, 4)]
    sink = io.BytesIO()
    write_archive(sink, iter(records), max_bytes=1 << 20, level=3)
    offsets = [offset for offset, _ in read_archive(io.BytesIO(sink.getvalue()))]
    assert next(read_archive(io.BytesIO(sink.getvalue()), offsets[2]))[1] == records[2]
    with pytest.raises(zstandard.ZstdError, match="cut off"):
        list(read_archive(io.BytesIO(sink.getvalue()[:-1])))


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    def write_and_fail_once(*args):
        count = write_archive(*args)
        if not TaskContext.get().attemptNumber():
            raise OSError("the first attempt is lost")
        return count

    monkeypatch.setattr(warc, "write_archive", write_and_fail_once)
    write_warc(make_pages(spark, [(1, None, "page")]), f"{tmp_path}/out")
    assert_rows_equal(read_warc(spark, f"{tmp_path}/out").select("page_id"), [(1,)])


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    assert write_warc(make_pages(spark, []), f"{tmp_path}/out").count() == 0
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark, []), f"{tmp_path}/out")
