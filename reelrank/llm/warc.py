"""Read and write web pages as WARC 1.1 archives with per-record Zstandard dictionary compression.

Spark deduplicates payloads and builds and parses the records. Each task streams records to or
from its own files, in the format defined by `zstd_archive`.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.batches import Batches, map_batches
from reelrank.llm.zstd_archive import read_archive, write_archive
from reelrank.operators.joins import skew_join
from reelrank.scratch import materialize
from reelrank.storage import (
    SUCCESS_MARKER,
    escape_glob,
    exists,
    hadoop_path,
    resolve_arrow_filesystem,
    qualified_uri,
)

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20

_FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "n_records": pa.int64(), "size_bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of `pages` to a new `folder` and return the file names and sizes.

    Among pages with identical `html` of at least `min_revisit_bytes`, the lowest `page_id` is
    written as a response record and the rest as revisit records. Null ids sort last, and ties are
    broken by ascending `url`. Rows that match in all three columns produce identical records.
    Null `html` is treated as empty, a null `url` becomes `NO_URL`, and spaces, tabs and line
    breaks in URLs are percent-encoded.

    Files are staged until every task has succeeded, so task retries leave no orphaned files.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = _with_originals(pages, min_revisit_bytes).select(
        _build_record(date).alias("record")
    )

    uri = qualified_uri(spark, folder)
    staging_dir = f"_drafts-{uuid.uuid4().hex}"
    fs, staging_path = hadoop_path(spark, f"{folder}/{staging_dir}")
    fs.mkdirs(staging_path)
    try:
        write_partition = partial(
            _write_staged_files, f"{uri}/{staging_dir}", max_file_bytes, level
        )
        manifest = materialize(
            map_batches(records, write_partition, _FILES_SCHEMA), "warc-drafts"
        )
        published = map_batches(
            manifest, partial(_publish_staged_files, uri, staging_dir), _FILES_SCHEMA
        )
        published.write.format("noop").mode("append").save()
    finally:
        fs.delete(staging_path, True)
    fs.createNewFile(hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")[1])
    return manifest


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all archives in `folder`, each with its `file_name` and `offset`.

    The other columns are `record_id`, `record_type`, `page_id`, `url`, `captured_at`,
    `stated_digest`, `original_id` and `payload`. A revisit record has an empty payload, and its
    `original_id` references the record that contains the content; see `resolve_revisits`.
    """
    file_names = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(escape_glob(folder))
        .select(F.substring_index("path", "/", -1).alias("file_name"))
    )
    records = map_batches(
        file_names, partial(_read_files, qualified_uri(spark, folder)), _RECORDS_SCHEMA
    )

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.regexp_extract("header", rf"(?i)\n{name}: *([^\r]*)", 1), F.lit("")
        )

    return records.select(
        "file_name",
        "offset",
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").try_cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        extract_field("WARC-Payload-Digest").alias("stated_digest"),
        extract_field("WARC-Refers-To").alias("original_id"),
        "payload",
    )


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Replace `payload` with the columns in `payload_exprs`, evaluated on the full payload.

    Revisit records take these values from the original response, whose `page_id` becomes
    `refers_to`; the values are null if that response is missing. Only the expression results are
    shuffled, so avoid selecting the raw payload unless it is needed.
    """
    content = F.struct(*(expr.alias(name) for name, expr in payload_exprs.items()))
    projected = materialize(
        records.withColumn("content", content).drop("payload"), "warc-records"
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = projected.filter(~is_revisit).select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "content",
    )
    revisits = skew_join(
        projected.filter(is_revisit).drop("content"),
        originals.distinct(),
        "original_id",
        "left",
    )
    resolved = projected.filter(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    return resolved.select("*", "content.*").drop("content")


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `payload`, `digest` and, for revisits, the `original` page."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(NO_URL))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    page_id = F.col("page_id").cast("long")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.struct(
            page_id.isNull().alias("is_last"), page_id.alias("id"), url.alias("url")
        ).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return skew_join(hashed_pages, duplicates, "digest", "left").withColumn(
        "original", F.when(F.col("original") != F.col("page"), F.col("original"))
    )


def _record_id(page_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    hex_digest = F.sha1(F.concat_ws(" ", f"{page_col}.id", f"{page_col}.url", "digest"))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _build_record(date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page"),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("page.url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
            "WARC-Refers-To-Target-URI": F.col("original.url"),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "Page-ID": F.col("page.id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(body),
        },
    )
    return F.concat(warc_header, http_header, body, F.lit(_BLANK_LINE))


def _write_staged_files(
    uri: str, max_file_bytes: int, level: int, batches: Batches
) -> Batches:
    fs, folder = resolve_arrow_filesystem(uri)
    records = (record.as_py() for batch in batches for record in batch["record"])
    for first_record in records:
        name = f"{uuid.uuid4().hex}{SUFFIX}"
        with fs.open_output_stream(f"{folder}/{name}", None, _BATCH_BYTES) as sink:
            n_records = write_archive(
                sink, chain([first_record], records), max_file_bytes, level
            )
            size_bytes = sink.tell()
        yield pa.record_batch([[name], [n_records], [size_bytes]], schema=_FILES_SCHEMA)


def _publish_staged_files(uri: str, drafts: str, batches: Batches) -> Batches:
    fs, folder = resolve_arrow_filesystem(uri)
    for batch in batches:
        for name in batch["file_name"].to_pylist():
            if fs.get_file_info(f"{folder}/{name}").type == FileType.NotFound:
                fs.move(f"{folder}/{drafts}/{name}", f"{folder}/{name}")
        yield batch


def _read_files(uri: str, batches: Batches) -> Batches:
    fs, folder = resolve_arrow_filesystem(uri)

    def iter_records() -> Iterator[tuple[str, int, bytes]]:
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with fs.open_input_file(f"{folder}/{name}") as source:
                yield from (
                    (name, offset, record) for offset, record in read_archive(source)
                )

    rows, buffered_bytes = [], 0
    for name, offset, record in iter_records():
        header, _, block = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
        if b"\ncontent-type: application/http" in header.lower():
            block = block.partition(_BLANK_LINE)[2]
        rows.append((name, offset, header.decode(errors="replace"), block))
        buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORDS_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORDS_SCHEMA)
