"""Write web pages to WARC archives and read archives that may be corrupt."""

import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from widescore.llm.batches import BLOCK_BYTES, limit_arrow_batch_size, map_blocks
from widescore.llm.tables import broadcast_if_small, temp_tables
from widescore.llm.warc_records import (
    BLANK_LINE,
    GZIP_WINDOW,
    CorruptRange,
    Record,
    format_record,
    format_digest,
    recover_records,
)
from widescore.plans.joins import aggregate_for_skew_join
from widescore.sources.folders import rename_part_files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Must be escaped in a URI: whitespace, control characters, and a suffix that would parse as a WARC version line.
UNSAFE_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]|(?<=WARC)/(?=1\.[01]$)")
COMPRESSION_LEVEL = 4
GAP = "gap"
ENTRY_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, refers_to_record string, "
    "page_id long, url string, date string, payload binary, reason string"
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime.datetime,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response and the others as revisits of it. Each task writes one archive through Spark's built-in writer,
    so any file system that Spark supports works, and a failed task leaves no partial output.

    A null ``html`` becomes an empty payload, and a null ``url`` or ``page_id`` omits that header. Duplicate rows
    produce duplicate records, and pages without an id are always responses. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select(
        payload.alias("payload"), col("page_id").cast("long"), col("url").cast("string")
    )
    payloads_df = payloads_df.withColumn("checksum", xxhash64("payload"))
    date = captured_at.astimezone(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_records(*columns: pa.Array) -> dict:
        records = (
            _format_page_record(*page, date)
            for page in zip(*(column.to_pylist() for column in columns))
        )
        return {
            "value": [
                (_gzip_member(record) if compress else record)[:-1]
                for record in records
            ]
        }

    with temp_tables(pages.sparkSession, "warc") as materialize:
        large_payloads_df = payloads_df.where(length("payload") >= min_revisit_bytes)
        digests_df = materialize(
            large_payloads_df.select(
                "page_id", "checksum", unhex(sha2("payload", 256)).alias("digest")
            )
        )
        revisits_df = materialize(
            digests_df.join(
                aggregate_for_skew_join(
                    digests_df, "digest", F.max("page_id").alias("original")
                ),
                "digest",
            )
            .where(col("page_id") != col("original"))
            .drop("digest")
            .distinct()
        )
        joined_df = payloads_df.join(
            broadcast_if_small(revisits_df), ["page_id", "checksum"], "left"
        )
        records_df = map_blocks(
            joined_df.select("payload", "page_id", "url", "original"),
            serialize_records,
            "value binary",
        )
        # The text writer copies bytes unchanged, and its line separator supplies each record's last byte.
        writer = records_df.select(col("value").cast("string")).write
        writer.text(path, compression="none", lineSep="\0" if compress else "\n")
    rename_part_files(
        pages.sparkSession, path, ".txt", ".warc.gz" if compress else ".warc"
    )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 28,
    streamed: bool = False,
) -> DataFrame:
    """Read the archives in ``path``, returning one row per record and one per quarantined byte range.

    The output follows ``ENTRY_SCHEMA``. A quarantined range has the ``record_type`` "gap", its location in
    ``file``, ``offset`` and ``length``, and the failed check in ``reason``; subsequent records are recovered.
    ``payload`` is the record's block without any HTTP headers. Empty files and directories produce no rows.

    By default, Spark loads whole files into each task. With ``streamed``, tasks open them through PyArrow and
    read one record at a time, which suits gigabyte-sized archives on local disks, S3, GCS or HDFS.
    """
    limit_arrow_batch_size(spark)
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, file_path in enumerate(batch["file_path"].to_pylist()):
                with (
                    _open(file_path)
                    if streamed
                    else pa.BufferReader(batch["content"][row_idx].as_buffer())
                ) as archive:
                    for entries in _batch_entries(
                        recover_records(archive, max_record_bytes)
                    ):
                        yield pa.RecordBatch.from_pylist(
                            [_entry_to_row(file_path, entry) for entry in entries],
                            schema,
                        )

    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        "_metadata.file_path", *([] if streamed else ["content"])
    ).mapInArrow(parse_archives, ENTRY_SCHEMA)


def resolve_revisits(entries: DataFrame, inherited_cols: list[str]) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit from its response, and add that response's page id as ``refers_to``.

    These columns are null if the response is missing. Other rows keep their values and get a null ``refers_to``.
    """
    responses_df = entries.where(col("record_type") == "response")
    originals_df = aggregate_for_skew_join(
        responses_df,
        "record_id",
        first(struct("page_id", *inherited_cols)).alias("original"),
    )
    joined_df = entries.join(
        originals_df.withColumnRenamed("record_id", "refers_to_record"),
        "refers_to_record",
        "left",
    )
    is_revisit = col("record_type") == "revisit"
    return joined_df.withColumns(
        {
            name: when(is_revisit, col("original")[name]).otherwise(col(name))
            for name in inherited_cols
        }
    ).select(
        *entries.columns, when(is_revisit, col("original.page_id")).alias("refers_to")
    )


def _format_page_record(
    payload: bytes,
    page_id: int | None,
    url: str | None,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = format_digest(hashlib.sha1(payload).digest())

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and UNSAFE_IN_URI.sub(lambda match: quote(match[0], safe=""), url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if original_id is None:
        return format_record(headers, HTTP_HEAD % len(payload) + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "WARC-Truncated": "length",
    }
    return format_record(headers | revisit_headers, HTTP_HEAD % len(payload))


def _gzip_member(record: bytes) -> bytes:
    """Gzip a record so that the output ends in a zero byte.

    The last byte is the high byte of the gzip length field. If it is nonzero, an empty member is appended.
    """
    member = zlib.compress(record, COMPRESSION_LEVEL, GZIP_WINDOW)
    return member + zlib.compress(b"", wbits=GZIP_WINDOW) if member[-1] else member


def _open(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _batch_entries(
    entries: Iterator[Record | CorruptRange],
) -> Iterator[list[Record | CorruptRange]]:
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += 256 + (len(entry.block) if isinstance(entry, Record) else 0)
        if batch_bytes >= BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _entry_to_row(file_path: str, entry: Record | CorruptRange) -> dict:
    location = {
        "file": file_path,
        "offset": entry.start,
        "length": entry.end - entry.start,
    }
    if isinstance(entry, CorruptRange):
        return location | {"record_type": GAP, "reason": entry.reason}
    headers = entry.headers
    page_id = entry.headers.get("warc-page-id", "")
    is_http = headers.get("content-type", "").startswith("application/http")
    return location | {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": (
            int(page_id)
            if re.fullmatch("-?[0-9]{1,19}", page_id) and abs(int(page_id)) < 1 << 63
            else None
        ),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload": entry.block.partition(BLANK_LINE)[2] if is_http else entry.block,
    }
