"""Write web pages to WARC archives with large payloads deduplicated, and read and verify archives.

Tasks stream the files through PyArrow filesystems, so a folder may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.llm.lookups import lookup_join
from marketbars.llm.warc_records import WarcRecord, encode_record, read_records
from marketbars.sources.files import literal_path
from marketbars.sources.workspace import stage

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 * 1024 * 1024

_COMPRESSION_LEVEL = 6
_BUFFER_BYTES = 4 * 1024 * 1024
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new folder and return the manifest.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the lowest ``page_id`` is written as a response and the others as revisits of it. Duplicate
    rows are each written, rows with a null ``page_id`` are always responses, and a null ``url`` omits the target
    URI. Empty input produces no archives.

    Each task attempt writes to unique file names, and only successful attempts are committed to the manifest
    (``path, records``) in ``_manifest``, so a lost executor leaves at most unlisted orphan files.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    large_by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    page_id_ranges = large_by_digest.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = stage(
        page_id_ranges.where(F.col("original") < F.col("last")).drop("last"),
        "original-pages",
    )
    records = lookup_join(payloads, originals, ["digest"], ["page_id", "url"], "left")
    records = records.withColumn(
        "original", F.when(F.col("original") < F.col("page_id"), F.col("original"))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write, folder=folder, date=date, archive_bytes=archive_bytes
    )
    records.mapInArrow(write_partition, "name string, records bigint").write.parquet(
        f"{folder}/_manifest"
    )
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, records`` for each archive that ``write_archives`` committed to ``folder``."""
    manifest = spark.read.schema("name string, records bigint").parquet(
        f"{literal_path(folder)}/_manifest/*.parquet"
    )
    return manifest.select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path"), "records"
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each externally written archive matching a glob pattern, without reading its content."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(pattern)
    )
    return files.select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files in ``path`` into one row per record, with its location, header fields, ``payload`` and ``error``.

    Each file is read sequentially by one task. ``payload_digest`` is the SHA-256 of the payload as read. ``error``
    reports corrupt compression or framing, or a digest mismatch; the remaining records are still returned.
    """
    paths = archives.select("path").where(F.isnotnull("path"))
    records = paths.repartition(max(1, paths.count())).mapInArrow(
        _read, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit from the response it references, adding that ``page_id`` as ``refers_to``.

    A revisit gets an ``error`` if no valid response matches its referenced record ID and digest.
    ``records`` is scanned several times, so it should be materialised.
    """
    valid_responses = records.where(
        (F.col("record_type") == "response") & F.isnull("error")
    )
    originals = valid_responses.groupBy(
        F.col("record_id").alias("refers_to_id"), "declared_digest"
    ).agg(
        F.min(F.struct(F.col("page_id").alias("refers_to"), *columns)).alias("original")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = stage(originals, "responses")
    join_keys = ["refers_to_id", "declared_digest"]
    revisits = lookup_join(
        records.where(is_revisit), responses, join_keys, ["record_id"], "left"
    )
    error = F.coalesce(
        "error", F.when(F.isnull("original"), "the revisited response is missing")
    )
    inherited_columns = {
        name: F.col("original")[name] for name in ("refers_to", *columns)
    }
    resolved = revisits.withColumns(inherited_columns | {"error": error})
    return records.where(~is_revisit).unionByName(
        resolved.drop("original"), allowMissingColumns=True
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop path, which is not percent-encoded and uses ``s3a`` for S3."""
    scheme, has_scheme, rest = path.partition(":/")
    if not has_scheme or scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}" if has_scheme else path
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:/{quote(rest, safe='/:@')}"
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    members = (
        _encode_page(page.as_py(), date)
        for batch in batches
        for page in batch.to_struct_array()
    )
    for first_member in members:
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                n_records += 1
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"name": [file_name], "records": [n_records]})


def _encode_page(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {page['digest']} {date}').urn}>"

    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    block = _HTTP_HEADER.format(len(page["payload"])).encode() + (
        b"" if is_revisit else page["payload"]
    )
    return encode_record(fields, block, _COMPRESSION_LEVEL)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, file_path = _resolve_filesystem(path)
        rows, buffered_bytes = [], 0
        with io.BufferedReader(
            filesystem.open_input_file(file_path), _BUFFER_BYTES
        ) as file:
            for record in read_records(file):
                rows.append(_record_to_row(path, record))
                buffered_bytes += record.length + len(record.block)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    payload = record.payload
    return {
        "path": path,
        "offset": record.offset,
        "length": record.length,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "refers_to_id": record.fields.get("warc-refers-to"),
        "page_id": record.fields.get("page-id"),
        "url": record.fields.get("warc-target-uri"),
        "date": record.fields.get("warc-date"),
        "declared_digest": record.fields.get("warc-payload-digest"),
        "payload": payload,
        "payload_digest": (
            None if payload is None else hashlib.sha256(payload).hexdigest()
        ),
        "error": record.error,
    }
