"""Read and write WARC 1.1 archives (ISO 28500) as a DataFrame of record chunks.

A record consists of the rows sharing a ``record_id``, ordered by ``chunk_number``. Each row holds
up to ``chunk_bytes`` of the payload and the running SHA-256 through that chunk. The last row thus
has the full payload digest, and neither the reader nor the writer buffers an entire record.

Tasks access archives through Arrow filesystems, supporting ``file``, ``hdfs``, ``s3`` and ``gs``.
"""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring,
    when,
)

from giftledger.llm.batches import (
    BATCH_BYTES,
    ColumnBatch,
    split_batches,
    map_partitions,
)
from giftledger.llm.storage import materialize
from giftledger.operators.relational import broadcast_if_small
from giftledger.operators.skew import skewed_join
from giftledger.sources import files

CHUNK_BYTES = 2**16
MAX_HEADER_BYTES = 2**20

CHUNK_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "target_uri": "string",
    "date": "string",
    "refers_to": "string",
    "declared_digest": "string",
    "content_type": "string",
    "http_head": "binary",
    "payload_bytes": "long",
    "chunk_number": "long",
    "is_last": "boolean",
    "data": "binary",
    "running_digest": "string",
}
CHUNK_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CHUNK_FIELDS.items()
)

# Maps column names to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "declared_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
GZIP_MAGIC = b"\x1f\x8b"

_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class DamagedArchive(ValueError):
    """Raised when an archive or chunk table is malformed or does not match its headers."""


def _iter_chunks(record: dict, payload: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Read a record's payload from a stream and yield chunk rows. An empty payload yields one."""
    digest = hashlib.sha256()
    remaining_bytes = record["payload_bytes"]
    for chunk_number in count():
        data = payload.read(min(remaining_bytes, chunk_bytes))
        if len(data) < min(remaining_bytes, chunk_bytes):
            raise DamagedArchive(f"record {record['record_id']} is cut short")
        digest.update(data)
        remaining_bytes -= len(data)
        position = {"chunk_number": chunk_number, "is_last": not remaining_bytes}
        yield record | position | {"data": data, "running_digest": digest.hexdigest()}
        if not remaining_bytes:
            return


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[ColumnBatch]:
    rows, estimated_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        estimated_bytes += len(chunk["data"]) + len(chunk["http_head"] or b"") + 1024
        if estimated_bytes >= BATCH_BYTES:
            yield {name: [row[name] for row in rows] for name in CHUNK_FIELDS}
            rows, estimated_bytes = [], 0
    yield {name: [row[name] for row in rows] for name in CHUNK_FIELDS}


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(batches, BATCH_BYTES):
        yield from batch.to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", uri))
    )


def page_id_of(record_id: str) -> Column:
    """Extract the page ID from a :func:`pages_to_records` record ID; null for any other ID."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def pages_to_records(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 100
) -> DataFrame:
    """Convert each row of ``pages`` (``page_id, url, html``) to a record with its full ``payload``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a response, and the rest become revisit records with empty payloads. Null html is
    treated as empty and a null url as ``about:blank``. Duplicate rows produce duplicate records,
    and a page with a null ID is always a response. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256))
    duplicate_digests = materialize(
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last"),
        "shared-payloads",
    )

    def build_record_id(page_id_column: str) -> Column:
        return format_string(
            "<urn:page:%s:%s>", page_id_column, substring("digest", 1, 16)
        )

    is_revisit = col("page_id") > col("original")
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    return skewed_join(pages, duplicate_digests, ["digest"], "page_id", "left").select(
        build_record_id("page_id").alias("record_id"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        when(is_revisit, build_record_id("original")).alias("refers_to"),
        concat(lit("sha256:"), "digest").alias("declared_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        lit(HTML_RESPONSE_HEAD).alias("http_head"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split full records, as returned by :func:`pages_to_records`, into consecutive chunks."""

    def split_record(record: dict) -> Iterator[dict]:
        payload = record.pop("payload") or b""
        return _iter_chunks(
            record | {"payload_bytes": len(payload)}, io.BytesIO(payload), chunk_bytes
        )

    return map_partitions(
        records.select(*HEADER_FIELDS, "http_head", "payload"),
        lambda batches: _batch_chunks(
            chain.from_iterable(map(split_record, _iter_rows(batches)))
        ),
        CHUNK_SCHEMA,
    )


def _header(chunk: dict) -> bytes:
    http_head = chunk["http_head"] or b""
    fields = {name: chunk[column] for column, name in HEADER_FIELDS.items()}
    fields["WARC-Profile"] = (
        REVISIT_PROFILE if chunk["record_type"] == "revisit" else None
    )
    fields["Content-Length"] = str(len(http_head) + chunk["payload_bytes"])
    lines = (
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_head


def _write_record(
    first_chunk: dict, remaining_chunks: Iterator[dict], archive: BinaryIO
) -> None:
    """Write the record starting at ``first_chunk`` as one gzip member, validating each chunk."""
    digest, bytes_written = hashlib.sha256(), 0
    with gzip.GzipFile("", "wb", compresslevel=1, fileobj=archive, mtime=0) as member:
        member.write(_header(first_chunk))
        for chunk_number, chunk in enumerate(chain([first_chunk], remaining_chunks)):
            digest.update(chunk["data"])
            bytes_written += member.write(chunk["data"])
            actual = chunk["record_id"], chunk["chunk_number"], chunk["running_digest"]
            if actual != (first_chunk["record_id"], chunk_number, digest.hexdigest()):
                break
            if chunk["is_last"] and bytes_written == first_chunk["payload_bytes"]:
                member.write(b"\r\n\r\n")
                return
    raise DamagedArchive(
        f"record {first_chunk['record_id']} has missing or altered chunks"
    )


def regroup_record_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition chunks by record, deduplicate them and restore their order."""
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_number"]
    )
    return deduplicated.sortWithinPartitions("record_id", "chunk_number")


def write_archives(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Stream each partition to a ``.warc.gz`` file in a new ``output_dir`` and return a manifest.

    Each record's chunks must be contiguous and ordered, as returned by :func:`split_into_chunks`,
    :func:`read_archives` and :func:`regroup_record_chunks`; otherwise the job fails with
    :class:`DamagedArchive`. Files are renamed to their final path only when complete, so task
    failures and duplicate attempts are safe.
    """
    spark = chunks.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(output_dir)
    hadoop_fs, hadoop_path = files.resolve(spark, output_dir)
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = hadoop_fs.makeQualified(hadoop_path).toString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rows = _iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        arrow_fs, path = _resolve_filesystem(output_uri)
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/_{filename}.{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(temp_path, None, buffer_size=2**20) as archive:
            for n_records, first_chunk in enumerate(chain([first_row], rows), 1):
                _write_record(first_chunk, rows, archive)
        arrow_fs.move(temp_path, f"{path}/{filename}")
        yield {"path": [f"{output_uri}/{filename}"], "n_records": [n_records]}

    manifest = map_partitions(
        chunks.select(*CHUNK_FIELDS), write_partition, "path string, n_records long"
    )
    return materialize(manifest, "archive-list")


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, stopping at ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while header := _read_head(stream, MAX_HEADER_BYTES):
        if header.isspace():
            continue
        version, *lines = re.sub(
            r"\r?\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\n")
        field_parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t\r") for name, _, value in field_parts}
        is_complete = header.endswith((b"\n\r\n", b"\n\n")) and version.startswith(
            "WARC/"
        )
        if not is_complete or not fields.get("content-length", "").isdecimal():
            raise DamagedArchive(f"no record header at {header[:60]!r}")
        record = {
            column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
        }
        payload_bytes = int(fields["content-length"])
        http_head = None
        if (record["content_type"] or "").startswith("application/http"):
            http_head = _read_head(stream, min(payload_bytes, MAX_HEADER_BYTES))
            payload_bytes -= len(http_head)
        record |= {"http_head": http_head, "payload_bytes": payload_bytes}
        yield from _iter_chunks(record, stream, chunk_bytes)


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    arrow_fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(arrow_fs.open_input_stream(path, None), 2**20) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(GZIP_MAGIC) else raw
        )
        try:
            yield from _read_records(stream, chunk_bytes)
        except (DamagedArchive, EOFError, gzip.BadGzipFile) as error:
            raise DamagedArchive(f"{uri}: {error}") from error


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read plain or gzipped archives from a file, directory or glob into record chunks.

    Spark lists the files and assigns them to tasks by size. An HTTP record's payload is the
    undecoded body following its ``http_head``. A corrupt archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        archives = (
            _read_archive(row["path"], chunk_bytes) for row in _iter_rows(batches)
        )
        return _batch_chunks(chain.from_iterable(archives))

    archive_paths = spark.read.format("binaryFile").load(path).select("path")
    return map_partitions(archive_paths, read_partition, CHUNK_SCHEMA)


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record with its observed ``payload_bytes`` and ``payload_digest``.

    Revisits inherit both from the referenced record, or get nulls if it is not in ``chunks``.
    """
    metadata_columns = [
        "record_id",
        "record_type",
        "target_uri",
        "date",
        "refers_to",
        "declared_digest",
    ]
    last_chunks = materialize(
        chunks.filter("is_last").select(
            *metadata_columns,
            (col("chunk_number") + 1).alias("n_chunks"),
            struct(
                "payload_bytes", col("running_digest").alias("payload_digest")
            ).alias("own"),
        ),
        "record-index",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        last_chunks.filter(is_revisit)
        .select(col("refers_to").alias("record_id"))
        .distinct()
    )
    originals = (
        last_chunks.filter(~is_revisit)
        .join(broadcast_if_small(referenced_ids), "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min("own").alias("revisited"))
    )
    resolved = skewed_join(
        last_chunks,
        materialize(originals, "revisited"),
        ["refers_to"],
        "record_id",
        "left",
    )
    payload = when(is_revisit, col("revisited")).otherwise(col("own"))
    return resolved.withColumn("payload", payload).select(
        *metadata_columns, "n_chunks", "payload.*"
    )
