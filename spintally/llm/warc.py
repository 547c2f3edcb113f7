"""Write pages to WARC archives, and read archives into a DataFrame of payload chunks.

Records are streamed rather than buffered in full. They are compressed chunk by chunk, and read as rows keyed by
(``record_id``, ``chunk_no``), each with a running SHA-256 of the payload. The last chunk therefore has the size and
digest of the full payload, so queries that need only those never reassemble the chunks.

Archives are opened on the executors, so their folder must be on a file system accessible to both Spark and PyArrow.
"""

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from spintally.folders import Folder
from spintally.llm.tables import join_by_size, materialize_with_size, coalesce_empty
from spintally.operators.joins import lookup
from spintally.scratch import materialize

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 1024**3

# Below this payload size, a revisit record saves no space over a full response.
MIN_REVISIT_BYTES = 100

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "chunk_no": pa.int64(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
    }
)

_BATCH_BYTES, _BATCH_ROWS = 4 * 1024 * 1024, 4096
_MAX_HEADER_BYTES = 64 * 1024 * 1024
_GZIP_LEVEL, _GZIP_WINDOW = 3, 16 + zlib.MAX_WBITS

# WARC 1.1 profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_IDENTITY_FIELDS = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
_URL_SAFE = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` and return a manifest of ``archive``, ``records`` and ``bytes``.

    The payload is UTF-8 ``html``, with null treated as empty. Payloads of at least :data:`MIN_REVISIT_BYTES` are
    deduplicated: the lowest ``page_id`` (nulls last) is written as a response and the others as revisits of it.
    Duplicate rows are all written, so a duplicated response appears twice with the same record id. Invalid URL
    characters are percent-encoded, and a null URL becomes ``about:blank``. Extra columns are ignored, and empty
    input produces no archives.

    Each task attempt uses new file names. Read only the archives in the manifest: an attempt on a lost executor
    may have left orphaned files in ``folder``.
    """
    payload = coalesce_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        hashed_pages.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    with_first_id = join_by_size(
        hashed_pages,
        materialize_with_size(duplicates, "repeated-payloads"),
        "digest",
        "left",
    )
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write, Folder(pages.sparkSession, folder).uri, warc_date, archive_bytes
    )
    return materialize(
        with_first_id.mapInArrow(
            write_partition, "archive string, records long, bytes long"
        ),
        "archive-list",
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC files listed in the ``archive`` column into rows of :data:`CHUNK_SCHEMA`.

    Each record produces at least one row, with up to ``chunk_bytes`` of ``data`` per row. The payload excludes HTTP
    headers. A truncated or malformed file, or a payload SHA-256 mismatch, fails the job with an error naming the file.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk must hold at least one byte")
    partitioned = archives.select("archive").repartitionByRange(
        max(archives.count(), 1), "archive"
    )
    return partitioned.mapInArrow(
        partial(_read, chunk_bytes), from_arrow_schema(CHUNK_SCHEMA)
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of its full payload.

    A revisit takes both from the referenced response, and ``refers_to`` holds that response's page id. All three are
    null if the response is missing.
    """
    payload_cols = [
        col("bytes_so_far").alias("payload_bytes"),
        col("sha256_so_far").alias("payload_digest"),
    ]
    is_revisit = col("record_type") == "revisit"
    last_chunks = chunks.where(
        col("is_last") & col("record_type").isin("response", "revisit")
    )
    records = materialize(
        last_chunks.select(
            "record_id", "record_type", "page_id", "refers_to", *payload_cols
        ),
        "records",
    )

    responses = records.where(~is_revisit)
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = lookup(revisits, originals.distinct(), "refers_to", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original").alias("refers_to"),
    )


def _write(
    folder: str, moment: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_record(page, memoryview(payload.as_buffer()), moment)
        for batch in batches
        for page, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        )
    )
    file_system, path = FileSystem.from_uri(folder)
    for first_record in records:
        filename = f"pages-{uuid4().hex}.warc.gz"
        record_count = 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{filename}.open", compression=None, buffer_size=2**20
        ) as archive:
            for record in chain([first_record], records):
                # One gzip member per record lets other tools start reading at any record.
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WINDOW)
                for chunk in record:
                    archive.write(compressor.compress(chunk))
                archive.write(compressor.flush())
                record_count, bytes_written = record_count + 1, archive.tell()
                if bytes_written >= archive_bytes:
                    break
        file_system.move(f"{path}/{filename}.open", f"{path}/{filename}")
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{filename}"],
                "records": [record_count],
                "bytes": [bytes_written],
            }
        )


def _serialize_record(
    page: dict, payload: memoryview, moment: str
) -> Iterator[bytes | memoryview]:
    """Yield the bytes of one WARC record in chunks of bounded size."""

    def make_record_id(page_id: int | None) -> str:
        name = f"{page['digest']}/{page_id}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    is_revisit = page["first_id"] not in (None, page["page_id"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = payload[:0] if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": moment,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["first_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(body),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    yield f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()
    yield from (
        body[start : start + CHUNK_BYTES] for start in range(0, len(body), CHUNK_BYTES)
    )
    yield b"\r\n\r\n"


def _read(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in (
        archive for batch in batches for archive in batch["archive"].to_pylist()
    ):
        file_system, path = FileSystem.from_uri(archive)
        try:
            with io.BufferedReader(
                file_system.open_input_stream(path), CHUNK_BYTES
            ) as stream:
                yield from _to_record_batches(
                    (archive, *chunk) for chunk in stream_chunks(stream, chunk_bytes)
                )
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read {archive}: {error}") from error


def stream_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Parse an uncompressed WARC stream into rows of :data:`CHUNK_SCHEMA`, without the ``archive`` column."""
    while version := stream.readline(CHUNK_BYTES):
        if version.isspace():
            continue
        fields, _ = _read_headers(stream, _MAX_HEADER_BYTES)
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError("a record lacks its version line or its length")
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _read_headers(stream, min(length, _MAX_HEADER_BYTES))[1]
        page_id = int(fields["page-id"]) if "page-id" in fields else None
        record_id, record_type, url, refers_to = map(fields.get, _IDENTITY_FIELDS)

        digest, bytes_read = hashlib.sha256(), 0
        for chunk_no in count():
            read_size = min(chunk_bytes, length - bytes_read)
            if len(data := stream.read(read_size)) < read_size:
                raise ValueError(f"record {record_id} is cut off")
            digest.update(data)
            bytes_read += read_size
            is_last = bytes_read == length
            yield record_id, record_type, page_id, url, refers_to, chunk_no, bytes_read, digest.hexdigest(), is_last, data
            if is_last:
                break
        algorithm, _, expected_digest = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        if (
            record_type == "response"
            and (algorithm, len(expected_digest)) == ("sha256", 64)
            and expected_digest != digest.hexdigest()
        ):
            raise ValueError(f"record {record_id} does not match its digest")


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line or ``max_bytes``, and return the headers by lowercase name and the bytes read."""
    fields, bytes_read = {}, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read


def _to_record_batches(chunks: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        buffered_bytes += len(chunk[-1])
        if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
            yield pa.record_batch(list(zip(*rows)), schema=CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=CHUNK_SCHEMA)
