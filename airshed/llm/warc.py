"""Read and write WARC 1.1 archives as a table of chunks, with one row per ``(record_id, chunk_no)``.

Reads and writes are streamed: each task holds a bounded batch of chunks, regardless of record size. Executors
open archives through PyArrow file systems, so paths may be mounted directories or ``hdfs://``, ``s3://`` and
``gs://`` URIs.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.errors import InvalidDataError
from airshed.llm.tables import write_table

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 128 << 20
MAX_HEADER_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_ROWS = 4096

CHUNK_SCHEMA = (
    "record_id string, chunk_no long, last boolean, headers map<string, string>, http_head binary, data binary, "
    "bytes_so_far long, digest_so_far string"
)
_MANIFEST_SCHEMA = "path string, n_records long, n_bytes long"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write chunk rows to ``.warc.gz`` files in a new directory, with one gzip member per record.

    A record's chunks must be contiguous and ordered within one partition, as produced by :func:`read_chunks` or by
    exploding a record. ``headers`` and ``http_head`` are read from chunk 0, and ``Content-Length`` must be correct.

    Returns the manifest ``(path, n_records, n_bytes)``, which is also written to ``<output_dir>/manifest``. Each
    task attempt writes its own files and Spark commits the manifest, so it covers each record exactly once
    even if executors are lost. Files missing from the manifest are orphans.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        for first_row in rows:
            path = f"{output_dir}/archives/{uuid.uuid4().hex}.warc.gz"
            file_system, fs_path = FileSystem.from_uri(path)
            file_system.create_dir(fs_path.rpartition("/")[0])
            with file_system.open_output_stream(
                fs_path, compression=None, buffer_size=1 << 20
            ) as archive:
                n_records = 0
                for first_chunk in chain([first_row], rows):
                    _write_record(archive, first_chunk, rows, level)
                    n_records += 1
                    if archive.tell() >= archive_bytes:
                        break
                n_bytes = archive.tell()
            yield pa.record_batch(
                {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    projected_df = chunks.select(
        "record_id", "chunk_no", "last", "headers", "http_head", "data"
    )
    return write_table(
        projected_df.mapInArrow(write_partition, _MANIFEST_SCHEMA),
        f"{output_dir}/manifest",
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in an externally written directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    return reader.load(input_dir).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in the ``path`` column into rows with at most ``chunk_bytes`` of payload each.

    Each row has the record's ``headers`` (with lowercase names) and the cumulative length and hex SHA-256 of
    the payload through that chunk. The row flagged ``last`` therefore describes the full payload; an empty payload
    yields only that row. The HTTP status line and headers go in ``http_head`` of chunk 0 rather than the payload.
    For duplicate headers, the last value is kept. A corrupt archive fails the job with an error naming its path.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for rows in _batched(
            row for path in paths for row in iter_archive_chunks(path, chunk_bytes)
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths_df = archives.select("path").dropna()
    return paths_df.repartition(max(paths_df.count(), 1)).mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def iter_archive_chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    """Stream one archive's chunk rows in the format described in :func:`read_chunks`."""
    file_system, fs_path = FileSystem.from_uri(path)
    with file_system.open_input_stream(fs_path, compression=None) as raw:
        buffered = io.BufferedReader(raw, 1 << 20)
        stream = (
            gzip.GzipFile(fileobj=buffered, mode="rb")
            if path.endswith(".gz")
            else buffered
        )
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _iter_record_chunks(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError("a record does not start with its version")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise InvalidDataError(f"{path} is damaged: {error!r}") from error


def _write_record(
    archive: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict], level: int
) -> None:
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in first_chunk["headers"]
            if value is not None
        ),
        "",
        "",
    ]
    archive.write(
        compressor.compress(
            "\r\n".join(lines).encode() + (first_chunk["http_head"] or b"")
        )
    )
    for chunk_no, row in enumerate(chain([first_chunk], remaining_chunks)):
        if (row["record_id"], row["chunk_no"]) != (first_chunk["record_id"], chunk_no):
            break
        archive.write(compressor.compress(row["data"]))
        if row["last"]:
            archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise InvalidDataError(
        f"the chunks of record {first_chunk['record_id']} are incomplete or out of order"
    )


def _iter_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_headers(_read_head(stream, MAX_HEADER_BYTES))
    content_length = int(headers["content-length"])
    if content_length < 0:
        raise ValueError("a record has a negative length")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_head(stream, min(content_length, MAX_HEADER_BYTES)) if is_http else b""
    )
    payload_bytes = content_length - len(http_head)
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, payload_bytes)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise EOFError("a record is cut off")
        digest.update(data)
        yield {
            "record_id": headers["warc-record-id"],
            "chunk_no": chunk_no,
            "last": stop == payload_bytes,
            "headers": headers,
            "http_head": None if chunk_no else http_head,
            "data": data,
            "bytes_so_far": stop,
            "digest_so_far": digest.hexdigest(),
        }


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read a header block up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n") if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _batched(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row["data"])
        if n_bytes >= BATCH_BYTES or len(batch) == BATCH_ROWS:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
