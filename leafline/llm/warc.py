"""Read and write WARC archives as a table of chunks, so that no task has to hold a whole record in memory.

The chunk table has one row per ``record_id`` and ``chunk_number``. Each row contains a bounded slice of
the payload as ``data``, plus the record's ``headers``, ``http_head`` and ``payload_bytes``. An empty
payload is one empty chunk. Rows read from an archive also contain ``running_sha1``, the digest of the
payload up to the end of their chunk, and ``is_last``.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from leafline.functions.names import quoted
from leafline.llm.arrays import slice_by_text_bytes
from leafline.llm.task_files import create_file, create_output_folder, open_file
from leafline.operators.joins import lookup
from leafline.runtime import materialize

CHUNK_BYTES = 2**16

_WRITE_SCHEMA = (
    "record_id string, chunk_number bigint, headers array<struct<name: string, value: string>>, "
    "http_head binary, payload_bytes bigint, data binary"
)
_READ_SCHEMA = f"{_WRITE_SCHEMA}, running_sha1 string, is_last boolean"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTROL_CHAR_ESCAPES = {code: quote(chr(code)) for code in (*range(32), 127)}
_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**22
_ROW_BYTES = 2**10


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Build one WARC record per page, with ``record_id``, ``headers``, ``http_head`` and ``payload``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes a response and the others become revisits that refer to it. The ``Page-ID`` header stores the id.

    A null payload is treated as empty and a null URL as ``about:blank``. A page with a null id is always
    a response. Duplicate rows produce duplicate records with the same identifier. Other columns are ignored.
    """
    payload = F.coalesce(quoted(payload_column).cast("binary"), F.lit(b""))
    url = F.coalesce(quoted(url_column), F.lit("about:blank"))
    records = pages.select(quoted(id_column), url, payload, F.sha1(payload)).toDF(
        "id", "url", "payload", "digest"
    )
    records = records.withColumn(
        "record_id", _uuid_urn(F.to_json(F.struct("id", "url", "digest")))
    )
    by_digest = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .where("id is not null")
        .groupBy("digest")
    )
    originals = by_digest.agg(
        F.when(F.min("id") < F.max("id"), F.max(F.struct("id", "record_id"))).alias(
            "original"
        )
    )
    is_revisit = F.col("id") < F.col("original.id")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": _format_warc_date(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Page-ID": F.col("id").cast("string"),
    }
    return lookup(records, materialize(originals.dropna()), ["digest"]).select(
        "record_id",
        _build_headers(headers).alias("headers"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Build the chunk table by splitting each record's ``payload`` column."""
    size = F.length("payload").cast("bigint")
    chunk_number = F.col("chunk_number")
    chunk_numbers = F.sequence(
        F.lit(0), F.greatest(F.ceil(size / chunk_bytes) - 1, F.lit(0))
    )
    data = F.substring(
        "payload", (chunk_number * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)
    )
    exploded = records.withColumn("chunk_number", F.explode(chunk_numbers))
    return exploded.select(
        "record_id",
        chunk_number,
        "headers",
        "http_head",
        size.alias("payload_bytes"),
        data.alias("data"),
    )


def chunk_files(
    spark: SparkSession,
    folder: str,
    captured_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read a folder's files as a chunk table of ``resource`` records, for payloads too large for a single value.

    Each file is streamed by one task. Hidden and empty files are skipped, as in all Spark readers.
    """

    def read_file_chunks(record: dict) -> Iterator[dict]:
        with open_file(record["path"]) as file:
            for chunk_number, offset in enumerate(
                range(0, record["payload_bytes"], chunk_bytes)
            ):
                data = file.read(min(chunk_bytes, record["payload_bytes"] - offset))
                yield record | {"chunk_number": chunk_number, "data": data}

    record_id = _uuid_urn(
        F.concat_ws(" ", "path", "length", F.unix_millis("modificationTime"))
    )
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": record_id,
        "WARC-Date": _format_warc_date(captured_at),
        "WARC-Target-URI": F.col("_metadata.file_path"),
        "Content-Type": F.lit("application/octet-stream"),
    }
    records = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path",
        record_id.alias("record_id"),
        _build_headers(headers).alias("headers"),
        F.lit(b"").alias("http_head"),
        F.col("length").alias("payload_bytes"),
    )
    return _stream_chunks(records, read_file_chunks, _WRITE_SCHEMA)


def repartition_by_record(chunks: DataFrame, num_archives: int) -> DataFrame:
    """Repartition chunks into one partition per archive, with each record's chunks contiguous and in order."""
    return chunks.repartition(num_archives, "record_id").sortWithinPartitions(
        "record_id", "chunk_number"
    )


def write_archives(chunks: DataFrame, folder: str) -> int:
    """Stream each partition into a ``.warc.gz`` file in a new or empty folder; return the number of records.

    A record's chunks must be contiguous and in order, as returned by ``chunk_records``, ``read_chunks``
    and ``repartition_by_record``; a missing chunk fails the job. Each record is a separate gzip member.
    Control characters in headers are percent-encoded. Empty input writes no files.
    """
    folder = create_output_folder(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_text_bytes(batch["data"])
            for row in batch[row_slice].to_pylist()
        )
        for first_row in rows:
            with create_file(
                f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            ) as file:
                for record_count, first_chunk in enumerate(chain([first_row], rows), 1):
                    file.writelines(
                        _compress_parts(_serialize_record(first_chunk, rows))
                    )
            yield pa.record_batch({"records": [record_count]})

    counts = chunks.select(StructType.fromDDL(_WRITE_SCHEMA).names).mapInArrow(
        write_partition, "records bigint"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as a chunk table, streaming each file in one task.

    For HTTP records, the payload is the body after the HTTP headers; for others, it is the whole block.
    A truncated file, or a response that doesn't match its SHA-1 digest, fails the job.
    """
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return _stream_chunks(
        files.select("path"),
        lambda file: _read_file(file["path"], chunk_bytes),
        _READ_SCHEMA,
    )


def get_header(name: str) -> Column:
    """Return the first value for ``name`` (case-insensitive) in a chunk's ``headers``, or null if absent."""
    return F.get(
        F.filter("headers", lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with ``page_id``, ``payload_bytes``, ``payload_digest`` and ``record_type``.

    A revisit reports the payload size and digest of the response it references, and that response's
    page id as ``refers_to``. All three are null if the response is missing from ``chunks``.
    """
    payload_info = F.struct(
        get_header("Page-ID").alias("page"), "payload_bytes", "running_sha1"
    )
    records = chunks.where("is_last").select(
        "record_id", get_header("WARC-Type"), get_header("WARC-Refers-To"), payload_info
    )
    records = materialize(records.toDF("record_id", "record_type", "target", "own"))
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("target")
    )
    is_revisit = F.col("record_type") == "revisit"
    payload_info = F.when(is_revisit, F.col("original")).otherwise(F.col("own"))
    return lookup(
        records, responses.agg(F.max("own").alias("original")), ["target"]
    ).select(
        F.col("own.page").alias("page_id"),
        payload_info["payload_bytes"].alias("payload_bytes"),
        payload_info["running_sha1"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("original.page")).alias("refers_to"),
    )


def _stream_chunks(
    files: DataFrame, chunk_reader: Callable[[dict], Iterator[dict]], columns: str
) -> DataFrame:
    """Apply ``chunk_reader`` to each row of ``files``, emitting the chunks in Arrow batches of bounded size."""
    schema = StructType.fromDDL(columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in chunk_reader(file):
                rows.append(row)
                buffered_bytes += _ROW_BYTES + len(row["http_head"]) + len(row["data"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return files.mapInArrow(read_partition, schema)


def _build_headers(headers: dict[str, Column]) -> Column:
    """Build an ordered array of name/value structs, omitting headers with null values."""
    fields = F.array(
        *[
            F.struct(F.lit(name).alias("name"), value.alias("value"))
            for name, value in headers.items()
        ]
    )
    return F.filter(fields, lambda field: field["value"].isNotNull())


def _format_warc_date(timestamp: datetime) -> Column:
    return F.lit(f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")


def _uuid_urn(name: Column) -> Column:
    """Generate a name-based UUID URN, so that record ids are deterministic across task retries."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(
    first_chunk: dict, remaining_chunks: Iterator[dict]
) -> Iterator[bytes]:
    """Yield the bytes of the record starting at ``first_chunk``, consuming the rest from ``remaining_chunks``."""
    remaining_bytes = first_chunk["payload_bytes"]
    fields = [
        f"{field['name']}: {field['value']}".translate(_CONTROL_CHAR_ESCAPES)
        for field in first_chunk["headers"]
    ]
    yield "\r\n".join(
        [
            "WARC/1.1",
            *fields,
            f"Content-Length: {len(first_chunk['http_head']) + remaining_bytes}",
            "",
            "",
        ]
    ).encode()
    yield first_chunk["http_head"]
    for chunk_number, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_number"]) != (
            first_chunk["record_id"],
            chunk_number,
        ):
            break
        yield chunk["data"]
        remaining_bytes -= len(chunk["data"])
        if not remaining_bytes:
            yield b"\r\n\r\n"
            return
    raise ValueError(
        f"The chunks of {first_chunk['record_id']} are incomplete or out of order"
    )


def _compress_parts(parts: Iterator[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(level=4, wbits=16 + zlib.MAX_WBITS)
    yield from map(compressor.compress, parts)
    yield compressor.flush()


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    with open_file(path) as file:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
        )
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError(
                        f"{line[:40]!r} stands where a record should start"
                    )
        except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    unfolded = (
        _read_header_block(stream, _MAX_HEADER_BYTES)
        .replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
    )
    lines = (
        line.decode(errors="replace").partition(":")
        for line in unfolded.splitlines()
        if line
    )
    fields = [(name.strip(), value.strip()) for name, _, value in lines]
    headers = {name.lower(): value for name, value in fields}
    remaining_bytes = int(headers["content-length"])
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_header_block(stream, min(remaining_bytes, _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    remaining_bytes -= len(http_head)
    record = {
        "record_id": headers["warc-record-id"],
        "headers": [field for field in fields if field[0].lower() != "content-length"],
        "http_head": http_head,
        "payload_bytes": remaining_bytes,
    }
    digest = hashlib.sha1()
    for chunk_number in count():
        data = stream.read(min(remaining_bytes, chunk_bytes))
        if len(data) != min(remaining_bytes, chunk_bytes):
            raise EOFError(f"{record['record_id']} is cut short")
        remaining_bytes -= len(data)
        digest.update(data)
        yield record | {
            "chunk_number": chunk_number,
            "data": data,
            "running_sha1": digest.hexdigest(),
            "is_last": not remaining_bytes,
        }
        if not remaining_bytes:
            return _verify_payload_digest(headers, digest.digest())


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _verify_payload_digest(headers: dict[str, str], digest: bytes) -> None:
    algorithm, _, expected = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    is_full_response = (
        headers.get("warc-type") == "response"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if (
        is_full_response
        and algorithm == "sha1"
        and expected not in (digest.hex(), base64.b32encode(digest).decode().lower())
    ):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} doesn't match its digest"
        )
