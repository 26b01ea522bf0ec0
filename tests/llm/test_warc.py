"""The pages and corrupt archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from leafline.llm import plans, warc
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.feeds import make_df
from tests.support.tables import Tables, assert_same_rows, collect_rows

PAGES_DDL = "page_id bigint, url string, html string"
INDEX_DDL = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def record(record_id, block, *headers):
    header_lines = [
        "WARC/1.0",
        f"warc-record-id: <urn:x:{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_response_record(payload, digest_input):
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    headers = (
        "WARC-Type: response",
        "Content-Type: application/http",
        f"WARC-Payload-Digest: sha1:{digest}",
    )
    return record(1, b"HTTP/1.0 200 OK\r\n\r\n" + payload, *headers)


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "a" * 999,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "ab" * 2**15,
        "long " * 2_000_000,
    ] * 3
    urls = [None, "http://a.test/\r\nX: 1"]
    rows = [(i - 20, urls[i % 2], html) for i, html in enumerate(payloads)]
    pages = with_conflicting_columns(
        make_df(spark, [*rows, rows[-5], rows[13], (None, "", "nameless")], PAGES_DDL)
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    tables = Tables(spark, tmp_path)
    actual = tables.run(plans.warc_round_trip, INDEX_DDL)
    assert_same_rows(actual, tables.sql(plans.ARCHIVED_PAGES_SQL))
    assert sum(row[3] == "revisit" for row in actual) == 11


def test_chunks_have_running_digests_and_can_be_rewritten(spark, tmp_path):
    payload, (first_dir, second_dir) = bytes(range(256)) * 4, (
        str(tmp_path / name) for name in ("first one", "second")
    )
    records = warc.build_page_records(
        make_df(spark, [(1, "u", payload), (2, "v", None)], PAGES_DDL[:-6] + "binary"),
        NOON,
    )
    assert warc.write_archives(warc.chunk_records(records, 100), first_dir) == 2
    chunks = warc.read_chunks(spark, first_dir, 256)
    parts = [
        (
            payload[256 * n : 256 * n + 256],
            hashlib.sha1(payload[: 256 * n + 256]).hexdigest(),
        )
        for n in range(4)
    ]
    expected = [(n, *part, n == 3) for n, part in enumerate(parts)] + [
        (0, b"", hashlib.sha1().hexdigest(), True)
    ]
    assert_same_rows(
        collect_rows(chunks.select("chunk_number", "data", "running_sha1", "is_last")),
        expected,
    )

    warc.write_archives(
        warc.repartition_by_record(chunks.orderBy(F.desc("chunk_number")), 1),
        second_dir,
    )
    assert_same_rows(
        collect_rows(warc.read_chunks(spark, second_dir, 256)), collect_rows(chunks)
    )
    content = gzip.decompress(
        next((tmp_path / "second").glob("*.warc.gz")).read_bytes()
    )
    assert (
        content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"\r\n\r\n" + payload + b"\r\n\r\n" in content
    )
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(chunks.filter("chunk_number != 2"), str(tmp_path / "third"))


def test_reads_third_party_archives(spark, tmp_path):
    warcinfo = record(
        0,
        b"a: 1\r\n\r\nb",
        "WARC-Type: warcinfo",
        "Note: folded\r\n over",
        "Note: again",
    )
    (tmp_path / "plain.warc").write_bytes(
        warcinfo + make_response_record(b"body", b"body")
    )
    chunks = warc.read_chunks(spark, str(tmp_path)).select(
        warc.get_header("note"), "http_head", "data"
    )
    assert collect_rows(chunks) == [
        ("folded over", b"", b"a: 1\r\n\r\nb"),
        (None, b"HTTP/1.0 200 OK\r\n\r\n", b"body"),
    ]


@pytest.mark.parametrize(
    "stored",
    [
        make_response_record(b"body", b"other"),
        make_response_record(b"body", b"body")[:-6],
        b"<html>",
    ],
)
def test_corrupt_archive_fails_job(spark, tmp_path, stored):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(stored))
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        warc.read_chunks(spark, str(tmp_path)).count()


def test_streams_oversized_record_with_bounded_memory(tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(gzip.compress(record(1, bytes(2**26)), 1))
    tracemalloc.start()
    size = sum(
        len(chunk["data"])
        for chunk in warc._read_file(str(tmp_path / "large.warc.gz"), warc.CHUNK_BYTES)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 2**26 and peak < 2**21


def test_archives_files_in_chunks(spark, tmp_path):
    payloads = {
        "large file.bin": bytes(range(251)) * 40_000,
        "even.bin": bytes(2 * warc.CHUNK_BYTES),
        "empty.bin": b"",
    }
    (tmp_path / "files").mkdir()
    for name, payload in payloads.items():
        (tmp_path / "files" / name).write_bytes(payload)
    chunks = warc.chunk_files(
        spark, str(tmp_path / "files"), datetime(2025, 1, 1, tzinfo=UTC)
    )
    assert chunks.agg(F.max(F.length("data"))).first()[0] == warc.CHUNK_BYTES
    assert warc.write_archives(chunks, str(tmp_path / "archives")) == 2
    last_chunks = warc.read_chunks(spark, str(tmp_path / "archives")).filter("is_last")
    expected = [
        ("resource", len(data), hashlib.sha1(data).hexdigest())
        for data in payloads.values()
        if data
    ]
    assert_same_rows(
        collect_rows(
            last_chunks.select(
                warc.get_header("WARC-Type"), "payload_bytes", "running_sha1"
            )
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], PAGES_DDL).write.parquet(str(tmp_path / "pages.parquet"))
    assert Tables(spark, tmp_path).run(plans.warc_round_trip, INDEX_DDL) == []


def test_warc_round_trip_plan_matches_reference_sql(corpus):
    assert_same_rows(
        corpus.run(plans.warc_round_trip, INDEX_DDL),
        corpus.sql(plans.ARCHIVED_PAGES_SQL),
    )
