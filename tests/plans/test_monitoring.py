from datetime import UTC, datetime, timedelta

from leafline.plans import monitoring
from tests.support.plain_xml import isbn, trim_values
from tests.support.tables import assert_same_rows, group_by_key

RECORD_DDL = "title string, author_fname string, author_lname string"


def test_stream_hourly_volume(tables):
    schema = "msg_key string, hour_start timestamp, messages bigint, payload_bytes bigint, delayed bigint"
    assert_same_rows(
        tables.run(monitoring.stream_hourly_volume, schema),
        tables.sql(monitoring.HOURLY_VOLUME_SQL),
    )


def test_stream_sender_sessions(tables):
    schema = "msg_key string, session_start timestamp, session_end timestamp, messages bigint, payload_bytes bigint"
    assert_same_rows(
        tables.run(monitoring.stream_sender_sessions, schema),
        tables.sql(monitoring.SENDER_SESSIONS_SQL),
    )


def test_stream_bad_rate_alerts(tables):
    def get_window_starts(timestamp):
        latest_start = timestamp.replace(
            minute=timestamp.minute // 15 * 15, second=0, microsecond=0
        )
        return [
            latest_start - timedelta(minutes=minutes) for minutes in (0, 15, 30, 45)
        ]

    rows = tables.run(
        monitoring.stream_bad_rate_alerts,
        "msg_key string, window_start timestamp, messages bigint, bad bigint",
    )
    windows = group_by_key(
        ((m.msg_key, start), not m.doc)
        for m in tables.log
        for start in get_window_starts(m.processing_time)
    )
    assert_same_rows(
        rows,
        [
            (*key, len(bad_flags), sum(bad_flags))
            for key, bad_flags in windows.items()
            if sum(bad_flags) >= max(5, len(bad_flags) / 5)
        ],
    )


def test_stream_new_paths(tables):
    schema = "msg_key string, path string, first_seen timestamp, partition_id bigint, msg_offset bigint"
    path_occurrences = group_by_key(
        ((m.msg_key, path), (m.processing_time, *m.position))
        for m in tables.good
        for path in m.doc.paths()
    )
    assert_same_rows(
        tables.run(monitoring.stream_new_paths, schema),
        [(*key, *min(occurrences)) for key, occurrences in path_occurrences.items()],
    )


def test_stream_catalog_upsert(tables):
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    versions = []
    for book in tables.rows("book_rows"):
        row = (
            book.title,
            *(book.author.values() if book.author else [None] * 2),
            book.updated_at,
        )
        versions.append(
            (isbn(book.isbn), (book.updated_at or min_timestamp, 0, book.book_id, row))
        )
    for message in tables.good:
        values = message.doc.values()
        row = (
            None
            if values.get("status") == "withdrawn"
            else (*message.doc.record(), message.msg_time)
        )
        versions.append(
            (isbn(values.get("isbn")), (message.msg_time, 1, message.position, row))
        )
    expected = [
        (book_isbn, *max(history)[-1])
        for book_isbn, history in group_by_key(versions).items()
        if book_isbn and max(history)[-1]
    ]
    assert_same_rows(
        tables.run(
            monitoring.stream_catalog_upsert,
            f"isbn string, {RECORD_DDL}, as_of timestamp",
        ),
        expected,
    )


def test_stream_unseen_records(tables):
    existing = {
        trim_values((row.title, row.author_fname, row.author_lname))
        for row in tables.rows("processed_zone")
    }
    assert_same_rows(
        tables.run(monitoring.stream_unseen_records, RECORD_DDL),
        {trim_values(m.doc.record()) for m in tables.good} - existing,
    )


def test_stream_route_by_root(tables):
    schemas = group_by_key(
        (f.schema_label, f.field_name) for f in tables.rows("declared_fields")
    )
    expected = []
    for message_id, doc in tables.all_documents.items():
        if doc and doc.tag in schemas:
            expected.append(
                (
                    message_id,
                    doc.tag,
                    sum(
                        doc.values().get(path) is not None for path in schemas[doc.tag]
                    ),
                )
            )
        else:
            expected.append((message_id, "_undeclared" if doc else "_bad", None))
    assert_same_rows(
        tables.run(
            monitoring.stream_route_by_root,
            "message_id bigint, destination string, filled int",
        ),
        expected,
    )
