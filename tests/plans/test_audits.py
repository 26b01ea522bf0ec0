import math
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise

from leafline.plans import audits
from tests.support.plain_xml import RECORD_FIELDS, isbn, trim_values
from tests.support.tables import assert_same_rows, group_by_key

RECORD_DDL = "title string, author_fname string, author_lname string"


def _truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def _record(row):
    return tuple(getattr(row, name) for name in RECORD_FIELDS)


def _group_by_isbn(tables):
    """Group parsed message values by ISBN, ordered by event time, partition and offset."""
    payloads = [
        m.doc.values()
        for m in sorted(tables.good, key=lambda m: (m.msg_time, m.position))
    ]
    return group_by_key(
        (isbn(values.get("isbn")), values)
        for values in payloads
        if isbn(values.get("isbn"))
    )


def test_offset_gaps(tables):
    schema = "partition_id bigint, first_missing bigint, last_missing bigint, n_missing bigint, noticed_at timestamp"
    assert_same_rows(
        tables.run(audits.offset_gaps, schema), tables.sql(audits.OFFSET_GAPS_SQL)
    )


def test_consumer_lag(tables):
    schema = (
        "consumer_group string, partition_id bigint, next_offset bigint, pending bigint, oldest_pending timestamp, "
        "expired boolean"
    )
    assert_same_rows(
        tables.run(audits.consumer_lag, schema), tables.sql(audits.CONSUMER_LAG_SQL)
    )


def test_late_record_audit(tables):
    schema = (
        "partition_id bigint, msg_offset bigint, msg_key string, msg_time timestamp, newest_seen timestamp, "
        "behind_seconds bigint"
    )
    assert_same_rows(
        tables.run(audits.late_record_audit, schema),
        tables.sql(audits.LATE_MESSAGES_SQL),
    )


def test_dedup_records(tables):
    schema = (
        f"{RECORD_DDL}, partition_id bigint, msg_offset bigint, processing_time timestamp, "
        "copies bigint, spellings bigint"
    )
    expected = [
        (
            *record,
            *messages[0].position,
            messages[0].processing_time,
            len(messages),
            len({m.msg_value for m in messages}),
        )
        for record, messages in group_by_key(
            (m.doc.record(), m) for m in tables.good
        ).items()
    ]
    assert_same_rows(tables.run(audits.dedup_records, schema), expected)


def test_ingest_accounting(tables):
    seen, expected = set(), []
    for hour, messages in group_by_key(
        (_truncate_to_hour(m.processing_time), m) for m in tables.log
    ).items():
        records = [m.doc.record() for m in messages if m.doc]
        new_count = len(set(records) - seen)
        expected.append(
            (
                hour,
                len(messages),
                len(messages) - len(records),
                new_count,
                len(records) - new_count,
            )
        )
        seen.update(records)
    schema = "hour_start timestamp, received bigint, bad bigint, new_records bigint, repeats bigint"
    assert_same_rows(tables.run(audits.ingest_accounting, schema), expected)


def test_watermark_sizing(tables):
    rows = tables.run(
        audits.watermark_sizing,
        "delay_minutes int, repeats bigint, caught bigint, caught_share double",
    )
    arrivals = group_by_key((m.doc.record(), m.processing_time) for m in tables.good)
    gaps = [
        later - earlier
        for times in arrivals.values()
        for earlier, later in pairwise(times)
    ]
    dedup_counts = {
        minutes: sum(gap <= timedelta(minutes=minutes) for gap in gaps)
        for minutes in (1, 10, 60, 360, 1440)
    }
    assert_same_rows(
        rows,
        [
            (minutes, len(gaps), count, count / len(gaps) if gaps else None)
            for minutes, count in dedup_counts.items()
        ],
    )


def test_delivery_audit(tables):
    def normalize(values):
        return [value or None for value in trim_values(values)]

    payloads_by_isbn = _group_by_isbn(tables)
    expected = []
    for book in tables.rows("book_rows"):
        record = normalize(
            [book.title, *(book.author.values() if book.author else [None] * 2)]
        )
        sent_records = [
            normalize(map(values.get, RECORD_FIELDS))
            for values in payloads_by_isbn[isbn(book.isbn)]
        ]
        status = (
            "no_isbn"
            if not isbn(book.isbn)
            else (
                "delivered"
                if record in sent_records
                else "altered" if sent_records else "missing"
            )
        )
        expected.append(
            (book.book_id, len(sent_records), sent_records.count(record), status)
        )
    assert_same_rows(
        tables.run(
            audits.delivery_audit,
            "book_id bigint, messages bigint, intact bigint, status string",
        ),
        expected,
    )


def test_field_change_history(tables):
    updates = []
    for message in sorted(tables.good, key=lambda m: (m.msg_time, m.position)):
        values = message.doc.values()
        for path in (*RECORD_FIELDS, "pages", "price", "status"):
            book_isbn = isbn(values.get("isbn"))
            value = (values.get(path) or "").strip(" ")
            updates += (
                [((book_isbn, path), (value, message.msg_time))]
                if book_isbn and value
                else []
            )
    expected = []
    for key, values in group_by_key(updates).items():
        versions = [
            next(group) for _, group in groupby(values, key=lambda pair: pair[0])
        ]
        expected += [
            (*key, n, *version, valid_to)
            for n, (version, (_, valid_to)) in enumerate(
                pairwise([*versions, (None, None)]), 1
            )
        ]
    schema = "isbn string, path string, version int, value string, valid_from timestamp, valid_to timestamp"
    assert_same_rows(tables.run(audits.field_change_history, schema), expected)


def test_book_identity_groups(tables):
    edges = {
        (book_isbn, trim_values(map(values.get, RECORD_FIELDS)))
        for book_isbn, payloads in _group_by_isbn(tables).items()
        for values in payloads
    }
    records_by_isbn = group_by_key(edge for edge in edges if edge[1][0])
    isbns_by_record = group_by_key(edge[::-1] for edge in edges)
    expected = []
    for book_isbn in records_by_isbn:
        component, reachable = set(), {book_isbn}
        while reachable != component:
            component = reachable
            records = {
                record for member in component for record in records_by_isbn[member]
            }
            reachable = {
                member for record in records for member in isbns_by_record[record]
            }
        expected.append((book_isbn, min(component), len(component), len(records)))
    schema = "isbn string, group_isbn string, n_isbns bigint, n_records bigint"
    assert_same_rows(tables.run(audits.book_identity_groups, schema), expected)


def test_edition_chains(tables):
    payloads_by_isbn = _group_by_isbn(tables)
    expected = []
    predecessors = {
        book_isbn: old_isbn
        for book_isbn, payloads in payloads_by_isbn.items()
        for values in payloads
        if (old_isbn := isbn(values.get("replaces")))
    }
    for book_isbn in payloads_by_isbn:
        visited, current = set(), book_isbn
        while current in predecessors and current not in visited:
            visited.add(current)
            current = predecessors[current]
        expected.append(
            (book_isbn, None, None, True)
            if current in visited
            else (book_isbn, current, len(visited), False)
        )
    assert_same_rows(
        tables.run(
            audits.edition_chains,
            "isbn string, first_isbn string, hops int, loops boolean",
        ),
        expected,
    )


def test_approx_delay_quantiles(tables):
    schema = "msg_key string, percentile int, messages bigint, delay_micros bigint, payload_bytes bigint"
    rows = tables.run(audits.approx_delay_quantiles, schema)
    messages_by_key = group_by_key((m.msg_key, m) for m in tables.log)
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (key, p, len(messages))
            for key, messages in messages_by_key.items()
            for p in (50, 95, 99)
        ],
    )
    for key, percentile, count, delay, size in rows:
        allowed_ranks = slice(
            max((percentile - 1) * count // 100 - 1, 0),
            math.ceil((percentile + 1) * count / 100),
        )
        delays = [
            (m.processing_time - m.msg_time) // timedelta(microseconds=1)
            for m in messages_by_key[key]
        ]
        assert delay in sorted(delays)[allowed_ranks]
        assert (
            size
            in sorted(len(m.msg_value or b"") for m in messages_by_key[key])[
                allowed_ranks
            ]
        )


def test_approx_distinct_records(tables):
    rows = tables.run(
        audits.approx_distinct_records,
        "level string, period_start timestamp, n_rows bigint, approx_records bigint",
    )
    hourly_records = [
        (_truncate_to_hour(row.processing_time), _record(row))
        for row in tables.rows("raw_zone")
    ]
    records_by_period = group_by_key(
        (key, record)
        for hour, record in hourly_records
        for key in [("hour", hour), ("day", hour.replace(hour=0))]
    )
    records_by_period["all", None] = [record for _, record in hourly_records]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(records)) for key, records in records_by_period.items()],
    )
    for level, start, _, approx_count in rows:
        exact_count = len(set(records_by_period[level, start]))
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_seen_before(tables):
    rows = tables.run(audits.approx_seen_before, f"{RECORD_DDL}, maybe_seen boolean")
    incoming = {trim_values(m.doc.record()) for m in tables.good}
    existing = incoming & {
        trim_values(_record(row)) for row in tables.rows("processed_zone")
    }
    flagged = {row[:3] for row in rows if row[3]}
    assert_same_rows([row[:3] for row in rows], incoming)
    assert (
        existing <= flagged
        and len(flagged - existing) <= 0.02 * len(incoming - existing) + 3
    )


def test_forecast_hourly_volume(tables):
    rows = tables.run(
        audits.forecast_hourly_volume,
        "hour_start timestamp, actual bigint, predicted double",
    )
    counts = Counter(
        _truncate_to_hour(row.processing_time) for row in tables.rows("raw_zone")
    )
    holdout_hours = (
        [max(counts).replace(hour=hour) for hour in range(24)] if counts else []
    )
    assert_same_rows(
        [row[:2] for row in rows], [(hour, counts[hour]) for hour in holdout_hours]
    )
    assert all(0 <= predicted < math.inf for _, _, predicted in rows)
    if counts.total() >= 3000:
        training_hours = (holdout_hours[0] - min(counts).replace(hour=0)) / timedelta(
            hours=1
        )
        mean = (
            sum(count for hour, count in counts.items() if hour < holdout_hours[0])
            / training_hours
        )
        assert sum(abs(actual - predicted) for _, actual, predicted in rows) < sum(
            abs(actual - mean) for _, actual, _ in rows
        )
