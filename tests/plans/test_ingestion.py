import re
from datetime import UTC, datetime, timedelta

from leafline.plans import ingestion
from tests.support.plain_xml import FORBIDDEN_XML_CHARS, parse, trim_values, why_bad
from tests.support.tables import assert_same_rows, group_by_key

HOUR = timedelta(hours=1)
POSITION_DDL = "partition_id bigint, msg_offset bigint"
RECORD_DDL = "title string, author_fname string, author_lname string"
TIME_COLUMNS_DDL = "processing_time timestamp, year int, month int, day int, hour int"


def _arrival_times_by_record(tables):
    return group_by_key((m.doc.record(), m.processing_time) for m in tables.good)


def test_ingest_books(tables):
    rows = tables.run(
        ingestion.ingest_books, f"{RECORD_DDL}, landed bigint, {TIME_COLUMNS_DDL}"
    )
    arrivals = _arrival_times_by_record(tables)
    assert_same_rows([row[:3] for row in rows], arrivals)
    for row in rows:
        times, (landed_count, first_arrival, *partition_values) = (
            arrivals[row[:3]],
            row[3:],
        )
        assert first_arrival == times[0]
        assert 1 <= landed_count <= (len(times) if times[-1] - times[0] > HOUR else 1)
        assert (
            first_arrival in times
            and tuple(partition_values) == first_arrival.timetuple()[:4]
        )


def test_ingest_any_shape(tables):
    records = {tuple(sorted(m.doc.fields().items())) for m in tables.good}
    expected = [
        ("\n".join(f"{path}={value}" if value else path for path, value in r), len(r))
        for r in records
    ]
    assert_same_rows(
        tables.run(ingestion.ingest_any_shape, "fields string, n_fields int"), expected
    )


def test_ingest_discovered_columns(tables):
    rows = tables.run(
        ingestion.ingest_discovered_columns,
        "path string, position int, filled bigint, distinct_values bigint",
    )
    paths = sorted({path for m in tables.good for path in m.doc.fields()})
    records = {
        frozenset(field for field in m.doc.fields().items() if field[1])
        for m in tables.good
    }
    values = group_by_key(field for record in records for field in record)
    assert_same_rows(
        rows,
        [
            (path, position, len(values[path]), len(set(values[path])))
            for position, path in enumerate(paths, 1)
        ],
    )


def test_ingest_restart(tables):
    rows = tables.run(
        ingestion.ingest_restart, f"{RECORD_DDL}, run int, processing_time timestamp"
    )
    arrivals = _arrival_times_by_record(tables)
    restart_time = datetime(2025, 2, 1, tzinfo=UTC)
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (*record, 1 if times[0] < restart_time else 2)
            for record, times in arrivals.items()
        ],
    )
    assert all(
        row[4] in arrivals[row[:3]] and (row[4] < restart_time) == (row[3] == 1)
        for row in rows
    )


def test_ingest_stop_on_bad(tables):
    schema = "stopped boolean, bad_partition_id bigint, bad_offset bigint, records bigint, quarantined bigint"
    [(stopped, partition, offset, record_count, quarantined_count)] = tables.run(
        ingestion.ingest_stop_on_bad, schema
    )
    bad_positions = [m.position for m in tables.log if not m.doc]
    assert (stopped, record_count, quarantined_count) == (
        bool(bad_positions),
        len(_arrival_times_by_record(tables)),
        len(bad_positions),
    )
    assert (partition, offset) in (bad_positions or [(None, None)])


def test_stream_dedup_event_time(tables):
    rows = tables.run(ingestion.stream_dedup_event_time, f"{RECORD_DDL}, passed bigint")
    batches = group_by_key(
        ((m.processing_time.date(), m.processing_time.hour // 6), m) for m in tables.log
    )
    max_event_times = [datetime(1, 1, 2, tzinfo=UTC)] * 2
    on_time_records, candidates = set(), []
    for batch_id, batch in enumerate(batches.values()):
        valid_messages = [m for m in batch if m.doc]
        on_time_records |= {
            m.doc.record()
            for m in valid_messages
            if m.msg_time > max_event_times[-1] - HOUR
        }
        candidates += [
            (m.doc.record(), (batch_id, m.msg_time))
            for m in valid_messages
            if m.msg_time >= max_event_times[-2] - HOUR
        ]
        max_event_times.append(
            max([max_event_times[-1], *[m.msg_time for m in valid_messages]])
        )
    candidates = group_by_key(candidates)
    output_counts = {row[:3]: row[3] for row in rows}
    assert (
        len(output_counts) == len(rows)
        and on_time_records <= output_counts.keys() <= candidates.keys()
    )
    for record, count in output_counts.items():
        batch_ids, event_times = zip(*candidates[record])
        assert count <= min(
            len(set(batch_ids)), len(_filter_by_min_gap(sorted(event_times)))
        )


def test_topic_read_from_offsets(tables):
    rows = tables.run(
        ingestion.topic_read_from_offsets,
        f"{POSITION_DDL}, msg_key string, payload_bytes bigint",
    )
    assert_same_rows(rows, tables.sql(ingestion.UNREAD_MESSAGES_SQL))


def _filter_by_min_gap(timestamps):
    retained = []
    for timestamp in timestamps:
        if not retained or timestamp - retained[-1] > HOUR:
            retained.append(timestamp)
    return retained


def test_rebuild_raw_zone(tables):
    expected = [
        (*record, t, *t.timetuple()[:4])
        for record, times in _arrival_times_by_record(tables).items()
        for t in _filter_by_min_gap(times)
    ]
    assert_same_rows(
        tables.run(ingestion.rebuild_raw_zone, f"{RECORD_DDL}, {TIME_COLUMNS_DDL}"),
        expected,
    )


def _repair_and_parse(payload):
    try:
        text = (payload or b"").decode()
    except UnicodeDecodeError:
        text = payload.decode("latin-1")
    text = FORBIDDEN_XML_CHARS.sub("", text)
    text = text[max(text.find("<"), 0) : text.rfind(">") + 1]
    return parse(
        re.sub("&(?!(#[0-9]+|#x[0-9a-fA-F]+|lt|gt|amp|apos|quot);)", "&amp;", text)
    )


def test_quarantine_replay(tables):
    rows = tables.run(
        ingestion.quarantine_replay, f"{POSITION_DDL}, recovered boolean, {RECORD_DDL}"
    )
    repaired = {
        m.position: _repair_and_parse(m.msg_value) for m in tables.log if not m.doc
    }
    assert_same_rows(
        rows,
        [
            (*position, bool(doc), *(doc.record() if doc else [None] * 3))
            for position, doc in repaired.items()
        ],
    )


def test_quarantine_triage(tables):
    schema = (
        f"msg_key string, reason string, fault string, first_seen timestamp, {POSITION_DDL}, last_seen timestamp, "
        "messages bigint, recoverable bigint"
    )
    actual = group_by_key(
        (row[:2], row[2:]) for row in tables.run(ingestion.quarantine_triage, schema)
    )
    bad_messages = group_by_key(
        ((m.msg_key, why_bad(m.msg_value)), m) for m in tables.log if not m.doc
    )
    assert actual.keys() == bad_messages.keys()
    for key, messages in bad_messages.items():
        faults, *first_seen_columns, last_seen, counts, recoverable = zip(*actual[key])
        assert len(set(faults)) == len(faults) and not re.search(
            "line|byte", " ".join(faults)
        )
        assert min(zip(*first_seen_columns)) == (
            messages[0].processing_time,
            *messages[0].position,
        )
        assert (max(last_seen), sum(counts)) == (
            messages[-1].processing_time,
            len(messages),
        )
        assert sum(recoverable) == sum(
            bool(_repair_and_parse(m.msg_value)) for m in messages
        )


def test_repair_broken_markup(tables):
    rows = tables.run(
        ingestion.repair_broken_markup,
        f"{POSITION_DDL}, damage string, outcome string, {RECORD_DDL}",
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [
            m.position
            for m in tables.log
            if not m.doc and not _repair_and_parse(m.msg_value)
        ],
    )
    assert all(
        (outcome == "lost") == (record == [None] * 3)
        for _, _, _, outcome, *record in rows
    )


def test_ingest_promote_dotted(tables):
    schema = "title string, fname string, lname string, processing_time timestamp, hour int, date_partition date"
    flattened = (
        (
            {".".join(segments): node.text for segments, node in m.doc.routes()},
            m.processing_time,
        )
        for m in tables.good
    )
    paths = ["title", "author.fname", "author.lname"]
    arrivals = group_by_key(
        (tuple(map(values.get, paths)), timestamp) for values, timestamp in flattened
    )
    expected = [
        (*trim_values(record), first_arrival, first_arrival.hour, first_arrival.date())
        for record, (first_arrival, *_) in arrivals.items()
    ]
    assert_same_rows(tables.run(ingestion.ingest_promote_dotted, schema), expected)
