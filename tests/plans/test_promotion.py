import unicodedata
from collections import Counter

from leafline.plans import promotion
from tests.support.plain_xml import real_date, strip_whitespace, trim_values
from tests.support.tables import assert_same_rows, group_by_key

RECORD_DDL = "title string, author_fname string, author_lname string"
PROCESSED_DDL = (
    f"{RECORD_DDL}, processing_time timestamp, hour int, date_partition date"
)


def test_promote_day(tables):
    assert_same_rows(
        tables.run(promotion.promote_day, PROCESSED_DDL),
        tables.sql(promotion.ONE_DATE_PROMOTED_SQL),
    )


def test_promote_backfill(tables):
    assert_same_rows(
        tables.run(promotion.promote_backfill, PROCESSED_DDL),
        tables.sql(promotion.ALL_DATES_PROMOTED_SQL),
    )


def test_stream_promote(tables):
    assert_same_rows(
        tables.run(promotion.stream_promote, PROCESSED_DDL),
        tables.sql(promotion.ALL_DATES_PROMOTED_SQL),
    )


def test_promote_catch_up(tables):
    rows = tables.run(
        promotion.promote_catch_up,
        "date_partition date, action string, rows_before bigint, rows_after bigint",
    )
    assert_same_rows(rows, tables.sql(promotion.STALE_DATES_SQL))


def test_promote_evolving_columns(tables):
    schema = "date_partition date, path string, n_rows bigint, filled bigint, distinct_values bigint"
    rows_by_day = group_by_key(
        (m.processing_time.date(), m.doc.values()) for m in tables.good
    )
    columns_by_day = {
        day: {
            path for row in rows for path in row if path and strip_whitespace(row[path])
        }
        for day, rows in rows_by_day.items()
    }
    expected = []
    for day, rows in rows_by_day.items():
        for path in set().union(*columns_by_day.values()):
            values = trim_values(
                row[path]
                for row in rows
                if path in columns_by_day[day] and row.get(path)
            )
            expected.append((day, path, len(rows), len(values), len(set(values))))
    assert_same_rows(tables.run(promotion.promote_evolving_columns, schema), expected)


def test_raw_zone_range_scan(tables):
    schema = f"{RECORD_DDL}, processing_time timestamp, year int, month int, day int, hour int"
    assert_same_rows(
        tables.run(promotion.raw_zone_range_scan, schema),
        tables.sql(promotion.HOUR_RANGE_SQL),
    )


def test_dedup_processed_zone(tables):
    assert_same_rows(
        tables.run(promotion.dedup_processed_zone, PROCESSED_DDL),
        tables.sql(promotion.DEDUPLICATED_ZONE_SQL),
    )


def test_reconcile_zones(tables):
    schema = (
        f"date_partition date, hour int, processing_time timestamp, {RECORD_DDL}, raw_rows bigint, "
        "processed_rows bigint"
    )
    assert_same_rows(
        tables.run(promotion.reconcile_zones, schema),
        tables.sql(promotion.ZONE_DIFFERENCES_SQL),
    )


def test_raw_zone_health(tables):
    schema = (
        "year int, month int, day int, hour int, promotable boolean, n_rows bigint, repeated bigint, "
        "misfiled bigint, empty bigint, padded bigint"
    )
    assert_same_rows(
        tables.run(promotion.raw_zone_health, schema),
        tables.sql(promotion.FOLDER_HEALTH_SQL),
    )


def test_spelling_variants(tables):
    def normalize(record):
        return tuple(
            " ".join(unicodedata.normalize("NFC", text or "").casefold().split())
            for text in record
        )

    def sort_key(record):
        return (
            -counts[record],
            len("".join(filter(None, record))),
            [(text is not None, text) for text in record],
        )

    counts = Counter(
        (row.title, row.author_fname, row.author_lname)
        for row in tables.rows("processed_zone")
    )
    groups = [
        sorted(group, key=sort_key)
        for group in group_by_key((normalize(r), r) for r in counts).values()
    ]
    schema = f"{RECORD_DDL}, n_rows bigint, usual_title string, usual_author_fname string, usual_author_lname string"
    expected = [
        (*variant, counts[variant], *canonical)
        for canonical, *variants in groups
        for variant in variants
    ]
    assert_same_rows(tables.run(promotion.spelling_variants, schema), expected)


def test_merge_record_register(tables):
    rows = tables.run(
        promotion.merge_record_register,
        f"{RECORD_DDL}, first_date date, last_date date, n_rows bigint, status string",
    )
    assert_same_rows(rows, tables.sql(promotion.RECORD_REGISTER_SQL))


def _zone_rows(tables):
    def get_data_values(row):
        return row.title, row.author_fname, row.author_lname, row.processing_time

    raw = [
        (*get_data_values(r), r.zone_year, r.zone_month, r.zone_day, r.zone_hour)
        for r in tables.rows("raw_zone")
    ]
    return raw, [
        (*get_data_values(r), *r.date_partition.timetuple()[:3], r.zone_hour)
        for r in tables.rows("processed_zone")
    ]


def test_expire_raw_zone(tables):
    schema = "year int, month int, day int, action string, rows_before bigint, unpromoted bigint, rows_after bigint"
    (raw, processed), expected = _zone_rows(tables), []
    for day, rows in group_by_key(
        (row[4:7], (*trim_values(row[:3]), *row[3:])) for row in raw
    ).items():
        unpromoted_count = (Counter(rows) - Counter(processed)).total()
        action = (
            "recent"
            if day >= (2025, 1, 1)
            else "held" if unpromoted_count else "expired"
        )
        action = action if real_date("{:04d}-{:02d}-{:02d}".format(*day)) else "invalid"
        expected.append(
            (
                *day,
                action,
                len(rows),
                unpromoted_count,
                len(rows) * (action != "expired"),
            )
        )
    assert_same_rows(tables.run(promotion.expire_raw_zone, schema), expected)


def test_erase_withdrawn_records(tables):
    schema = f"zone string, {RECORD_DDL}, processing_time timestamp, year int, month int, day int, hour int"
    withdrawn = {
        trim_values(m.doc.record())
        for m in tables.good
        if m.doc.values().get("status") == "withdrawn"
    }
    withdrawn = {record for record in withdrawn if record[0]}
    zones = zip(("raw", "processed"), _zone_rows(tables))
    expected = [
        (zone, *row)
        for zone, rows in zones
        for row in rows
        if trim_values(row[:3]) not in withdrawn
    ]
    assert_same_rows(tables.run(promotion.erase_withdrawn_records, schema), expected)
