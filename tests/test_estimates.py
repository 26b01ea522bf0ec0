"""Test estimators and models against held-out ground truth, on inputs large enough to cause approximation error."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leafline.analysis import estimates, surprise
from leafline.analysis.forecast import forecast_last_day
from leafline.analysis.mappings import suggest_mappings
from leafline.analysis.salvage import salvage_records
from leafline.books import RECORD
from leafline.operators.bloom import build_bloom_filter, probe_bloom_filter
from tests.support.feeds import at, make_book_xml, make_df, make_topic_log
from tests.support.tables import assert_same_rows, collect_rows

NOON = at("12:00")


def _random_word(rng, suffix=""):
    syllables = [
        rng.choice("bdgklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(2, 3))
    ]
    return "".join([*syllables, suffix]).title()


def _record(rng):
    title = " ".join(_random_word(rng) for _ in range(rng.randint(2, 5)))
    return (
        title,
        _random_word(rng, rng.choice(["na", "el"])),
        _random_word(rng, rng.choice(["son", "berg"])),
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    keys_df = spark.range(200_000).select(F.col("id").cast("string").alias("key"), "id")
    build_bloom_filter(keys_df.filter("id < 100000"), ["key"]).write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(path.stat().st_size for path in (tmp_path / "filter").iterdir())
        < 4 * 100_000
    )
    matched_df = probe_bloom_filter(
        keys_df, ["key"], spark.read.parquet(str(tmp_path / "filter")), "seen"
    ).filter("seen")
    true_positives, false_positives = matched_df.agg(
        F.count_if(F.col("id") < 100_000), F.count_if(F.col("id") >= 100_000)
    ).first()
    assert true_positives == 100_000 and false_positives < 500


def test_estimates_distinct_count_from_bounded_size_sketches(spark):
    df = spark.range(400_000).select(
        (F.col("id") % 250_000).alias("a"),
        F.timestamp_seconds(F.col("id") / 50).alias("processing_time"),
    )
    sketches_df = estimates.build_hourly_sketches(df, ["a"])
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 40_000
    total = (
        estimates.estimate_distinct_records(sketches_df).filter("level = 'all'").first()
    )
    assert total.n_rows == 400_000 and total.approx_records == pytest.approx(
        250_000, rel=0.03
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    titles = ["common"] * 400 + ["rare"] * 190 + list(range(19_410))
    log_df = make_topic_log(
        spark,
        [
            (make_book_xml(title), NOON)
            for title in random.Random(4).sample(titles, len(titles))
        ],
    )
    [(path, value, total, estimated_count)] = collect_rows(
        estimates.find_frequent_values(log_df.repartition(3))
    )
    assert (path, value, total) == ("title", "common", 20_000) and abs(
        estimated_count - 400
    ) <= 200


def test_sampling_is_independent_of_row_order_and_partitioning(spark):
    log_df = make_topic_log(spark, [(make_book_xml("a"), NOON)] * 4_000)
    [(_, estimated_count)] = baseline_rows = collect_rows(
        estimates.estimate_path_counts(log_df, 0.25)
    )
    assert estimated_count == pytest.approx(4_000, rel=0.1)
    assert (
        collect_rows(
            estimates.estimate_path_counts(
                log_df.orderBy(F.desc("msg_offset")).repartition(5), 0.25
            )
        )
        == baseline_rows
    )
    assert collect_rows(estimates.estimate_path_counts(log_df, 1)) == [("title", 4_000)]


def _forecast(spark, hourly_counts):
    timestamps = [
        (at(f"{hour}:30", day),)
        for (day, hour), count in hourly_counts.items()
        for _ in range(count)
    ]
    return [
        row[1:]
        for row in sorted(
            collect_rows(
                forecast_last_day(
                    make_df(spark, timestamps, "processing_time timestamp")
                )
            )
        )
    ]


def test_forecast_learns_seasonality_despite_outlier_without_data_leakage(spark):
    hourly_counts = {
        (day, hour): 20 if 8 <= hour < 18 else 2
        for day in range(1, 6)
        for hour in range(24)
    }
    baseline_rows = _forecast(spark, hourly_counts | {(2, 3): 700})
    assert all(
        predicted == pytest.approx(actual, abs=0.01)
        for actual, predicted in baseline_rows
    )
    perturbed_rows = _forecast(
        spark, hourly_counts | {(2, 3): 700, (5, 9): 0, (5, 1): 500}
    )
    assert [row[1] for row in perturbed_rows] == [row[1] for row in baseline_rows]
    assert _forecast(spark, {(1, 0): 3}) == [(3, None)] + [(0, None)] * 23


def test_scores_new_messages_with_precomputed_frequencies(spark):
    frequencies_df = surprise.count_path_frequencies(
        surprise.extract_message_paths(
            make_topic_log(spark, [(make_book_xml("a"), NOON)] * 8)
        )
    )
    new_messages = [
        (make_book_xml("b"), NOON),
        ("<book/>", NOON),
        (make_book_xml("b", new="x"), NOON),
        (make_book_xml("b"), NOON, None, "stranger"),
    ]
    scores_df = surprise.score(
        surprise.extract_message_paths(make_topic_log(spark, new_messages)),
        frequencies_df,
    ).orderBy("msg_offset")
    assert [math.exp(-row.surprise) for row in scores_df.collect()] == pytest.approx(
        [0.9, 0.1, 0.09, 0.5]
    )


def test_maps_paths_by_value_pattern_when_values_do_not_overlap(spark):
    rng, messages = random.Random(5), []
    for title, first_name, last_name in [_record(rng) for _ in range(600)]:
        messages.append(
            make_book_xml(title, author_fname=first_name, author_lname=last_name)
        )
    for i, (title, first_name, last_name) in enumerate(
        [_record(rng) for _ in range(60)]
    ):
        messages.append(
            make_book_xml(
                "",
                lname=title,
                heading=first_name,
                fname=last_name,
                shelf=f"x-{i}",
                year=i,
            )
        )
    suggestions_df = suggest_mappings(
        make_topic_log(spark, [(text, NOON) for text in messages]), RECORD
    )
    expected = {
        "lname": "title",
        "heading": "author_fname",
        "fname": "author_lname",
        "shelf": None,
        "year": None,
    }
    assert (
        dict(collect_rows(suggestions_df.select("path", "suggested_field"))) == expected
    )


def test_salvage_recovers_exactly_the_intact_fields(spark):
    # Generate synthetic messages and corrupt them deliberately so the ground truth is known.
    rng = random.Random(6)
    messages = []
    ground_truth = []
    for i in range(300):
        title, first_name, last_name = _record(rng)
        text = (
            f'<book><title lang="en">{title} &amp; <![CDATA[<Co>]]></title>'
            f"<author><fname>{first_name}</fname><lname>{last_name}</lname></author></book>"
        )
        corrupted_variants = [
            text[: rng.randrange(6, len(text))],
            text.replace("<fname>", "<fname><br>"),
            text.replace("</title>", ""),
        ]
        messages.append(corrupted_variants[i % 3])
        ground_truth.append((f"{title} & <Co>", first_name, last_name))
    rows = collect_rows(
        salvage_records(make_topic_log(spark, [(text, NOON) for text in messages]))
    )
    assert Counter(row[2] for row in rows) == {"cut_off": 100, "bad_markup": 200}
    for _, offset, corruption_type, _, *record in rows:
        end_markers = [
            "]]></",
            f"{ground_truth[offset][1]}</",
            f"{ground_truth[offset][2]}</",
        ]
        assert record == [
            (
                value
                if corruption_type != "cut_off" or marker in messages[offset]
                else None
            )
            for value, marker in zip(ground_truth[offset], end_markers)
        ]


def test_salvage_completes_truncated_record_only_from_unambiguous_match(spark):
    valid_payloads = [
        make_book_xml("One", author_fname="A", author_lname="B"),
        make_book_xml("Two", author_fname="C"),
        make_book_xml("Two", author_fname="D"),
    ]
    invalid_payloads = [
        "<book><title>One</title><au",
        "<book><title>Two</title><au",
        "<book><title>One</title><author><fname>Z</fname>",
    ]
    invalid_payloads += [
        "<!DOCTYPE b><book><title>One</title></book>",
        "plain text",
        None,
    ]
    invalid_payloads += ["<book><title>Größe</title><blurb>書".encode()[:-1]]
    expected = [
        (3, "cut_off", "completed", "One", "A", "B"),
        (4, "cut_off", "partial", "Two", None, None),
        (5, "cut_off", "partial", "One", "Z", None),
        (6, "doctype", "lost", None, None, None),
        (7, "no_markup", "lost", None, None, None),
        (8, "no_markup", "lost", None, None, None),
        (9, "cut_off", "partial", "Größe", None, None),
    ]
    assert_same_rows(
        collect_rows(
            salvage_records(
                make_topic_log(
                    spark,
                    [(payload, NOON) for payload in valid_payloads + invalid_payloads],
                )
            ).drop("partition_id")
        ),
        expected,
    )


def test_salvage_respects_paths_and_record_boundaries_at_any_truncation_point(spark):
    def make_author_xml(first_name, last_name, tag="author"):
        return f"<{tag}><fname>{first_name}</fname><lname>{last_name}</lname></{tag}>"

    book_prefix = f"<book><title>Real</title>{make_author_xml('Ann', 'Lee')}{make_author_xml('Tom', 'Ray', 'translator')}"
    first_book, second_book = (
        f"<book><title>{title}</title>{make_author_xml(*name)}</book>"
        for title, *name in ("1AL", "2BK")
    )
    ground_truth = {
        f"{book_prefix}<series><title>Saga</title></series><price>1</price></book>": [
            ("Real", "Ann", "Lee")
        ],
        f"<catalog>{first_book}{second_book}</catalog>": [tuple("1AL"), tuple("2BK")],
        f"<book>{make_author_xml('A', 'L')}{make_author_xml('B', 'K')}</book>": [
            (None, "A", "L"),
            (None, "B", "K"),
        ],
    }
    cases = [
        (text[:length], books)
        for text, books in ground_truth.items()
        for length in range(1, len(text))
    ]
    cases.append(
        (f"{book_prefix}<series><title>Saga</title></book>", [("Real", "Ann", "Lee")])
    )
    rows = collect_rows(
        salvage_records(make_topic_log(spark, [(text, NOON) for text, _ in cases]))
    )
    for _, offset, _, _, *record in rows:
        assert any(
            all(value in (None, expected) for value, expected in zip(record, book))
            for book in cases[offset][1]
        )
    assert {row[1] for row in rows} == set(range(len(cases)))
    assert {row[4:] for row in rows} >= {
        book for books in ground_truth.values() for book in books
    }
