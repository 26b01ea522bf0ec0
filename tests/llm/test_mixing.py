import random
from collections import Counter
from itertools import accumulate

import pytest

from leafline.llm import mixing, plans
from leafline.runtime import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS, documents, split_words
from tests.support.feeds import make_df
from tests.support.tables import assert_same_rows, collect_rows

SOURCE_DDL = ", source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def build_mix(docs):
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, (1, 2, 3))
    )
    return targets, mixing.build_mixing_schedule(sizes, targets)


def test_schedule_follows_fair_queuing_and_is_independent_of_partitioning(spark):
    rng = random.Random(6)
    sources = ["hot"] * 600 + ["B"] * 150 + ["a"] * 5 + ["é"] * 60 + [None] * 100
    rows = [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ] + [(-1, "", "empty")]
    sizes = {
        source: sum(len(split_words(row[1])) for row in rows if row[2] == source)
        for source in {*sources, "empty"}
    }
    targets, schedule = build_mix(documents(spark, rows, SOURCE_DDL))
    targets, entries = (
        dict(collect_rows(targets.drop("source_size"))),
        schedule.orderBy("position").collect(),
    )
    scheduled_words = Counter()
    assert targets == pytest.approx(reference_targets(sizes))
    assert [entry.position for entry in entries] == [
        0,
        *accumulate(entry.size for entry in entries[:-1]),
    ]
    assert [entry.finish for entry in entries] == sorted(
        entry.finish for entry in entries
    )
    for entry in entries:
        assert entry.epoch == scheduled_words[entry.source] // sizes[entry.source]
        scheduled_words[entry.source] += entry.size
        assert entry.finish == pytest.approx(
            scheduled_words[entry.source] / targets[entry.source]
        )
    assert all(
        abs(scheduled_words[source] - target) <= 30
        for source, target in targets.items()
    )
    assert (
        abs(scheduled_words.total() - sum(sizes.values())) <= 15
        and max(Counter(e.id for e in entries).values()) == 3
    )
    assert (
        200
        < sum(e.id for e in entries if e.source == "hot")
        / sum(e.source == "hot" for e in entries)
        < 400
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            build_mix(documents(spark, rows[::-1], SOURCE_DDL))[1]
            .orderBy("position")
            .collect()
            == entries
        )


def test_selects_edge_case_and_duplicate_id_rows_intact_in_schedule_order(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in [
            *enumerate(EDGE_CASE_TEXTS),
            (4, "one"),
            (None, "w " * 200_000),
        ]
    ]
    docs = documents(spark, rows, SOURCE_DDL)
    schedule = build_mix(docs)[1]
    selected = collect_rows(mixing.select_scheduled_documents(docs, schedule))
    assert_same_rows(
        selected,
        collect_rows(
            documents(spark, [row for row in rows if split_words(row[1])], SOURCE_DDL)
        ),
    )
    assert list(dict.fromkeys(row[0] for row in selected)) == [
        entry.id for entry in schedule.orderBy("position").collect()
    ]


def test_targets_are_capped_at_max_epochs_and_zero_for_unweighted_sources(spark):
    sizes = make_df(
        spark,
        [(1, "a", 10), (2, "b", 10), (3, "c", 10)],
        "id int, source string, size bigint",
    )
    weights = make_df(
        spark,
        [("a", 1.0), ("b", 0.0), ("unknown", 5.0)],
        "source string, weight double",
    )
    targets = mixing.compute_source_targets(
        sizes, weights, budget_share=4, max_epochs=2
    )
    assert_same_rows(
        collect_rows(targets), [("a", 10, 20.0), ("b", 10, 0.0), ("c", 10, 0.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_schedule_is_empty_when_input_has_no_words(spark, rows):
    assert build_mix(documents(spark, rows, SOURCE_DDL))[1].isEmpty()


def test_fair_mix_plan_matches_reference_targets(corpus):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = corpus.run(plans.fair_mix, f"{schema}, source string, first_position bigint")
    docs = corpus.rows("documents")
    sizes, scheduled_words = Counter(), Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    assert_same_rows(
        [row[:3] for row in rows],
        [(d.doc_id, len(split_words(d.text)), sizes[d.source]) for d in docs],
    )
    targets = reference_targets(sizes)
    for _, size, _, target, word_count, source, _ in rows:
        assert target == pytest.approx(targets[source]) and word_count in (
            0,
            size,
            2 * size,
            3 * size,
        )
        scheduled_words[source] += word_count
    assert all(
        abs(scheduled_words[name] - targets[name])
        <= max(row[1] for row in rows if row[5] == name)
        for name in sizes
    )
