import math
import re
from collections import Counter

import pytest

from leafline.plans import profiling
from tests.support.plain_xml import RECORD_FIELDS, real_date, strip_whitespace
from tests.support.tables import assert_same_rows, group_by_key


def _elements_by_path(tables):
    """Group elements by (root tag, path), with one list for each document that contains the path."""
    docs = tables.documents.values()
    return group_by_key(
        ((doc.tag, path), nodes)
        for doc in docs
        for path, nodes in group_by_key(doc.elements()).items()
    )


def _declared_schemas(tables):
    fields = sorted(
        tables.rows("declared_fields"),
        key=lambda field: (field.field_pos, field.field_name),
    )
    return {
        label: dict(pairs)
        for label, pairs in group_by_key(
            (f.schema_label, (f.field_name, f.field_type)) for f in fields
        ).items()
    }


def test_path_profile(tables):
    schema = (
        "root string, path string, documents bigint, elements bigint, filled bigint, "
        "distinct_values bigint, max_length int"
    )
    expected = []
    for (root, path), docs in _elements_by_path(tables).items():
        non_blank_values = [
            nodes[-1].text for nodes in docs if strip_whitespace(nodes[-1].text)
        ]
        if path:
            max_length = max(map(len, non_blank_values), default=None)
            expected.append(
                (
                    root,
                    path,
                    len(docs),
                    sum(map(len, docs)),
                    len(non_blank_values),
                    len(set(non_blank_values)),
                    max_length,
                )
            )
    assert_same_rows(tables.run(profiling.path_profile, schema), expected)


def test_infer_path_types(tables):
    type_matchers = {
        "boolean": re.compile("true|false").fullmatch,
        "bigint": re.compile("-?(0|[1-9][0-9]{0,17})").fullmatch,
        "double": re.compile(r"-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?").fullmatch,
        "date": real_date,
    }
    root_counts = Counter(doc.tag for doc in tables.documents.values())
    expected = []
    for (root, path), docs in _elements_by_path(tables).items():
        leaves = [
            doc_leaves
            for nodes in docs
            if (doc_leaves := [node for node in nodes if not node.children])
        ]
        values = {strip_whitespace(node.text) for nodes in leaves for node in nodes} - {
            ""
        }
        inferred_type = next(
            (
                name
                for name, matcher in type_matchers.items()
                if values and all(map(matcher, values))
            ),
            "string",
        )
        if path and leaves:
            expected.append(
                (
                    root,
                    path,
                    inferred_type,
                    max(map(len, leaves)) > 1,
                    len(leaves) < root_counts[root],
                )
            )
    schema = "root string, path string, inferred_type string, repeated boolean, optional boolean"
    assert_same_rows(tables.run(profiling.infer_path_types, schema), expected)


def test_document_shapes(tables):
    rows = tables.run(
        profiling.document_shapes,
        "root string, shape string, documents bigint, first_message_id bigint",
    )
    shapes = group_by_key(
        ((doc.tag, " ".join(sorted(doc.paths()))), message_id)
        for message_id, doc in tables.documents.items()
    )
    assert_same_rows(
        rows,
        [
            (*shape, len(message_ids), min(message_ids))
            for shape, message_ids in shapes.items()
        ],
    )


def test_flatten_loss_audit(tables):
    contents = [
        node.content for doc in tables.documents.values() for _, node in doc.elements()
    ]
    nodes_with_tail_text = {
        a
        for content in contents
        for a, b in zip(content, content[1:])
        if isinstance(b, str) and strip_whitespace(b)
    }
    expected = []
    for key, docs in _elements_by_path(tables).items():
        all_nodes = [node for nodes in docs for node in nodes]
        overwritten_count = sum(
            bool(strip_whitespace(node.text)) for nodes in docs for node in nodes[:-1]
        )
        counts = (
            overwritten_count,
            sum(len(node.attributes) for node in all_nodes),
            len(nodes_with_tail_text.intersection(all_nodes)),
        )
        expected += [(*key, *counts)] if any(counts) else []
    schema = (
        "root string, path string, overwritten bigint, attributes bigint, tails bigint"
    )
    assert_same_rows(tables.run(profiling.flatten_loss_audit, schema), expected)


def test_column_name_clashes(tables):
    path_counts = Counter(
        map(
            "_".join,
            {
                segments
                for doc in tables.documents.values()
                for segments, _ in doc.routes()
                if segments
            },
        )
    )
    lowercase_counts = Counter(path.encode().lower() for path in path_counts)
    expected = []
    for path, count in path_counts.items():
        lowercase_path = path.encode().lower()
        is_reserved = (
            lowercase_path
            in b"year month day hour processing_time date_partition".split()
        )
        issues = (
            lowercase_counts[lowercase_path] - 1,
            is_reserved,
            not re.fullmatch(r"\w+", path, re.ASCII),
        )
        expected += [(path, count, *issues)] if count > 1 or any(issues) else []
    schema = "path string, routes int, case_twins int, reserved boolean, needs_quoting boolean"
    assert_same_rows(tables.run(profiling.column_name_clashes, schema), expected)


def test_schema_drift_daily(tables):
    expected = []
    previous_counts = Counter()
    seen_paths = set()
    for day, docs in group_by_key(
        (m.processing_time.date(), m.doc) for m in tables.good
    ).items():
        counts = Counter(path for doc in docs for path in doc.paths())
        for path in counts | previous_counts:
            added_status = "returned" if path in seen_paths else "new"
            status = (
                "gone"
                if not counts[path]
                else "steady" if previous_counts[path] else added_status
            )
            expected.append((day, path, counts[path], previous_counts[path], status))
        previous_counts = counts
        seen_paths = seen_paths | counts.keys()
    schema = "arrival_date date, path string, messages bigint, previous_messages bigint, status string"
    assert_same_rows(tables.run(profiling.schema_drift_daily, schema), expected)


def test_sampled_path_discovery(tables):
    approx_counts = dict(
        tables.run(
            profiling.sampled_path_discovery, "path string, approx_messages bigint"
        )
    )
    exact_counts = Counter(path for m in tables.good for path in m.doc.paths())
    assert (
        {path for path, count in exact_counts.items() if count >= 200}
        <= approx_counts.keys()
        <= exact_counts.keys()
    )
    assert all(
        approx_count % 10 == 0
        and abs(approx_count - exact_counts[path])
        <= 20 + 15 * exact_counts[path] ** 0.5
        for path, approx_count in approx_counts.items()
    )


def test_approx_frequent_values(tables):
    rows = tables.run(
        profiling.approx_frequent_values,
        "path string, value string, n_values bigint, approx_count bigint",
    )
    exact_counts = Counter(
        (path, value)
        for m in tables.good
        for path, value in m.doc.values().items()
        if path and strip_whitespace(value)
    )
    totals = Counter(path for path, _ in exact_counts.elements())
    assert {
        key for key, count in exact_counts.items() if count * 50 >= totals[key[0]]
    } <= {row[:2] for row in rows}
    for path, value, total, approx_count in rows:
        assert (
            total == totals[path] <= exact_counts[path, value] * 100
            and abs(approx_count - exact_counts[path, value]) <= total / 100
        )


def test_suggest_path_mappings(tables):
    rows = tables.run(
        profiling.suggest_path_mappings,
        "path string, n_values bigint, suggested_field string, confidence double",
    )
    pairs = {
        (path, strip_whitespace(value))
        for m in tables.good
        for path, value in m.doc.values().items()
    }
    values_by_path = group_by_key(pair for pair in pairs if all(pair))
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (path, len(values))
            for path, values in values_by_path.items()
            if path not in RECORD_FIELDS
        ],
    )
    for path, count, suggested, confidence in rows:
        assert 0 <= confidence <= 1 and suggested in (*RECORD_FIELDS, None)
        overlapping_fields = [
            field
            for field in RECORD_FIELDS
            if len(set(values_by_path[field]) & set(values_by_path[path])) * 2 > count
        ]
        if not any(map(str.isalpha, "".join(values_by_path[path]))):
            assert suggested is None
        elif len(overlapping_fields) == 1:
            assert [suggested] == overlapping_fields


def test_score_unusual_messages(tables):
    rows = tables.run(
        profiling.score_unusual_messages,
        "partition_id bigint, msg_offset bigint, msg_key string, surprise double",
    )
    expected = {}
    for key, messages in group_by_key(
        (m.msg_key, (m.position, m.doc.paths())) for m in tables.good
    ).items():
        path_counts = Counter(path for _, paths in messages for path in paths)
        probabilities = {
            path: (count + 1) / (len(messages) + 2)
            for path, count in path_counts.items()
        }
        for position, paths in messages:
            expected[*position, key] = -sum(
                math.log(p if path in paths else 1 - p)
                for path, p in probabilities.items()
            )
    assert len(rows) == len(expected) and {
        row[:3]: row[3] for row in rows
    } == pytest.approx(expected, abs=1e-9)


def test_check_declared_schemas(tables):
    expected = []
    for table in ("raw_zone", "processed_zone", "book_rows"):
        actual_types = dict(
            tables.spark.read.parquet(f"{tables.folder}/{table}.parquet").dtypes
        )
        for label, declared_types in _declared_schemas(tables).items():
            missing = sorted(declared_types.keys() - actual_types)
            extra = sorted(actual_types.keys() - declared_types)
            mismatched_column = (
                None
                if missing
                else next(
                    (
                        name
                        for name, dtype in declared_types.items()
                        if actual_types[name] != dtype
                    ),
                    None,
                )
            )
            status = (
                "missing_columns"
                if missing
                else "wrong_type" if mismatched_column else "passed"
            )
            expected.append(
                (
                    table,
                    label,
                    status,
                    ",".join(missing),
                    ",".join(extra),
                    mismatched_column,
                )
            )
    schema = "table_name string, schema_label string, verdict string, missing string, extra string, wrong_column string"
    assert_same_rows(tables.run(profiling.check_declared_schemas, schema), expected)


def _validate_document(doc, schemas):
    type_matchers = {
        "bigint": re.compile("-?[0-9]{1,18}").fullmatch,
        "double": re.compile(r"-?[0-9]{1,18}(\.[0-9]+)?").fullmatch,
        "date": real_date,
        "boolean": re.compile("true|false").fullmatch,
    }
    if not doc or doc.tag not in schemas:
        return "undeclared" if doc else "bad", None, None, None
    declared_types = schemas[doc.tag]
    values = {path: strip_whitespace(value) for path, value in doc.values().items()}
    missing_count = len(declared_types.keys() - values)
    type_mismatch_count = sum(
        not type_matchers.get(dtype, str)(values[path])
        for path, dtype in declared_types.items()
        if values.get(path)
    )
    extra_count = len(
        {path for path, node in doc.elements() if path and not node.children}
        - declared_types.keys()
    )
    return (
        "invalid" if missing_count or type_mismatch_count else "valid",
        missing_count,
        type_mismatch_count,
        extra_count,
    )


def test_validate_documents(tables):
    rows = tables.run(
        profiling.validate_documents,
        "message_id bigint, verdict string, n_missing int, n_mistyped int, n_extra int",
    )
    schemas = _declared_schemas(tables)
    assert_same_rows(
        rows,
        [
            (message_id, *_validate_document(doc, schemas))
            for message_id, doc in tables.all_documents.items()
        ],
    )
