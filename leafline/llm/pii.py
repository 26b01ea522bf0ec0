"""Detect and mask PII using regex patterns, supplemented by a conditional random field (CRF) tagger.

The patterns cover email addresses, IPv4 addresses, card numbers and international phone numbers.
The CRF adds PII that is only recognizable by token shape and context, such as local numbers, names and secrets.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.llm.arrays import slice_by_text_bytes
from leafline.llm.crf import ShapeTagger, Span, train_tagger
from leafline.llm.words import normalize_text


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_card(match: re.Match) -> bool:
    digits = _extract_digits(match[0])
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_ip(match: re.Match) -> bool:
    return all(float(octet) <= 255 for octet in match[0].split("."))


# Regex and match validator for each PII kind. To avoid rescanning long character runs, the email pattern
# consumes a run with or without a domain, and the IP pattern only matches from the start of a number.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_valid_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_valid_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match[0])) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def train_pii_tagger(
    examples: DataFrame, max_examples: int = 20_000, max_chars: int = 1_000_000
) -> ShapeTagger:
    """Train a tagger on a small table of ``text`` and ``spans`` (``kind``, plus ``start`` and ``end`` in code points).

    Collects a hash-ordered sample of at most ``max_examples`` untruncated texts and ``max_chars`` total characters.
    Null spans are treated as empty, and a tagger trained without any spans detects nothing.
    """
    sort_keys = [F.xxhash64("text"), "text", "spans"]
    df = examples.select(normalize_text("text").alias("text"), "spans").filter(
        F.length("text").between(1, max_chars)
    )
    running_chars = F.sum(F.length("text")).over(
        Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    df = (
        df.orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn("so_far", running_chars)
        .filter(F.col("so_far") <= max_chars)
    )
    valid_spans = F.filter(
        "spans",
        lambda span: span.kind.isNotNull()
        & (span.start >= 0)
        & (span.end <= F.length("text")),
    )
    sampled_rows = df.select("text", valid_spans.alias("spans")).collect()
    spans = [
        [(span.kind, span.start, span.end) for span in row.spans or ()]
        for row in sampled_rows
    ]
    return train_tagger([row.text for row in sampled_rows], spans)


def detect_pii(
    documents: DataFrame, tagger: ShapeTagger, text_column: str = "text"
) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_pattern``.

    Each pattern yields its leftmost non-overlapping matches, excluding those that fail validation; spans of
    different kinds may overlap. Tagger spans are added unless they overlap a pattern span or fail the same
    validation. Spans are sorted by kind (``PATTERN_KINDS`` first) and then by start. No shuffle is required.

    Null and empty texts have no spans. Texts are never truncated, and duplicate rows are preserved.
    An existing ``spans`` column is replaced, and empty input returns no rows.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _detect_spans(texts, tagger)], pa.list_(_SPAN_TYPE)
        )

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it for a filter and again for the output.
    return documents.withColumn(
        "spans", find_spans.asNondeterministic()(normalize_text(text_column))
    )


def mask_pii(
    documents: DataFrame, tagger: ShapeTagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and labelled by the earliest span, with ties going to the longest. Null
    texts, texts without PII, and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked_texts = [
            _mask_spans(text, spans) if spans else None
            for text, spans in _detect_spans(texts, tagger)
        ]
        return pa.array(masked_texts, pa.string())

    masked = mask_texts.asNondeterministic()(normalize_text(text_column))
    return documents.withColumn(text_column, F.coalesce(masked, quoted(text_column)))


def _detect_spans(
    texts: pa.Array, tagger: ShapeTagger
) -> Iterator[tuple[str, list[tuple[str, int, int, bool]]]]:
    """Yield each text with its detected PII spans."""
    kind_ranks = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}
    for row_slice in slice_by_text_bytes(texts):
        batch, tagger_spans = texts[row_slice].to_pylist(), {}
        for index, (kind, start, end) in tagger.find(batch):
            if not _fails_validation(kind, batch[index][start:end]):
                tagger_spans.setdefault(index, []).append((kind, start, end))
        may_match = pc.match_substring_regex(texts[row_slice], "[0-9@]").to_pylist()
        for index, text in enumerate(batch):
            pattern_spans = _match_patterns(text) if may_match[index] else []
            spans = [(*span, True) for span in pattern_spans]
            spans += [
                (*span, False)
                for span in _drop_overlapping_spans(
                    pattern_spans, tagger_spans.get(index, [])
                )
            ]
            yield text, sorted(
                spans, key=lambda span: (kind_ranks.get(span[0], len(kind_ranks)), span)
            )


def _match_patterns(text: str) -> list[Span]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]


def _fails_validation(kind: str, value: str) -> bool:
    """Check whether a value matches its kind's pattern but fails validation, which token shape alone can't detect."""
    if kind not in _PATTERNS:
        return False
    pattern, is_valid = _PATTERNS[kind]
    match = pattern.fullmatch(value)
    return bool(match) and not is_valid(match)


def _drop_overlapping_spans(
    existing_spans: list[Span], spans: list[Span]
) -> list[Span]:
    intervals = sorted(span[1:] for span in existing_spans)
    running_max_end = list(accumulate((end for _, end in intervals), max, initial=0))
    return [
        (kind, start, end)
        for kind, start, end in spans
        if running_max_end[bisect_left(intervals, (end,))] <= start
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
