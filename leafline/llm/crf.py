"""A linear-chain conditional random field (CRF) that tags tokens using word-shape features in a context window.

Each line is a sequence. Lines are processed in batches, one timestep at a time, to vectorize the work with numpy.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafline.llm.arrays import counts_to_offsets, slice_by_size, to_string_array
from leafline.llm.descent import minimize

# (label, start, end), with offsets in code points.
Span = tuple[str, int, int]

_CONTEXT_RADIUS = 2
_OUTSIDE_TAG = 0
_LINES_PER_BATCH = 2048
_CHARS_PER_BATCH = 2**20
# Matches about 64K characters of whole lines. Lines are independent, so a long text can be tagged in chunks.
_LINE_CHUNK_PATTERN = re.compile(r".{1,65536}[^\n]*", re.DOTALL)
_OPENING, _CLOSING = "\"'`([{<", "\"'`)]}>.,;:!?#*$%&|"


def _get_char_shape(character: str) -> str:
    if character.isspace():
        return "\n" if character == "\n" else " "
    if character.isalnum():
        return "0" if character.isdigit() else "X" if character.isupper() else "x"
    return character if character.isascii() else "'"


# Shape lookup table indexed by code point. Code points beyond the table are treated as letters.
_SHAPES = np.frombuffer(
    "".join(map(_get_char_shape, map(chr, range(2**16)))).encode() + b"x", np.uint8
)
_ASCII_SHAPES = bytes(_SHAPES[:128]).decode()


@dataclass(frozen=True)
class ShapeTagger:
    """A trained CRF. Tags are BIO-style (label, begins span) pairs; the first is the outside tag.

    ``weights`` is indexed by context position, feature and tag, and ``traits`` maps features to indices.
    Feature 0 is line-boundary padding. Feature 1 stands for any feature unseen in training and has zero weight.
    """

    tags: list[tuple[str, bool]]
    cues: list[str]
    traits: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def find(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for the spans in each line's most probable tag sequence."""
        chunks = [
            (text_idx, chunk)
            for text_idx, text in enumerate(texts)
            for chunk in _LINE_CHUNK_PATTERN.finditer(text)
        ]
        for batch in slice_by_size(
            np.array([chunk.end() - chunk.start() for _, chunk in chunks]),
            _CHARS_PER_BATCH,
        ):
            for chunk_idx, (label, start, end) in self._tag(
                [chunk[0] for _, chunk in chunks[batch]]
            ):
                text_idx, chunk = chunks[batch.start + chunk_idx]
                yield text_idx, (label, chunk.start() + start, chunk.start() + end)

    def _tag(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        tokens = _TokenizedTexts(texts, self.cues)
        emissions = _compute_emissions(
            self.weights, tokens.trait_rows(self.traits), tokens.neighbours()
        )
        path = viterbi(emissions, tokens.line_starts, self.transitions)
        labels, is_begin_tag = map(np.array, zip(*self.tags))
        tagged = np.flatnonzero(path != _OUTSIDE_TAG)
        is_span_start = is_begin_tag[path[tagged]] | (
            labels[path[tagged]] != labels[path[tagged - 1]]
        )
        is_span_start |= np.isin(tagged, tokens.line_starts)
        for first, last in zip(
            tagged[is_span_start], tagged[np.roll(is_span_start, -1)]
        ):
            text_idx = (
                int(np.searchsorted(tokens.text_starts, tokens.starts[first], "right"))
                - 1
            )
            start, end = (
                int(offset - tokens.text_starts[text_idx])
                for offset in (tokens.starts[first], tokens.ends[last])
            )
            # Include a leading parenthesis that closes within the span, as in a phone number's area code.
            start -= bool(
                start and re.match(r"\([^(]*\)", texts[text_idx][start - 1 : end])
            )
            yield text_idx, (self.tags[path[first]][0], start, end)


def train_tagger(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    l2_penalty: float = 0.2,
    steps: int = 80,
) -> ShapeTagger:
    """Fit a CRF by maximizing the conditional log-likelihood of the labelled spans with L2 regularization.

    The regularization term is ``l2_penalty`` times half the sum of squared weights. Features include
    word shapes and cue words, which often appear in or just before a span.
    """
    cues = _find_frequent_cues(texts, spans)
    tokens = _TokenizedTexts(texts, cues)
    tags, gold_tags = tokens.mark(spans)
    feature_index = {
        feature: idx
        for idx, feature in enumerate(
            sorted({f for features in tokens.traits for f in features}), 2
        )
    }
    feature_ids = tokens.trait_rows(feature_index)
    context = tokens.neighbours()
    weights_shape = (len(context), len(feature_index) + 2, len(tags))
    num_tags = len(tags)
    prev_tags = np.roll(gold_tags, 1)
    prev_tags[tokens.line_starts[:-1]] = _OUTSIDE_TAG
    observed_counts = np.bincount(
        prev_tags * num_tags + gold_tags, minlength=num_tags**2
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[num_tags**2 :].reshape(weights_shape), params[
            : num_tags**2
        ].reshape(num_tags, num_tags)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, transitions = unpack_params(params)
        errors, expected_counts = marginals(
            _compute_emissions(weights, feature_ids, context),
            tokens.line_starts,
            transitions,
        )
        errors[np.arange(len(gold_tags)), gold_tags] -= 1
        pattern_grads = (
            _sum_rows(errors, pattern_ids, len(feature_ids)) for pattern_ids in context
        )
        weight_grads = [
            _sum_rows(
                grad.repeat(feature_ids.shape[1], axis=0),
                feature_ids.ravel(),
                weights_shape[1],
            )
            for grad in pattern_grads
        ]
        return (
            np.append(expected_counts.ravel() - observed_counts, weight_grads)
            + l2_penalty * params
        )

    fitted_params = minimize(
        compute_gradient,
        np.zeros(num_tags**2 + np.prod(weights_shape)),
        steps,
        rate=0.2,
    )
    return ShapeTagger(
        tags, cues, feature_index, *unpack_params(fitted_params.astype(np.float32))
    )


def viterbi(
    emissions: np.ndarray, line_starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's tag on the highest-scoring path for its line. The initial state is tag 0.

    If a token's emission score for tag 0 leads by more than any transitions could offset, it must have that
    tag on the best path. Lines are split after such tokens, so even very long lines decode as short segments.
    """
    incoming_gain = transitions - transitions[:, :1]
    outgoing_gain = transitions - transitions[:1]
    must_be_outside = (
        emissions + (incoming_gain.max(axis=0) + outgoing_gain.max(axis=1).clip(0))
    ).argmax(axis=1) == _OUTSIDE_TAG
    boundaries = np.append(True, must_be_outside)
    boundaries[line_starts] = True
    boundaries = np.flatnonzero(boundaries)
    needs_decoding = ~must_be_outside[boundaries[:-1]]
    path = np.zeros(len(emissions), np.intp)
    for timesteps in _iter_batch_timesteps(
        boundaries[:-1][needs_decoding], np.diff(boundaries)[needs_decoding]
    ):
        incoming_scores = transitions[_OUTSIDE_TAG][:, None]
        trellis = []
        for positions in timesteps:
            trellis.append(
                np.ascontiguousarray(emissions[positions].T)
                + incoming_scores[:, : len(positions)]
            )
            incoming_scores = (trellis[-1][:, None, :] + transitions[:, :, None]).max(
                axis=0
            )
        next_tags = path[:0]
        for positions, path_scores in zip(reversed(timesteps), reversed(trellis)):
            path_scores[:, : len(next_tags)] += transitions[:, next_tags]
            next_tags = path[positions] = path_scores.argmax(axis=0)
    return path


def marginals(
    emissions: np.ndarray, line_starts: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    for timesteps in _iter_batch_timesteps(line_starts[:-1], np.diff(line_starts)):
        alpha = np.eye(len(exp_transitions))[[_OUTSIDE_TAG] * len(timesteps[0])]
        trellis = []
        for positions in timesteps:
            unscaled_alpha = (
                alpha[: len(positions)] @ exp_transitions * exp_emissions[positions]
            )
            trellis.append(
                (
                    positions,
                    alpha[: len(positions)],
                    unscaled_alpha.sum(axis=1, keepdims=True),
                )
            )
            alpha = forward[positions] = unscaled_alpha / trellis[-1][2]
        beta = backward[:0]
        for positions, alpha, scale in reversed(trellis):
            backward[positions[: len(beta)]] = beta
            weighted_beta = exp_emissions[positions] * backward[positions] / scale
            expected_counts += alpha.T @ weighted_beta * exp_transitions
            beta = weighted_beta @ exp_transitions.T
    return forward * backward, expected_counts


def _iter_batch_timesteps(
    line_starts: np.ndarray, lengths: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Batch lines by descending length and yield each batch's token positions per timestep, omitting finished lines."""
    order = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(order), _LINES_PER_BATCH):
        lines = order[batch_start : batch_start + _LINES_PER_BATCH]
        starts, active_counts = line_starts[lines], np.searchsorted(
            -lengths[lines], -np.arange(lengths[lines[0]])
        )
        yield [starts[:count] + step for step, count in enumerate(active_counts)]


def _compute_emissions(
    weights: np.ndarray, feature_ids: np.ndarray, context: list[np.ndarray]
) -> np.ndarray:
    return sum(
        table[feature_ids].sum(axis=1).take(pattern_ids, axis=0)
        for table, pattern_ids in zip(weights, context)
    )


def _sum_rows(rows: np.ndarray, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T]
    )


class _TokenizedTexts:
    """Texts split into tokens after whitespace and after ``=``, with each token mapped to a pattern.

    A cue word's pattern is the word itself; any other token uses its shape, e.g. ``Xxx-00`` for ``Ann-12``.
    Even a large batch has few distinct patterns, and only those are processed in Python.
    ``sketches`` holds each token's pattern id, and ``traits`` holds each pattern's features.
    """

    def __init__(self, texts: Sequence[str], cues: Sequence[str]):
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        code_points = np.frombuffer(
            "".join(f"{text}\n" for text in texts).encode("utf-32-le"), "<u4"
        )
        shapes = _SHAPES.take(code_points, mode="clip")
        is_space = (shapes == ord(" ")) | (shapes == ord("\n"))
        is_equals = shapes == ord("=")
        boundaries = np.flatnonzero(
            np.append(
                ~is_space & (np.roll(is_space, 1) | np.roll(is_equals, 1) & ~is_equals),
                True,
            )
        )
        ascii_tokens = to_string_array(
            np.where(code_points < 128, code_points.astype(np.uint8), shapes),
            boundaries,
        )
        self.spellings = pc.ascii_lower(pc.ascii_rtrim_whitespace(ascii_tokens))
        is_cue = pc.is_in(self.spellings, pa.array(cues, pa.string()))
        patterns = pc.if_else(
            is_cue, ascii_tokens, to_string_array(shapes, boundaries)
        ).dictionary_encode()
        self.sketches, distinct_patterns, cues = (
            patterns.indices.to_numpy(),
            patterns.dictionary.to_pylist(),
            set(cues),
        )
        trimmed_bounds = np.array(
            [_get_trimmed_bounds(pattern) for pattern in distinct_patterns], np.intp
        ).reshape(-1, 2)
        self.starts, self.ends = (
            boundaries[:-1] + offsets[self.sketches] for offsets in trimmed_bounds.T
        )
        self.traits = [
            _extract_token_features(pattern, cues) for pattern in distinct_patterns
        ]
        is_line_end = np.array(
            ["\n" in pattern for pattern in distinct_patterns], bool
        )[self.sketches]
        self.line_starts = np.flatnonzero(np.append(True, is_line_end))

    def trait_rows(self, feature_index: dict[str, int]) -> np.ndarray:
        """Return a row of feature ids per pattern, plus a final row for line-boundary padding."""
        padding = [0] * len(_extract_token_features("x", ()))
        return np.array(
            [
                *(
                    [feature_index.get(feature, 1) for feature in features]
                    for features in self.traits
                ),
                padding,
            ]
        )

    def neighbours(self) -> list[np.ndarray]:
        """Return the pattern id of every token's neighbour at each context offset, padded at line boundaries."""
        line_numbers = np.repeat(
            np.arange(1, len(self.line_starts)), np.diff(self.line_starts)
        )
        positions = np.arange(len(line_numbers)) + _CONTEXT_RADIUS * line_numbers
        padded = np.full(
            len(line_numbers) + _CONTEXT_RADIUS * len(self.line_starts),
            len(self.traits),
        )
        padded[positions] = self.sketches
        return [
            padded[positions + offset]
            for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
        ]

    def mark(
        self, spans: Sequence[Sequence[Span]]
    ) -> tuple[list[tuple[str, bool]], np.ndarray]:
        """Encode the spans as BIO tags, returning the tag vocabulary and each token's tag id."""
        tag_index = {("", False): _OUTSIDE_TAG}
        gold_tags = np.full(len(self.sketches), _OUTSIDE_TAG)
        for text_start, text_spans in zip(self.text_starts, spans):
            for label, start, end in text_spans:
                first = np.searchsorted(self.ends, text_start + start, "right")
                for token_idx in range(
                    first, np.searchsorted(self.starts, text_start + end)
                ):
                    gold_tags[token_idx] = tag_index.setdefault(
                        (label, bool(token_idx == first)), len(tag_index)
                    )
        return list(tag_index), gold_tags


def _find_frequent_cues(
    texts: Sequence[str], spans: Sequence[Sequence[Span]]
) -> list[str]:
    tokens = _TokenizedTexts(texts, [])
    in_span = tokens.mark(spans)[1] != _OUTSIDE_TAG
    near_span = np.any(
        [np.roll(in_span, -offset) for offset in range(_CONTEXT_RADIUS + 1)], axis=0
    )
    total_counts = Counter(tokens.spellings.to_pylist())
    near_span_counts = Counter(tokens.spellings.filter(near_span).to_pylist())
    frequent_words = (
        word
        for word, count in near_span_counts.items()
        if count >= max(3, total_counts[word] / 4)
    )
    return sorted(
        word for word in frequent_words if re.fullmatch(r"\D*[a-z]{2}\D+", word)
    )


def _get_trimmed_bounds(pattern: str) -> tuple[int, int]:
    """Return a token's start and end offsets without surrounding punctuation. Punctuation-only tokens stay whole."""
    token = pattern.rstrip()
    start = len(token) - len(token.lstrip(_OPENING))
    end = len(token.rstrip(_CLOSING))
    return (start, end) if start < end else (0, len(token))


def _extract_token_features(pattern: str, cues: set[str]) -> list[str]:
    token, (start, end) = pattern.rstrip(), _get_trimmed_bounds(pattern)
    shape = token[start:end].translate(_ASCII_SHAPES)
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    char_classes = "".join(sorted(set(shape)))
    length_bucket = len(shape) if len(shape) < 6 else 4 + min(len(shape) // 3, 14)
    return [
        f"cue {token.lower() if token.lower() in cues else ''}",
        f"shape {shape if '0' in shape and len(shape) < 20 else ''}",
        f"runs {short_shape[:7]}",
        f"classes {char_classes}",
        f"classes and length {char_classes} {length_bucket}",
        f"digits {min(shape.count('0'), 20)}",
        f"changes {min(len(short_shape), 8)}",
        f"around {token[:start][-1:]} {token[end:][:1]}",
    ]
