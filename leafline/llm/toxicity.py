"""Sentence-level toxicity scoring, trained on document-level labels with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. A logistic model scores each sentence
from its words and their stems, and the document score is the noisy-OR, ``1 - product(1 - score)``.
The sentence model is trained by maximising the likelihood of the document labels.

During training, the small baseline score of sentences with no features absorbs labels that no feature
explains. At inference those sentences score 0, so length alone cannot make a text toxic.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.llm.arrays import (
    split_before_delimiters,
    expand_runs,
    to_list_array,
    counts_to_offsets,
    slice_by_text_bytes,
)
from leafline.llm.descent import minimize
from leafline.llm.words import normalize_text
from leafline.runtime import Scratch, get_shuffle_partitions

_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PUNCTUATION = string.punctuation + string.whitespace + "\xa0¡¿«»‘’‚“”„–—…"
_STEM_LENGTHS = range(3, 10)

_LOWEST_BIAS, _FIRST_BIAS = -16.0, -6.0
# Initialise weights high. With zero initialisation, the first few features would explain every toxic
# document and the remaining weights would never be learnt.
_INITIAL_WEIGHT = 3.0
# In nats. Features below this are treated as noise, and each feature's L2 penalty is inversely
# proportional to its log-likelihood ratio.
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_MIN_DOCUMENTS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic sentence model. The logit is ``bias`` plus a weight for each occurrence of a word or ``stem*``."""

    features: list[str]
    weights: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = 20_000,
    max_features: int = 20_000,
    max_occurrences: int = 2_000_000,
) -> ToxicityModel:
    """Train a model on the full text of up to ``max_documents`` labelled documents, sampled by id hash.

    Spark selects up to ``max_features`` words and stems associated with toxic documents and extracts
    their occurrences from each text. At most ``max_occurrences`` are collected to the driver for fitting.

    Null ids and labels are ignored, an id with conflicting labels is toxic, and texts are deduplicated.
    If either class is missing or no feature is selected, the model flags nothing. No other columns are read.
    """
    valid_labels = labels.select(
        quoted(id_column).alias("id"),
        quoted(label_column).cast("boolean").alias("toxic"),
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    texts_df = documents.select(
        quoted(id_column).alias("id"), normalize_text(text_column).alias("text")
    )
    train_df = (
        texts_df.join(F.broadcast(sampled_labels), "id")
        .select("text", "toxic")
        .distinct()
    )
    train_df = train_df.repartition(
        get_shuffle_partitions(documents.sparkSession), "text"
    )
    byte_length = F.octet_length("text")
    with Scratch(documents.sparkSession) as scratch:
        toxic_fraction = F.try_divide(
            F.sum(F.when(F.col("toxic"), byte_length)), F.sum(byte_length)
        )
        train_df, metrics = scratch.store_measured(train_df, share=toxic_fraction)
        if not metrics["share"] or metrics["share"] == 1:
            return ToxicityModel([], np.zeros(0), -np.inf)
        top_features = (
            _score_features(train_df, metrics["share"]).limit(max_features).toArrow()
        )
        features = top_features["feature"].to_pylist()
        bags = _build_feature_bags(train_df, features, max_occurrences).toArrow()
    params = _fit_noisy_or(bags, 1 / top_features["evidence"].to_numpy())
    nonzero_indices = np.flatnonzero(params[:-1])
    return ToxicityModel(
        [features[i] for i in nonzero_indices],
        params[nonzero_indices],
        float(params[-1]),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``toxicity`` struct with the text's ``score`` and ``offending`` sentences, without a shuffle.

    A sentence ends at a newline, or at whitespace after ``.``, ``!`` or ``?``. It is flagged if its own
    score reaches ``threshold``, or if the document score does and no other sentence scores higher. Each
    flagged sentence has ``start`` and ``end`` offsets in code points and a ``score``.

    Null and empty texts score 0. Texts are never truncated, and duplicate rows get the same score. An
    existing ``toxicity`` column is replaced, and empty input returns no rows.
    """

    @F.arrow_udf(
        "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    )
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(texts[row_slice], model, threshold)
                for row_slice in slice_by_text_bytes(texts)
            ]
        )

    # Mark the UDF nondeterministic so the optimiser doesn't evaluate it twice, for a filter and for the output.
    return documents.withColumn(
        "toxicity", score.asNondeterministic()(normalize_text(text_column))
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged. Null and empty texts are kept."""
    nested_df = documents.select(
        F.struct("*").alias("row"), quoted(text_column).alias("text")
    )
    return (
        score_toxicity(nested_df, model)
        .filter(F.col("toxicity.score") < threshold)
        .select("row.*")
    )


class _TokenizedSentences:
    """A batch of texts split into sentences and tokens. Each token is a word plus its trailing delimiters."""

    def __init__(self, texts: pa.Array):
        tokens, token_counts = split_before_delimiters(texts, _WORD_BYTES)
        tokens = tokens.dictionary_encode()
        self.distinct = tokens.dictionary
        self.codes = tokens.indices.to_numpy()
        ends_sentence = pc.match_substring_regex(
            self.distinct, r"[.!?]\S*\s|\n"
        ).to_numpy(zero_copy_only=False)
        starts_sentence = np.append(True, ends_sentence[self.codes])
        starts_sentence[counts_to_offsets(token_counts)] = True
        self.first_token = np.flatnonzero(starts_sentence)
        self.first_sentence = np.searchsorted(
            self.first_token, counts_to_offsets(token_counts)
        )
        self.text, _ = expand_runs(np.diff(self.first_sentence))

    def features(self) -> tuple[np.ndarray, pa.Array]:
        """Return parallel arrays of token codes and features: each distinct token's lowercase word and stems."""
        words = pc.utf8_lower(pc.utf8_trim(self.distinct, _PUNCTUATION))
        lengths = pc.utf8_length(words).to_numpy()
        codes = [np.flatnonzero(lengths >= length) for length in (1, *_STEM_LENGTHS)]
        stems = [
            pc.utf8_replace_slice(words.take(indices), length, 2**31, "*")
            for indices, length in zip(codes[1:], _STEM_LENGTHS)
        ]
        return np.concatenate(codes), pa.concat_arrays([words.take(codes[0]), *stems])

    def occurrences(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of each occurrence of a feature in ``vocabulary``."""
        codes, feature_names = self.features()
        feature_ids = pc.index_in(feature_names, vocabulary).fill_null(-1).to_numpy()
        return self.locate(codes[feature_ids >= 0], feature_ids[feature_ids >= 0])

    def locate(
        self, codes: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (token code, feature index) pairs into the sentence index and feature index of each occurrence."""
        feature_counts = np.bincount(codes, minlength=len(self.distinct))
        token_indices, positions = expand_runs(feature_counts[self.codes])
        matched_ids = feature_ids[np.argsort(codes, kind="stable")][
            counts_to_offsets(feature_counts)[self.codes[token_indices]] + positions
        ]
        return (
            np.searchsorted(self.first_token, token_indices, "right") - 1,
            matched_ids,
        )

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's start and end offsets within its text, excluding trailing whitespace."""
        token_offsets = counts_to_offsets(
            pc.utf8_length(self.distinct).to_numpy()[self.codes]
        )
        doc_offsets = token_offsets[
            self.first_token[self.first_sentence[self.text[sentence_ids]]]
        ]
        last_tokens = self.first_token[sentence_ids + 1] - 1
        trimmed_lengths = pc.utf8_length(
            pc.utf8_rtrim_whitespace(self.distinct.take(self.codes[last_tokens]))
        ).to_numpy()
        return (
            token_offsets[self.first_token[sentence_ids]] - doc_offsets,
            token_offsets[last_tokens] + trimmed_lengths - doc_offsets,
        )


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    tokenized = _TokenizedSentences(texts)
    sentence_ids, feature_ids = tokenized.occurrences(
        pa.array(model.features, pa.string())
    )
    # The hazard is -log(1 - score), so the noisy-OR of scores becomes a sum of hazards.
    hazards = np.logaddexp(
        0,
        model.bias
        + np.bincount(sentence_ids, model.weights[feature_ids], len(tokenized.text)),
    )
    hazards *= np.bincount(sentence_ids, minlength=len(hazards)) > 0
    sentence_scores = 1 - np.exp(-hazards)
    doc_scores = 1 - np.exp(-np.bincount(tokenized.text, hazards, len(texts)))
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, tokenized.text, sentence_scores)
    flagged_ids = np.flatnonzero(
        (doc_scores[tokenized.text] >= threshold)
        & (sentence_scores >= np.minimum(max_scores[tokenized.text], threshold))
    )
    spans = pa.StructArray.from_arrays(
        [*tokenized.spans(flagged_ids), sentence_scores[flagged_ids]],
        ["start", "end", "score"],
    )
    spans = to_list_array(np.searchsorted(flagged_ids, tokenized.first_sentence), spans)
    return pa.StructArray.from_arrays([doc_scores, spans], ["score", "offending"])


def _iter_sentence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _TokenizedSentences]]:
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"]):
            yield batch[row_slice], _TokenizedSentences(batch["text"][row_slice])


def _score_features(train_df: DataFrame, toxic_fraction: float) -> DataFrame:
    """Rank features by ``evidence``, the log-likelihood ratio of their toxic rate against the base rate."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokenized in _iter_sentence_batches(batches):
            codes, names = tokenized.features()
            names = names.dictionary_encode()
            names, (sentence_ids, feature_ids) = names.dictionary, tokenized.locate(
                codes, names.indices.to_numpy()
            )
            pair_keys = pc.unique(
                pa.array(
                    feature_ids.astype(np.int64) * len(batch)
                    + tokenized.text[sentence_ids]
                )
            ).to_numpy()
            feature_ids, doc_indices = np.divmod(pair_keys, len(batch))
            toxic_feature_ids = feature_ids[
                batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            ]
            counts = [
                np.bincount(ids, minlength=len(names))
                for ids in (feature_ids, toxic_feature_ids)
            ]
            yield pa.record_batch([names, *counts], ["feature", "documents", "toxic"])

    counts_df = train_df.mapInArrow(
        count_documents, "feature string, documents bigint, toxic bigint"
    )
    doc_count = F.sum("documents")
    toxic_count = F.sum("toxic")
    toxic_rate = toxic_count / doc_count
    log_likelihood_ratio = toxic_count * F.log(toxic_rate / toxic_fraction)
    log_likelihood_ratio += F.zeroifnull(
        (doc_count - toxic_count) * F.log((1 - toxic_rate) / (1 - toxic_fraction))
    )
    is_candidate = (toxic_count >= _MIN_DOCUMENTS) & (
        toxic_rate >= min(3 * toxic_fraction, (1 + toxic_fraction) / 2)
    )
    scored_df = counts_df.groupBy("feature").agg(
        F.when(is_candidate, log_likelihood_ratio).alias("evidence")
    )
    return scored_df.filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO).orderBy(
        F.desc("evidence"), "feature"
    )


def _build_feature_bags(
    train_df: DataFrame, features: list[str], max_occurrences: int
) -> DataFrame:
    """Return each text's label, sentence count (``size``) and parallel ``sentences`` and ``features`` indices."""

    def extract_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(features, pa.string())
        for batch, tokenized in _iter_sentence_batches(batches):
            sentence_ids, feature_ids = tokenized.occurrences(vocabulary)
            offsets = np.searchsorted(sentence_ids, tokenized.first_sentence)
            columns = {
                "lot": batch["lot"],
                "toxic": batch["toxic"],
                "size": np.diff(tokenized.first_sentence),
                "sentences": to_list_array(
                    offsets,
                    sentence_ids
                    - tokenized.first_sentence[tokenized.text[sentence_ids]],
                ),
                "features": to_list_array(offsets, feature_ids),
            }
            yield pa.record_batch(columns)

    schema = "lot bigint, toxic boolean, size bigint, sentences array<bigint>, features array<int>"
    bags_df = (
        train_df.withColumn("lot", F.xxhash64("text", "toxic"))
        .mapInArrow(extract_bags, schema)
        .filter("size > 0")
    )
    bags_df = bags_df.withColumn(
        "so_far", F.sum(F.size("features")).over(Window.orderBy("lot"))
    )
    return bags_df.filter(F.col("so_far") <= max_occurrences)


def _fit_noisy_or(bags: pa.Table, l2_penalties: np.ndarray) -> np.ndarray:
    """Return the fitted non-negative weights followed by the bias. Featureless sentences contribute only a count."""
    labels = bags["toxic"].to_numpy()
    bag_sizes = bags["size"].to_numpy()
    feature_ids = pc.list_flatten(bags["features"]).to_numpy()
    bag_offsets = counts_to_offsets(bag_sizes)
    occurrence_bag_ids, _ = expand_runs(
        pc.list_value_length(bags["features"]).to_numpy()
    )
    matched_sentences, sentence_ids = np.unique(
        bag_offsets[occurrence_bag_ids] + pc.list_flatten(bags["sentences"]).to_numpy(),
        return_inverse=True,
    )
    sentence_bag_ids = np.searchsorted(bag_offsets, matched_sentences, "right") - 1
    featureless_counts = bag_sizes - np.bincount(
        sentence_bag_ids, minlength=len(bag_sizes)
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = params[-1] + np.bincount(
            sentence_ids, params[feature_ids], len(matched_sentences)
        )
        hazards = np.logaddexp(0, logits)
        baseline_hazard = np.logaddexp(0, params[-1])
        bag_hazards = (
            np.bincount(sentence_bag_ids, hazards, len(bag_sizes))
            + featureless_counts * baseline_hazard
        )
        bag_grad = 1 + labels / np.expm1(-bag_hazards)
        logit_grad = bag_grad[sentence_bag_ids] * -np.expm1(-hazards)
        bias_grad = logit_grad.sum() + bag_grad @ featureless_counts * -np.expm1(
            -baseline_hazard
        )
        weight_grad = (
            np.bincount(feature_ids, logit_grad[sentence_ids], len(l2_penalties))
            + l2_penalties * params[:-1]
        )
        return np.append(weight_grad, bias_grad)

    zeros = np.zeros(len(l2_penalties))
    initial_params = np.append(zeros + _INITIAL_WEIGHT, _FIRST_BIAS)
    lower_bounds = np.append(zeros, _LOWEST_BIAS)
    return minimize(
        compute_gradient, initial_params, steps=500, rate=0.3, lowest=lower_bounds
    )
