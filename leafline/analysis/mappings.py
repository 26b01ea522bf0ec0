"""Suggest mappings from renamed or namespaced paths to declared fields, based only on their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.text import strip_xml_space
from leafline.operators.flatten import flatten_paths
from leafline.operators.joins import lookup
from leafline.runtime import materialize_with_metrics

# Minimum likelihood of a path's values under a field's model, relative to the field's own values.
_MIN_SIMILARITY = 0.7


def suggest_mappings(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``n_values``, a nullable ``suggested_field`` and a ``confidence`` per undeclared path with values.

    A field that contains more than half of the path's distinct values takes priority. Otherwise, a naive
    Bayes model of each field's value format selects the match. Paths whose values have no letters never match.
    """
    path = F.col("path")
    flattened = flatten_paths(log.select("msg_value"), "msg_value", "skip").filter(
        path != ""
    )
    values, cardinalities = materialize_with_metrics(
        flattened.select(path, strip_xml_space(F.col("value")).alias("value"))
        .dropna()
        .distinct(),
        **{field: F.count_if(path == field) for field in fields},
    )
    scores, baseline_scores = materialize_with_metrics(
        _score_field_matches(values, cardinalities),
        **{
            field: F.max(F.when(path == field, F.col("fit")[index]))
            for index, field in enumerate(fields)
        },
    )
    # Prefer candidates with overlapping values, then rank by log-likelihood.
    best_match = F.array_max(
        F.array(
            *[
                _build_candidate_match(index, field, baseline_scores[field])
                for index, field in enumerate(fields)
            ]
        )
    )
    confidence = F.coalesce(best_match["confidence"], F.lit(0.0))
    undeclared = scores.filter(~path.isin(*fields))
    return undeclared.select(
        path,
        "n_values",
        best_match["field"].alias("suggested_field"),
        confidence.alias("confidence"),
    )


def _build_candidate_match(
    index: int, field: str, baseline_score: float | None
) -> Column:
    """Build a candidate struct for ``field``, or null if it doesn't match. Confidence above 0.5 requires overlap."""
    overlap_ratio = F.col("shared")[index]
    log_likelihood = F.col("fit")[index]
    similarity = (
        F.lit(0.0)
        if baseline_score is None
        else F.least(F.exp(log_likelihood - baseline_score), F.lit(1.0))
    )
    overlaps = overlap_ratio > 0.5
    confidence = F.round(
        F.when(overlaps, (1 + overlap_ratio) / 2).otherwise(similarity / 2), 6
    )
    candidate = F.struct(
        overlaps.alias("overlaps"),
        log_likelihood.alias("fit"),
        F.lit(field).alias("field"),
        confidence.alias("confidence"),
    )
    return F.when(
        F.col("letters") & (overlaps | (similarity >= _MIN_SIMILARITY)), candidate
    )


def _score_field_matches(values: DataFrame, cardinalities: dict[str, int]) -> DataFrame:
    """Score each path against each field by value overlap (``shared``) and mean log-likelihood (``fit``)."""
    feature_counts = (
        values.select(
            "path",
            F.posexplode(_extract_value_features(F.col("value"))).alias(
                "kind", "trait"
            ),
        )
        .groupBy("kind", "trait", "path")
        .count()
    )
    count = F.col("count")
    is_raw_value = F.col("kind") == 0
    training_counts = (
        feature_counts.filter(F.col("path").isin(*cardinalities))
        .groupBy("kind", "trait")
        .agg(
            F.array(
                *[
                    F.sum(F.when(F.col("path") == field, count))
                    for field in cardinalities
                ]
            ).alias("learned")
        )
    )
    frequencies = [
        F.coalesce(F.col("learned")[index], F.lit(0))
        for index in range(len(cardinalities))
    ]
    weight = F.when(~is_raw_value, count)
    log_likelihoods = [
        F.sum(weight * F.log((freq + 0.5) / (cardinality + 1))) / F.sum(weight)
        for freq, cardinality in zip(frequencies, cardinalities.values())
    ]
    return (
        lookup(feature_counts, training_counts, ["kind", "trait"])
        .groupBy("path")
        .agg(
            F.count_if(is_raw_value).alias("n_values"),
            F.bool_or(is_raw_value & F.col("trait").rlike(r"\p{L}")).alias("letters"),
            F.array(
                *[
                    F.count_if(is_raw_value & (freq > 0)) / F.count_if(is_raw_value)
                    for freq in frequencies
                ]
            ).alias("shared"),
            F.array(*[F.round(score, 9) for score in log_likelihoods]).alias("fit"),
        )
    )


def _extract_value_features(value: Column) -> Column:
    """Return the raw value followed by its format features: length, word count, suffix, casing and digits."""
    length_bucket = F.floor(F.log2(F.length(value)) * 2)
    word_count_bucket = F.floor(F.log2(F.regexp_count(value, F.lit(" +")) + 1) * 2)
    casing = F.concat_ws(
        ",", value.rlike(r"\A\p{Lu}"), value.rlike(r" \p{Ll}"), value.rlike(r"\p{Ll}")
    )
    features = [
        length_bucket,
        word_count_bucket,
        F.lower(F.right(value, F.lit(3))),
        casing,
        value.rlike("[0-9]"),
    ]
    return F.array(value, *[feature.cast("string") for feature in features])
