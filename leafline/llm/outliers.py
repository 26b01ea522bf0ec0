"""Fit minimum covariance determinant (MCD) estimates for every group of a table, without sampling.

The estimate is the mean and covariance of the most tightly concentrated subset of a group's rows.
It is found by concentration steps (Rousseeuw and Van Driessen, 1999): compute each row's distance
from the current estimate, then refit on the nearest rows. Each step is a single aggregation that
sums the rows' moments by group and narrow distance bin. This reduces a group of any size to a few
hundred sums before it reaches a single task.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.operators.joins import lookup
from leafline.runtime import Scratch, materialize

# ``whitening`` is the inverse Cholesky factor of the covariance; ``gain`` is the last step's decrease in ``log_det``.
_ESTIMATE_SCHEMA = "scope string, start int, center array<double>, whitening array<array<double>>, log_det double, gain double"

_BINS_PER_DOUBLING = 8
_CONVERGENCE_TOLERANCE = 0.02
_REWEIGHTING_QUANTILE = 0.975


def fit_mcd_estimates(
    df: DataFrame,
    group_columns: Sequence[str],
    features: Sequence[Column],
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    min_rows: int = 50,
    max_steps: int = 10,
) -> DataFrame:
    """Fit a reweighted MCD estimate of ``features`` for each ``scope`` with at least ``min_rows`` rows.

    The scopes are the rollup of ``group_columns``: the full key, each shorter prefix, and the whole table.
    ``support_fraction`` is the fraction of a scope's rows used for the fit. ``min_stddevs`` holds a
    regularizing standard deviation per feature, which keeps the covariance nonsingular when most rows
    have the same value. Two initializations, from the medians and from the means, are refined together,
    and the one with the smaller final determinant is selected. Rows with a null feature are ignored.
    """
    feature_names = [f"x{index}" for index in range(len(features))]
    points = df.select(
        F.explode(F.array(*_build_scope_keys(group_columns))).alias("scope"),
        *[
            feature.cast("double").alias(name)
            for name, feature in zip(feature_names, features)
        ],
    ).dropna()

    def weight_nearest_bins(counts: np.ndarray, _: np.ndarray) -> np.ndarray:
        return np.clip(
            (support_fraction * counts.sum() - counts.cumsum()) / counts + 1, 0, 1
        )

    def weight_inlier_bins(_: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return distances <= max(
            chi_square_quantile(_REWEIGHTING_QUANTILE, len(min_stddevs)), distances[0]
        )

    with Scratch(df.sparkSession) as scratch:
        estimates = scratch.store(
            _initialize_estimates(points, feature_names, min_stddevs, min_rows)
        )
        for _ in range(max_steps):
            refitted = _refit_estimates(
                points,
                feature_names,
                estimates,
                min_stddevs,
                weight_nearest_bins,
                support_fraction,
            )
            estimates, metrics = scratch.store_measured(
                refitted, moving=F.count_if(F.col("gain") > _CONVERGENCE_TOLERANCE)
            )
            if not metrics["moving"]:
                break
        best = estimates.groupBy("scope").agg(
            F.min_by(F.struct("*"), F.struct("log_det", "start")).alias("best")
        )
        best = best.select("best.*")
        return materialize(
            _refit_estimates(
                points,
                feature_names,
                best,
                min_stddevs,
                weight_inlier_bins,
                _REWEIGHTING_QUANTILE,
            )
        )


def with_mahalanobis_distance(
    df: DataFrame,
    group_columns: Sequence[str],
    features: Sequence[Column],
    estimates: DataFrame,
) -> DataFrame:
    """Add the Mahalanobis ``distance`` using the row's most specific scope with an estimate, or null if there is none."""
    feature_exprs = [f"vector[{index}]" for index in range(len(features))]
    scored = df.select(
        F.struct("*").alias("row"),
        F.array(*_build_scope_keys(group_columns)).alias("scopes"),
        F.array(*features).alias("vector"),
        F.lit(None).cast("double").alias("distance"),
    )
    for level in range(len(group_columns) + 1):
        joined = lookup(
            scored.withColumn("scope", F.col("scopes")[level]), estimates, ["scope"]
        )
        distance = F.coalesce("distance", F.sqrt(_squared_distance(feature_exprs)))
        scored = joined.select("row", "scopes", "vector", distance.alias("distance"))
    return scored.select(
        F.col("row").withField("distance", F.col("distance")).alias("row")
    ).select("row.*")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    half_x = x / 2
    powers = (degrees / 2 for degrees in range(dof % 2, dof, 2))
    tail_sum = sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )
    return (math.erf(math.sqrt(half_x)) if dof % 2 else 1.0) - tail_sum


def _build_scope_keys(group_columns: Sequence[str]) -> list[Column]:
    """Build a row's scope keys from most to least specific, e.g. ``["en","news"]``, ``["en"]`` and ``[]``."""
    keys = [quoted(name).cast("string") for name in group_columns]
    return [F.to_json(F.array(*keys[:depth])) for depth in range(len(keys), 0, -1)] + [
        F.lit("[]")
    ]


def _build_deviation_exprs(feature_exprs: Sequence[str]) -> list[str]:
    return [f"({expr} - center[{index}])" for index, expr in enumerate(feature_exprs)]


def _squared_distance(feature_exprs: Sequence[str]) -> Column:
    deviations = _build_deviation_exprs(feature_exprs)
    whitened = (
        " + ".join(f"whitening[{i}][{j}] * {deviations[j]}" for j in range(i + 1))
        for i in range(len(feature_exprs))
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened))


def _initialize_estimates(
    points: DataFrame,
    feature_names: Sequence[str],
    min_stddevs: Sequence[float],
    min_rows: int,
) -> DataFrame:
    def build_estimate(
        start_id: int, centers: Sequence[Column], stddevs: Sequence[Column]
    ) -> Column:
        scales = [
            1 / F.hypot(stddev, min_stddev)
            for stddev, min_stddev in zip(stddevs, min_stddevs)
        ]
        diagonal = [
            F.array(*[F.lit(0.0)] * row, scale) for row, scale in enumerate(scales)
        ]
        return F.struct(
            F.lit(start_id), F.array(*centers), F.array(*diagonal), F.lit(math.inf)
        )

    # Quantize the values so that exact quartiles need one counter per grid point instead of one per row.
    quantized = [
        F.rint(F.col(name) * (10 / min_stddev)) * (min_stddev / 10)
        for name, min_stddev in zip(feature_names, min_stddevs)
    ]
    quartiles = [F.percentile(value, [0.25, 0.5, 0.75]) for value in quantized]
    median_init = build_estimate(
        0, [q[1] for q in quartiles], [(q[2] - q[0]) / 1.349 for q in quartiles]
    )
    mean_init = build_estimate(
        1,
        [F.avg(name) for name in feature_names],
        [F.stddev_pop(name) for name in feature_names],
    )
    scopes = points.groupBy("scope").agg(
        F.when(F.count("*") >= min_rows, F.array(median_init, mean_init)).alias(
            "starts"
        )
    )
    return scopes.select("scope", F.inline("starts")).toDF(
        "scope", "start", "center", "whitening", "log_det"
    )


def _refit_estimates(
    points: DataFrame,
    feature_names: Sequence[str],
    estimates: DataFrame,
    min_stddevs: Sequence[float],
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    support_fraction: float,
) -> DataFrame:
    """Refit the estimates from distance bins, weighted by ``weight_fn(counts, squared_distances)``.

    A consistency factor corrects the covariance for truncating a normal distribution to its central ``support_fraction``.
    """
    dim = len(feature_names)
    deviations = _build_deviation_exprs(feature_names)
    tril_indices = np.tril_indices(dim)
    moments = [
        "1d",
        *deviations,
        *[f"{deviations[i]} * {deviations[j]}" for i, j in zip(*tril_indices)],
    ]
    distance_bin = F.floor(
        F.log2(_squared_distance(feature_names) + 2.0**-8) * _BINS_PER_DOUBLING
    )
    bins = lookup(points, estimates, ["scope"], "inner").groupBy(
        "scope", "start", distance_bin.alias("ring")
    )
    bins = bins.agg(
        F.expr(f"array({', '.join(f'sum({moment})' for moment in moments)})").alias(
            "sums"
        )
    )
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, dim), dim + 2
    )

    def refit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("ring")
        previous = group.slice(0, 1).to_pylist()[0]
        sums = np.stack(group["sums"].to_numpy())
        totals = (
            weight_fn(
                sums[:, 0],
                np.exp2((group["ring"].to_numpy() + 0.5) / _BINS_PER_DOUBLING),
            )
            @ sums
        )
        shift = totals[1 : dim + 1] / totals[0]
        second_moments = np.zeros((dim, dim))
        second_moments[tril_indices] = second_moments[tril_indices[::-1]] = (
            totals[dim + 1 :] / totals[0]
        )
        cholesky = np.linalg.cholesky(
            consistency_factor * (second_moments - np.outer(shift, shift))
            + np.diag(min_stddevs) ** 2
        )
        log_det = 2 * np.log(np.diag(cholesky)).sum()
        updated = {
            "scope": [previous["scope"]],
            "start": group["start"].slice(0, 1),
            "center": [shift + previous["center"]],
            "whitening": [np.linalg.inv(cholesky).tolist()],
            "log_det": [log_det],
            "gain": [previous["log_det"] - log_det],
        }
        return pa.table(updated)

    bins = lookup(bins, estimates.drop("whitening"), ["scope", "start"])
    return bins.groupBy("scope", "start").applyInArrow(refit_group, _ESTIMATE_SCHEMA)
