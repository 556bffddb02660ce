"""Minimum covariance determinant (MCD) estimation for many cohorts, using only built-in functions.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with two fixed initializations. Each
concentration step refits a cohort to the nearest half of its points. Cohorts are never sorted or
collected: points are pre-aggregated into narrow distance bins before the shuffle, and the nearest
bins are accumulated until they cover half. This reduces a cohort of any size to a few hundred rows.

Text statistics are often constant across most documents, which would make the covariance singular.
As in the regularized estimator (Boudt et al., 2020), a minimum variance is added to the diagonal.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import clamp
from airshed.llm.documents import materialize_with_cleanup
from airshed.operators.joins import join_dimension
from airshed.operators.sequences import so_far

MAX_STEPS = 30

# The fit has converged when no determinant decreases by more than this fraction.
_TOLERANCE = 0.01
_BINS_PER_LOG_UNIT = 16
_REWEIGHTING_LEVEL = 0.975
_COHORTS_PER_FILE = 100_000


def fit_mcd(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Estimate the ``centre`` and ``precision`` of each ``cohort`` with at least ``min_points``.

    ``points`` has a ``cohort`` and an array ``x`` of finite values, one per entry in
    ``min_stddevs``. It is read once per step. The estimates are robust to outliers in nearly half
    of a cohort's points.
    """
    n_dims = len(min_stddevs)
    distance = squared_mahalanobis_distance(n_dims)
    initial_fits = materialize_with_cleanup(
        _compute_initial_estimates(points, min_stddevs, min_points)
    )
    n_partitions = initial_fits.count() // _COHORTS_PER_FILE + 1

    def join_to_points(fits: DataFrame) -> DataFrame:
        return join_dimension(points, fits, ["cohort"], ["x"], "inner")

    fits = materialize_with_cleanup(initial_fits.repartition(n_partitions))
    fit_keys = ("cohort", "n", "start", "previous")
    cumulative_window = so_far(Window.partitionBy(*fit_keys).orderBy("shell"))
    n_remaining = F.floor((F.col("n") + n_dims + 1) / 2) - F.sum("weight").over(
        cumulative_window
    )
    for _ in range(MAX_STEPS):
        distance_bin = F.floor(_BINS_PER_LOG_UNIT * F.log(distance + 0.1))
        binned = join_to_points(fits).withColumns(
            {"shell": distance_bin, "previous": F.col("log_det")}
        )
        bin_moments = binned.groupBy(*fit_keys, "shell").agg(
            *_build_moment_aggregates(n_dims)
        )
        weighted_sums = [
            F.sum(F.col("part") * F.col(c)).alias(c) for c in _moment_names(n_dims)
        ]
        weighted_bins = bin_moments.withColumn(
            "part", clamp(1 + n_remaining / F.col("weight"), 0, 1)
        )
        updated_fits = _estimate_from_moments(
            weighted_bins.groupBy(*fit_keys).agg(*weighted_sums), min_stddevs, 0.5
        )
        fits = materialize_with_cleanup(updated_fits.repartition(n_partitions))
        if fits.filter(F.col("log_det") < F.col("previous") - _TOLERANCE).isEmpty():
            break

    best_fit = F.min_by(
        F.struct("centre", "precision"), F.struct(F.round("log_det", 6), "start")
    )
    raw_fits = (
        fits.groupBy("cohort").agg(best_fit.alias("fit")).select("cohort", "fit.*")
    )
    is_inlier = distance <= chi_square_quantile(_REWEIGHTING_LEVEL, n_dims)
    inliers = (
        join_to_points(materialize_with_cleanup(raw_fits.repartition(n_partitions)))
        .filter(is_inlier)
        .groupBy("cohort")
    )
    reweighted = _estimate_from_moments(
        inliers.agg(*_build_moment_aggregates(n_dims)), min_stddevs, _REWEIGHTING_LEVEL
    )
    return materialize_with_cleanup(
        reweighted.drop("log_det").repartition(n_partitions)
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``centre``."""
    deviations = [f"(x[{i}] - centre[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in _upper_triangle_indices(n_dims)
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 3 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + k for k in range(int(value) + 50))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _moment_names(n_dims: int) -> list[str]:
    return [
        "weight",
        *(f"s{i}" for i in range(n_dims)),
        *(f"s{i}_{j}" for i, j in _upper_triangle_indices(n_dims)),
    ]


def _build_moment_aggregates(n_dims: int) -> list[Column]:
    terms = [
        "1D",
        *(f"x[{i}]" for i in range(n_dims)),
        *(f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(n_dims)),
    ]
    return [
        F.expr(f"sum({term}) AS {name}")
        for term, name in zip(terms, _moment_names(n_dims))
    ]


def _compute_initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Return two estimates per cohort: a full-sample fit, and medians with diagonal covariance."""
    n_dims = len(min_stddevs)
    # Quantize the values so the approximate medians barely depend on the sketch merge order.
    medians = (
        F.percentile_approx(F.round(F.col("x")[i] * 8 / stddev), 0.5) * stddev / 8
        for i, stddev in enumerate(min_stddevs)
    )
    cohort_stats = points.groupBy("cohort").agg(
        F.count("*").alias("n"),
        F.array(*medians).alias("medians"),
        *_build_moment_aggregates(n_dims),
    )
    diagonal_precision = [
        (i == j) / min_stddevs[i] ** 2 for i, j in product(range(n_dims), repeat=2)
    ]
    initial_fits = F.array(
        F.struct("centre", "precision"),
        F.struct(
            F.col("medians").alias("centre"),
            F.lit(diagonal_precision).alias("precision"),
        ),
    )
    return (
        _estimate_from_moments(
            cohort_stats.filter(F.col("n") >= min_points), min_stddevs, 1
        )
        .select("cohort", "n", F.posexplode(initial_fits).alias("start", "fit"))
        .select("cohort", "n", "start", "fit.*", F.lit(math.inf).alias("log_det"))
    )


def _estimate_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float], support_fraction: float
) -> DataFrame:
    """Compute a consistency-corrected fit from the moments of the nearest ``support_fraction``."""
    n_dims = len(min_stddevs)
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )
    means = ", ".join(f"s{i} / weight" for i in range(n_dims))
    covariances = ", ".join(
        f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / weight) / weight"
        f" + {(i == j) * min_stddevs[i] ** 2}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    inverse = _invert_covariance(F.expr(f"array({covariances})"), n_dims)
    centre = F.expr(f"array({means}) AS centre")
    return moments.select("*", centre, F.inline(F.array(inverse))).drop(
        *_moment_names(n_dims)
    )


def _invert_covariance(matrix: Column, n_dims: int) -> Column:
    """Compute ``precision`` and ``log_det`` of a flattened covariance using the sweep operator."""

    def build_state(entries: Column, log_det: Column) -> Column:
        return F.struct(entries.alias("precision"), log_det.alias("log_det"))

    def sweep(acc: Column, k: Column) -> Column:
        entries = acc["precision"]
        pivot = entries[k * n_dims + k]

        def update_entry(entry: Column, idx: Column) -> Column:
            i, j = F.floor(idx / n_dims), idx % n_dims
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), entry / pivot)
                .otherwise(
                    entry - entries[i * n_dims + k] * entries[k * n_dims + j] / pivot
                )
            )

        return build_state(
            F.transform(entries, update_entry), acc["log_det"] + F.log(pivot)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)),
        build_state(matrix, F.lit(0.0)),
        sweep,
        lambda acc: build_state(
            F.transform(acc["precision"], lambda entry: -entry), acc["log_det"]
        ),
    )
