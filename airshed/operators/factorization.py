"""Non-negative factorisation of a tall matrix with missing entries, by alternating least squares.

Each row is modelled as a non-negative combination of a few non-negative profiles. In each
iteration, every task solves for the weights of its own rows and accumulates the normal equations
for the profiles. Only these partial sums, a few dozen numbers, leave the executors. Spark ML's ALS
would instead shuffle all entries of a column to a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SWEEPS = 40
_RIDGE = 1e-6

# Extrapolate each update by this fraction of its step, which greatly speeds up convergence.
_MOMENTUM = 0.8


def fit_profiles(
    df: DataFrame,
    columns: Sequence[str],
    num_profiles: int,
    max_iter: int = 12,
    tolerance: float = 0.005,
) -> np.ndarray:
    """Fit ``num_profiles`` profiles over ``columns``, each summing to 1 unless it is unused.

    The columns should be non-negative and similarly scaled; null marks a missing entry. Fitting
    stops once an iteration's relative error reduction falls below ``tolerance``.
    """
    df = df.select(*columns)
    profiles = candidate = _init_profiles(df, num_profiles)
    previous_error = np.inf
    for _ in range(max_iter):
        error, grams, targets = _build_normal_equations(df, candidate)
        if error >= previous_error * (1 - tolerance):
            break
        updated = _normalize_profiles(_solve_nnls(grams, targets).T)
        candidate = _normalize_profiles(
            np.maximum(updated + _MOMENTUM * (updated - profiles), 0)
        )
        profiles, previous_error = updated, error
    return profiles


def estimate_profile_weights(columns: Sequence[str], profiles: np.ndarray) -> Column:
    """Return an array column of the non-negative profile weights that best fit each row."""

    @F.pandas_udf("array<double>")
    def solve(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(list(_solve_profile_weights(batch.to_numpy(float), profiles)))

    return solve(F.struct(*columns))


def _init_profiles(df: DataFrame, num_profiles: int) -> np.ndarray:
    """Pick the least correlated columns as seeds and build profiles from their positive correlations."""
    columns = df.columns
    covariances = df.agg(*(F.covar_pop(a, b) for a in columns for b in columns)).first()
    covariance = np.nan_to_num(np.array(covariances, dtype=float)).reshape(
        len(columns), -1
    )
    stddev = np.sqrt(np.diag(covariance)) + _RIDGE
    correlation = covariance / np.outer(stddev, stddev)
    seed_indices = [int(correlation.sum(axis=0).argmax())]
    while len(seed_indices) < num_profiles:
        similarity = correlation[seed_indices].max(axis=0) - np.diag(correlation)
        similarity[seed_indices] = np.inf
        seed_indices.append(int(similarity.argmin()))
    return _normalize_profiles(np.maximum(correlation[seed_indices], 0) + 0.01)


def _build_normal_equations(
    df: DataFrame, profiles: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the squared error of ``profiles`` and the per-column normal equations to update them."""
    num_profiles, num_columns = profiles.shape

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = batch.to_numpy(float)
            profile_weights = _solve_profile_weights(matrix, profiles)
            values = np.nan_to_num(matrix)
            # Errors grow with magnitude, so downweight rows with large values.
            loss_weights = ~np.isnan(matrix) / (
                1 + (values**2).mean(axis=1, keepdims=True)
            )
            error = (loss_weights * (values - profile_weights @ profiles) ** 2).sum()
            grams = np.einsum(
                "rc,ra,rb->cab", loss_weights, profile_weights, profile_weights
            )
            sums = np.concatenate(
                [
                    [error],
                    grams.ravel(),
                    ((loss_weights * values).T @ profile_weights).ravel(),
                ]
            )
            yield pd.DataFrame({"at": np.arange(len(sums)), "part": sums})

    totals = np.zeros(1 + num_columns * num_profiles * (num_profiles + 1))
    partial_sums = df.mapInPandas(compute_partial_sums, "at BIGINT, part DOUBLE")
    for idx, total in partial_sums.groupBy("at").sum("part").collect():
        totals[idx] = total
    grams, targets = np.split(totals[1:], [num_columns * num_profiles * num_profiles])
    return (
        totals[0],
        grams.reshape(num_columns, num_profiles, num_profiles),
        targets.reshape(num_columns, num_profiles),
    )


def _solve_profile_weights(matrix: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    grams = np.einsum("rc,ac,bc->rab", ~np.isnan(matrix), profiles, profiles)
    return _solve_nnls(grams, np.nan_to_num(matrix) @ profiles.T)


def _solve_nnls(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve a batch of small non-negative least-squares problems by coordinate descent."""
    solution = np.zeros_like(targets)
    for _ in range(_SWEEPS):
        for idx in range(targets.shape[1]):
            residual = targets[:, idx] - (grams[:, idx] * solution).sum(axis=1)
            step = residual / (grams[:, idx, idx] + _RIDGE)
            solution[:, idx] = np.maximum(solution[:, idx] + step, 0)
    return solution


def _normalize_profiles(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(profiles.sum(axis=1, keepdims=True), _RIDGE)
