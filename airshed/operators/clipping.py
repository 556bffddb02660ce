"""Sigma clipping: iteratively remove each group's outliers until convergence."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import join_dimension, split_by_group_size
from airshed.operators.quantiles import VALUES_PER_TASK
from airshed.workspace import written

# Margin added to the clipping threshold so that floating-point error does not remove values.
CLIP_TOLERANCE = 1e-9

_RESULT_SCHEMA = (
    "readings BIGINT, kept BIGINT, baseline DOUBLE, spread DOUBLE, rounds INT"
)


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    sigmas: float,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Clip each group's finite ``value`` at ``sigmas`` population standard deviations.

    Returns the input count (``readings``), the count (``kept``), mean (``baseline``) and standard
    deviation (``spread``) of the inliers, and the number of passes that removed values (``rounds``).
    Groups known to have low cardinality are clipped within one task; the rest need one aggregation
    per pass.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one deviation could remove every value."
        )
    value_counts = df.groupBy(*keys, "value").agg(F.count("*").alias("times"))
    small_groups, large_groups = split_by_group_size(
        value_counts, keys, values_per_task
    )
    result = _clip_in_tasks(small_groups, keys, sigmas)
    return (
        result
        if large_groups is None
        else result.unionByName(_clip_in_passes(large_groups, keys, sigmas))
    )


def _clip(values: np.ndarray, counts: np.ndarray, sigmas: float) -> tuple:
    n_readings, n_passes = counts.sum(), 0
    while True:
        n_inliers = counts.sum()
        mean = (values * counts).sum() / n_inliers
        deviations = np.abs(values - mean)
        stddev = (
            np.sqrt((deviations**2 * counts).sum() / n_inliers)
            if len(values) > 1
            else 0.0
        )
        is_inlier = deviations - sigmas * stddev <= CLIP_TOLERANCE
        if is_inlier.all():
            return n_readings, n_inliers, mean, stddev, n_passes
        values = values[is_inlier]
        counts = counts[is_inlier]
        n_passes = n_passes + 1


def _clip_in_tasks(
    value_counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    @F.pandas_udf(_RESULT_SCHEMA)
    def clip_groups(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_clip(*group, sigmas) for group in zip(values, counts)])

    return (
        value_counts.repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("value", "times")).alias("tally"))
        .select(*keys, clip_groups("tally.value", "tally.times").alias("clipped"))
        .select(*keys, "clipped.*")
    )


def _clip_in_passes(
    value_counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Clip large groups by narrowing their bounds each pass, as inliers always form an interval."""
    value, weight = F.col("value"), F.col("times")
    active_groups = written(
        value_counts.groupBy(*keys).agg(
            F.sum(weight).alias("readings"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (F.sum(value * weight) / F.sum(weight)).alias("centre"),
        )
    )
    # Compute moments around the previous mean for numerical stability.
    offset = value - F.col("centre")
    has_variance = F.col("lowest") < F.col("highest")
    variance = F.greatest(F.col("square") - F.col("shift") * F.col("shift"), F.lit(0.0))
    threshold = F.col("spread") * sigmas + CLIP_TOLERANCE
    has_converged = (F.col("low") == F.col("lowest")) & (
        F.col("high") == F.col("highest")
    )

    converged_dfs: list[DataFrame] = []
    while not active_groups.isEmpty():
        moments = written(
            join_dimension(value_counts, active_groups, keys, ["value"], "inner")
            .where(value.between(F.col("low"), F.col("high")))
            .groupBy(*keys, "readings", "centre")
            .agg(
                F.sum(weight).alias("kept"),
                (F.sum(offset * weight) / F.sum(weight)).alias("shift"),
                (F.sum(offset * offset * weight) / F.sum(weight)).alias("square"),
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
            )
            .withColumn("baseline", F.col("centre") + F.col("shift"))
            .withColumn("spread", F.when(has_variance, F.sqrt(variance)).otherwise(0.0))
            .withColumn("low", F.greatest("lowest", F.col("baseline") - threshold))
            .withColumn("high", F.least("highest", F.col("baseline") + threshold))
        )
        n_passes = F.lit(len(converged_dfs)).alias("rounds")
        converged_dfs.append(
            moments.where(has_converged).select(
                *keys, "readings", "kept", "baseline", "spread", n_passes
            )
        )
        active_groups = moments.where(~has_converged).select(
            *keys, "readings", "low", "high", F.col("baseline").alias("centre")
        )
    return reduce(DataFrame.unionByName, converged_dfs)
