"""Exact quantiles of groups of any size."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import floor_div
from airshed.operators.joins import join_dimension, split_by_group_size
from airshed.operators.sequences import so_far
from airshed.workspace import written

# Maximum number of values in a group that one task sorts in memory.
VALUES_PER_TASK = 100_000

# The sketch's relative rank error is at most 1/_ACCURACY; the bracket around each quantile
# allows three times that error on each side.
_ACCURACY = 10_000
_QUANTILE_MARGIN = 3 / _ACCURACY


class Quantile(NamedTuple):
    """The first value whose cumulative share reaches ``percent``, or exceeds it if ``beyond``."""

    percent: int
    beyond: bool = False

    def rank(self, group_size: Column) -> Column:
        """Return the quantile's 1-based rank among ``group_size`` values in ascending order."""
        rank = floor_div(group_size * self.percent + (100 if self.beyond else 99), 100)
        return F.greatest(F.least(rank, group_size), F.lit(1))


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[Column] = (),
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group with the ``aggregates`` and named quantiles of ``value_col``.

    Keys and values must not be null. Groups known to be small are sorted; larger groups are
    never collected into a single task.
    """
    small_groups, large_groups = split_by_group_size(
        df.select(*keys, value_col), keys, values_per_task
    )
    result = _compute_quantiles_by_sorting(
        small_groups, keys, value_col, quantiles, aggregates
    )
    if large_groups is None:
        return result
    return result.unionByName(
        _compute_quantiles_by_bracketing(
            large_groups, keys, value_col, quantiles, aggregates
        )
    )


def _compute_quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[Column],
) -> DataFrame:
    group_size = F.size("_sorted").cast("long")
    quantile_columns = {
        name: F.element_at("_sorted", quantile.rank(group_size).cast("int"))
        for name, quantile in quantiles.items()
    }
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(*aggregates, F.sort_array(F.collect_list(value_col)).alias("_sorted"))
        .withColumns(quantile_columns)
        .drop("_sorted")
    )


def _compute_quantiles_by_bracketing(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Bracket each quantile with a sketch, then sort only the distinct values in the bracket.

    Values below a bracket are clamped to its lower bound, which keeps all ranks inside it exact.
    """
    percentile_bounds = [
        min(max(quantile.percent / 100 + margin, 0.0), 1.0)
        for quantile in quantiles.values()
        for margin in (-_QUANTILE_MARGIN, _QUANTILE_MARGIN)
    ]
    group_stats = written(
        df.groupBy(*keys).agg(
            *aggregates,
            F.count("*").alias("_size"),
            F.percentile_approx(value_col, percentile_bounds, _ACCURACY).alias(
                "_edges"
            ),
        )
    )
    brackets = F.array(
        *(
            F.struct(
                F.lit(name).alias("_name"),
                quantile.rank(F.col("_size")).alias("_rank"),
                F.col("_edges")[2 * i].alias("_low"),
                F.col("_edges")[2 * i + 1].alias("_high"),
            )
            for i, (name, quantile) in enumerate(quantiles.items())
        )
    )
    value_window = Window.partitionBy(*keys, "_name").orderBy(value_col)
    value_counts = df.groupBy(*keys, value_col).count()
    quantile_values = (
        join_dimension(
            value_counts,
            group_stats.select(*keys, brackets.alias("_brackets")),
            keys,
            [value_col],
            "inner",
        )
        .select(*keys, value_col, "count", F.inline("_brackets"))
        .filter(F.col(value_col) <= F.col("_high"))
        .groupBy(
            *keys, "_name", "_rank", F.greatest(value_col, "_low").alias(value_col)
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("_reached", F.sum("count").over(so_far(value_window)))
        .filter(F.col("_reached") >= F.col("_rank"))
        .groupBy(*keys)
        .pivot("_name", list(quantiles))
        .agg(F.min(value_col))
    )
    return group_stats.drop("_size", "_edges").join(quantile_values, list(keys))
