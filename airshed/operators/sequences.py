"""Operators on ordered rows that avoid putting a key's entire history in one task.

Rows are bucketed by time. A first pass runs within each key and bucket, and resolves all rows
except those at the bucket boundaries. A second pass orders only the boundary rows, whose count
depends on the time span rather than on how often a sensor reports.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.times import HOUR, add_duration, to_bucket_index
from airshed.operators.joins import join_dimension
from airshed.workspace import materialize

TIME_BUCKET_SIZE = HOUR


def get_boundary_partition_key(is_boundary: Column) -> Column:
    """Return the second pass's partition key: null to group boundary rows, otherwise the bucket."""
    return F.when(~is_boundary, F.col("_slice"))


def get_preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the cumulative window frame, up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal ``value_cols`` (gaps and islands).

    ``order_cols`` must start with the timestamp. Each run has ``first_ts``, ``last_ts``,
    ``length`` and ``turn``, a tiebreaker for runs that start at the same timestamp.

    There may be as many runs as rows, and grouping by run would hold them all in a hash table.
    Instead, each run's start values are forward-filled and only its last row is kept.
    """
    time_col = order_cols[0]
    value = F.struct(*value_cols)

    def value_differs(window: WindowSpec, offset: int) -> Column:
        return ~value.eqNullSafe(F.lead(value, offset).over(window))

    def fill_from_run_start(column: Column, window: WindowSpec) -> Column:
        return F.last(F.when(F.col("_starts"), column), ignorenulls=True).over(
            so_far(window)
        )

    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    running_count = F.col("_seen")
    partial_runs = (
        df.withColumn("_slice", to_bucket_index(time_col, TIME_BUCKET_SIZE))
        .withColumns(
            {
                "_starts": value_differs(bucket_window, -1),
                "_ends": value_differs(bucket_window, 1),
                "_last": F.lead(time_col).over(bucket_window).isNull(),
                "_seen": F.row_number().over(bucket_window),
            }
        )
        .withColumns(
            {
                "first_ts": fill_from_run_start(F.col(time_col), bucket_window),
                "turn": F.count_if("_starts").over(so_far(bucket_window)),
                "last_ts": F.col(time_col),
                "length": running_count
                - fill_from_run_start(running_count - 1, bucket_window),
            }
        )
        .filter("_ends")
    )

    boundary_window = Window.partitionBy(*keys, "_lane").orderBy("_slice", "turn")

    def is_run_boundary(offset: int) -> Column:
        """Detect a run boundary. Equal runs in one bucket are not adjacent, so they never merge."""
        return value_differs(boundary_window, offset) | (
            F.lead("_slice", offset).over(boundary_window) == F.col("_slice")
        )

    return (
        partial_runs.withColumn(
            "_lane", get_boundary_partition_key((F.col("turn") == 1) | F.col("_last"))
        )
        .withColumns(
            {
                "_starts": is_run_boundary(-1),
                "_ends": is_run_boundary(1),
                "_seen": F.sum("length").over(so_far(boundary_window)),
            }
        )
        .withColumns(
            {
                "first_ts": fill_from_run_start(F.col("first_ts"), boundary_window),
                "turn": fill_from_run_start(F.col("turn"), boundary_window),
                "length": running_count
                - fill_from_run_start(running_count - F.col("length"), boundary_window),
            }
        )
        .filter("_ends")
        .select(*keys, *value_cols, "first_ts", "turn", "last_ts", "length")
    )


def with_centred_window_values(
    df: DataFrame, keys: Sequence[str], time: str, value_col: str, half_width: int
) -> DataFrame:
    """Add ``surroundings``: the values of a row and of ``half_width`` rows on each side, in order.

    It is null where the window is incomplete. Values must not be null, and timestamps must be
    unique within a key.
    """

    def has_full_window(window: WindowSpec, offset: int) -> Column:
        preceding = F.lead(value_col, -offset).over(window)
        following = F.lead(value_col, offset).over(window)
        return preceding.isNotNull() & following.isNotNull()

    def collect_values(window: WindowSpec) -> Column:
        values = (
            F.lead(value_col, offset).over(window)
            for offset in range(-half_width, half_width + 1)
        )
        return F.when(has_full_window(window, half_width), F.array(*values))

    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(time)
    # Unresolved rows are within `half_width` of a boundary and need up to as many rows further in.
    is_boundary = ~has_full_window(bucket_window, 2 * half_width)
    return (
        df.withColumn("_slice", to_bucket_index(time, TIME_BUCKET_SIZE))
        .withColumns(
            {
                "surroundings": collect_values(bucket_window),
                "_lane": get_boundary_partition_key(is_boundary),
            }
        )
        .withColumn(
            "surroundings", F.coalesce("surroundings", collect_values(boundary_window))
        )
        .drop("_slice", "_lane")
    )


def with_row_number_and_next_ts(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``number``, the 1-based row number per key, and ``next_ts``, the next row's timestamp.

    ``order_cols`` must start with the timestamp. Keys must not be null.
    """
    time_col = order_cols[0]
    bucketed = materialize(
        df.withColumn("_slice", to_bucket_index(time_col, TIME_BUCKET_SIZE))
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    bucket_stats = (
        bucketed.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min(time_col).alias("_start"))
        .select(
            *keys,
            "_slice",
            F.coalesce(
                F.sum("_rows").over(get_preceding_frame(key_window)), F.lit(0)
            ).alias("_earlier"),
            F.lead("_start").over(key_window).alias("_next"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    return bucketed.join(bucket_stats, [*keys, "_slice"]).select(
        *df.columns,
        (F.col("_earlier") + F.row_number().over(bucket_window)).alias("number"),
        F.coalesce(F.lead(time_col).over(bucket_window), "_next").alias("next_ts"),
    )


def with_global_row_number(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a 1-based global row number by a unique column, sorting range partitions in parallel.

    Range boundaries come from a random sample, so the partitions are checkpointed before use.
    """
    partitioned = materialize(
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # One row per partition, so this is small enough to sort globally and broadcast.
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last")
    )
    last_row_number = F.sum("_rows").over(so_far(Window.orderBy("_range")))
    offsets = partition_stats.select(
        "_range", (last_row_number - F.col("_last")).alias("_shift")
    )
    row_number = F.col("_id") + F.col("_shift")
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def compute_preceding_max(
    df: DataFrame, index_col: str, value_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Replace each of ``value_cols`` with its maximum over rows with a lower, unique ``index_col``.

    Rows are scanned in blocks of ``block_size`` indices; only one row per block is sorted globally.
    """
    blocks = materialize(
        df.withColumn("_block", F.floor(F.col(index_col) / block_size))
    )
    global_window = get_preceding_frame(Window.orderBy("_block"))
    preceding_maxima = (
        blocks.groupBy("_block")
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .select(
            "_block",
            *(F.max(name).over(global_window).alias(f"_{name}") for name in value_cols),
        )
    )
    block_window = get_preceding_frame(Window.partitionBy("_block").orderBy(index_col))
    return join_dimension(blocks, preceding_maxima, ["_block"], [index_col]).select(
        index_col,
        *(
            F.greatest(F.max(name).over(block_window), f"_{name}").alias(name)
            for name in value_cols
        ),
    )


def join_as_of(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    is_source: Column,
    taken: Mapping[str, str],
    tolerance: timedelta,
    prefer_lowest: str,
) -> DataFrame:
    """Match each non-source row to the latest source row with the same key (an as-of self-join).

    The source must be at or before the row and at most ``tolerance`` older; ties are broken by the
    lowest ``prefer_lowest``. ``taken`` maps output columns to source columns. The bucket size
    equals the tolerance, so a source can only match rows in its own bucket and the next.
    """
    bucket = to_bucket_index(time, tolerance)
    buckets = F.when(is_source, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(
        time, F.desc("_source"), F.desc(prefer_lowest)
    )

    def forward_fill(name: str) -> Column:
        return F.last(F.when(F.col("_source"), F.col(name)), ignorenulls=True).over(
            so_far(bucket_window)
        )

    within_tolerance = forward_fill(time) >= add_duration(time, -tolerance)
    return (
        df.withColumn("_source", is_source)
        .withColumn("_slice", F.explode(buckets))
        .withColumns(
            {
                output_col: F.when(within_tolerance, forward_fill(source_col))
                for output_col, source_col in taken.items()
            }
        )
        .filter(~F.col("_source"))
        .drop("_source", "_slice")
    )
