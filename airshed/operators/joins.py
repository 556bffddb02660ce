"""Equi-joins that handle data skew by salting hot keys.

The rows of a hot key are distributed across a number of salts proportional to its row count, and
only that key's rows are replicated on the other side. Salting also gives each side its own
shuffle, which adaptive query execution needs to split a partition that is still too large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.workspace import written

# In a lookup join each salt costs one replicated row, so there can be many more salts than tasks.
FACTS_PER_SALT = 2_000
TARGETS_PER_SALT = 256

# Caps the broadcast list of hot keys. Any other key holds at most 1 / MOST_SALTED_KEYS of the rows.
MOST_SALTED_KEYS = 10_000

# Using more salts than the cluster has cores adds no parallelism.
MOST_SALTS = 50_000

# Streaming rows cannot be counted in advance, so every key gets this many salts.
STREAM_SALTS = 16

# Salt count per key: a constant for all keys, or a table of ``_salts`` for each hot ``_key``.
Salts = int | DataFrame


def fits_broadcast(rows: DataFrame) -> bool:
    """Compare the planner's size for ``rows`` with ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_size)) <= limit


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    facts_per_salt: int = FACTS_PER_SALT,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension that has one row per join key.

    A dimension within the broadcast threshold is broadcast, which avoids shuffling the facts.
    Otherwise the fact keys are counted first, and hot keys are salted by hashing ``salt_by``. This
    reads the facts twice, so materialise them if they are expensive to compute. Also materialise a
    dimension that is itself a join, as the planner estimates its size as the product of both sides.

    If a table with the key of every fact is already available, pass it as ``fact_keys`` to count
    it instead. The counts affect only how the work is distributed, never the result.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    key_source = facts if fact_keys is None else fact_keys
    salts = (
        STREAM_SALTS
        if facts.isStreaming
        else _salts_needed(key_source, keys, facts_per_salt)
    )
    salted_facts = _assign_salt(facts, keys, salts, salt_by, "_salt")
    replicated_dimension = _replicate_across_salts(dimension, keys, salts, "_salt")
    # Without the hint, facts that are small only because they compress well would be broadcast.
    return salted_facts.join(
        replicated_dimension.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def sharded_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    targets_per_salt: int = TARGETS_PER_SALT,
    probes_per_salt: int | None = FACTS_PER_SALT,
) -> DataFrame:
    """Inner-join two tables that may both have many rows per key.

    A hot key is sharded on each side, and every pair of shards joins on its own salt combination.
    Both sides are read twice, so materialise expensive inputs. If the probe side cannot be skewed,
    set ``probes_per_salt`` to ``None`` to read it only once.
    """
    probe_salts = _salts_needed(probes, keys, probes_per_salt) if probes_per_salt else 1
    target_salts = _salts_needed(targets, keys, targets_per_salt)
    probes = _assign_salt(probes, keys, probe_salts, probes.columns, "_probe_salt")
    targets = _assign_salt(targets, keys, target_salts, targets.columns, "_target_salt")
    probes = _replicate_across_salts(probes, keys, target_salts, "_target_salt")
    targets = _replicate_across_salts(targets, keys, probe_salts, "_probe_salt")
    salt_columns = ("_probe_salt", "_target_salt")
    # A broadcast join would not shuffle the other side, so salting would have no effect.
    return probes.join(targets.hint("merge"), [*keys, *salt_columns]).drop(
        *salt_columns
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split groups of at most ``limit`` rows, which fit in one task, from larger groups, if any.

    Keys must not be null. ``rows`` is computed once, no matter how often the outputs are read.
    """
    rows = written(rows)
    hot_keys = written(
        rows.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)
    )
    if hot_keys.isEmpty():
        return rows, None
    # All rows in a group may be identical, so salt by their row index in the file.
    indexed = rows.withColumn("_row", F.col("_metadata.row_index"))
    return (
        join_dimension(indexed, hot_keys, keys, ["_row"], "left_anti").drop("_row"),
        join_dimension(indexed, hot_keys, keys, ["_row"], "left_semi").drop("_row"),
    )


def _salts_needed(rows: DataFrame, keys: Sequence[str], rows_per_salt: int) -> Salts:
    hot_keys = (
        rows.groupBy(F.struct(*keys).alias("_key"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MOST_SALTED_KEYS)
        .withColumn("_salts", F.least("_salts", F.lit(MOST_SALTS)))
    )
    arrow_table = hot_keys.toArrow()
    return (
        rows.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if len(arrow_table)
        else 1
    )


def _assign_salt(
    rows: DataFrame,
    keys: Sequence[str],
    salts: Salts,
    salt_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Assign each row one of its key's salts by hashing ``salt_by``."""
    salt = F.pmod(F.xxhash64(*salt_by), F.col("_salts"))
    return _with_salt_counts(rows, keys, salts).withColumn(name, salt).drop("_salts")


def _replicate_across_salts(
    rows: DataFrame, keys: Sequence[str], salts: Salts, name: str
) -> DataFrame:
    """Replicate each row once for each of its key's salts."""
    exploded_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))
    return (
        _with_salt_counts(rows, keys, salts)
        .withColumn(name, exploded_salts)
        .drop("_salts")
    )


def _with_salt_counts(rows: DataFrame, keys: Sequence[str], salts: Salts) -> DataFrame:
    if isinstance(salts, int):
        return rows.withColumn("_salts", F.lit(salts))
    # Struct comparison treats null fields as equal, so skewed null keys are salted too.
    joined = rows.join(F.broadcast(salts), F.struct(*keys) == F.col("_key"), "left")
    return joined.fillna(1, ["_salts"]).drop("_key")
