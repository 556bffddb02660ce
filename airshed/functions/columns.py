"""General-purpose column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row. Use at the top level of a projection.

    Predicate pushdown inlines a projected expression into every filter on its result. Wrapping it
    in a generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expression))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(and_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def round_for_comparison(mean: ColumnOrName) -> Column:
    """Round a mean to six decimals so floating-point summation order cannot affect comparisons."""
    return F.round(mean, 6)


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    value = to_column(value)
    return F.when(
        value.isNotNull(), F.greatest(F.least(value, F.lit(upper)), F.lit(lower))
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)
