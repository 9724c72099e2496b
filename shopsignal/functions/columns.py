"""General-purpose column expressions."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap `value` so the optimizer cannot inline it into downstream filters.

    Spark pushes a filter below a projection by duplicating the projected expression, which parses every
    row twice. It does not push the filter through a generator, and this one yields exactly one row.
    """
    return F.explode(F.array(value))


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal in a single JVM call; `F.lit` would make one call per element."""
    return F.expr(f"array({', '.join(map(double_sql, values))})")


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Count the `edges` strictly below the column's value by binary search. `edges` must be sorted ascending."""

    def search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(`{column}` <= {double_sql(edges[mid])}, {search_sql(low, mid)}, {search_sql(mid + 1, high)})"

    return F.expr(search_sql(0, len(edges)))
