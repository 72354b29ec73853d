"""Helpers to prevent Spark from re-evaluating an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter. Spark cannot do that with
    a generator, and this one yields exactly one row. Filters on other columns are still pushed
    down to the scan. Use the result as a top-level column, not nested in another expression.
    """
    return explode(array(expr))
