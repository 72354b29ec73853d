"""Combine any number of conditions using SQL's three-valued logic."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true for empty input."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false for empty input."""
    return reduce(operator.or_, conditions, lit(False))
