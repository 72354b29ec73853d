"""Email validation: a standalone format check and the pattern used by the customer quality rules."""

from __future__ import annotations

from pyspark.sql import Column

# WELL_FORMED_PATTERN requires a literal dot in the domain and allows "+" and "%" in the local part.
# In VALIDATION_PATTERN the unescaped dots match any character, so the domain does not need a dot.
WELL_FORMED_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
VALIDATION_PATTERN = (
    r"^[a-zA-Z0-9][a-zA-Z0-9._-]*@[a-zA-Z0-9-]+(.[a-zA-Z0-9-]+)*.[a-zA-Z]{2,}$"
)

# VALIDATION_PATTERN backtracks exponentially on a long malformed domain. This accepts the same addresses
# in linear time: the domain starts with a label character ([a-zA-Z0-9-]), never has two consecutive
# non-label characters, and ends with a label character, any character and two or three letters.
LINEAR_VALIDATION_PATTERN = r"(?s)^[a-zA-Z0-9][a-zA-Z0-9._-]*+@(?=[a-zA-Z0-9-])(?!.*[^a-zA-Z0-9-]{2}).*[a-zA-Z0-9-].[a-zA-Z]{2,3}\z"


def is_well_formed(email: Column) -> Column:
    """Check whether an email address matches `WELL_FORMED_PATTERN`. Returns false for null."""
    # "$" alone would also match before a trailing newline.
    return email.rlike(WELL_FORMED_PATTERN + r"\z").eqNullSafe(True)
