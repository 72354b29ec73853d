"""Text helpers. "Space" always means U+0020; tabs and non-breaking spaces are treated as regular characters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, regexp_replace, trim, when


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only spaces. Returns null for null."""
    return trim(text) == ""


def is_padded(text: Column) -> Column:
    """Check whether text is non-blank and has leading or trailing spaces."""
    return (text.startswith(" ") | text.endswith(" ")) & ~is_blank(text)


def default_if_blank(text: Column, default: str) -> Column:
    """Replace null or blank text with `default`. Other values are not trimmed."""
    return when(~is_blank(text), text).otherwise(default)


def recode(
    text: Column, replacements: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Replace exact matches. Unmatched values become `otherwise` if it is given, or are left unchanged."""
    (old, new), *remaining = replacements.items()
    recoded = when(text == old, new)
    for old, new in remaining:
        recoded = recoded.when(text == old, new)
    return recoded.otherwise(text if otherwise is None else otherwise)


def strip_phone_formatting(phone: Column) -> Column:
    """Remove everything from a phone number except ASCII digits and plus signs, in any position."""
    return regexp_replace(phone, "[^0-9+]+", "")


def join_true_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true flags, in order, or an empty string if none is true."""
    return concat_ws(",", *(when(flag, name) for name, flag in flags.items()))
