"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er in on é ñ".split()
# Column names that the operators use internally.
_CONFLICTING_NAMES = """
    bits block bucket bytes copies digest document draw held_out hits host index kept key lane n n_words node
    original owner path payload piece position positions row schedule secrets shard size slot source_key split
    start target window words
""".split()


def generate_text(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def odd_rows() -> list[tuple]:
    """Return edge cases: nulls in every column, blank and very long texts, duplicate rows, and one ID with two texts."""
    duplicate_row = (9005, generate_text(60, "repeated"), "a")
    return [
        (9001, None, "a"),
        (9002, "", "b"),
        (9003, " \t\r\n\x0b ", None),
        (9004, generate_text(30_000, "long"), "b"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text(70, "same id"), "a"),
        (None, generate_text(50, "no id"), None),
        (None, None, None),
        (9006, "Ünï cödé 😀 KK " + generate_text(20, "unicode"), "ü"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("extra") for name in _CONFLICTING_NAMES}
        | {"a.map": create_map(lit(1), lit(2))}
    )


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
