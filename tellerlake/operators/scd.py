"""Type 1 and Type 2 slowly changing dimensions (SCD) built from a change log.

A change is a row with key columns and a sequence column. Ties on key and sequence are broken by
taking the greatest row, comparing the remaining columns from left to right with nulls lowest.
Results are therefore independent of arrival order, batching and duplicate changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lag, lit, struct, when

START_AT_COLUMN = "__START_AT"
END = "__END_AT"
REPLACED_COLUMN = "replaced"
IS_STORED_COLUMN = "_stored"


def latest(changes: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the latest change per key (SCD Type 1), using partial aggregation before the shuffle."""
    return _get_max_row_per_key(changes, keys, _precedence(changes, keys, sequence_col))


def latest_per_view(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    views: Mapping[str, Column],
) -> DataFrame:
    """Compute `latest` for each named filter in `views` in a single shuffle. Adds the name as `view`."""
    row_struct = _precedence(changes, keys, sequence_col)
    latest_rows = changes.groupBy(*keys).agg(
        *(
            F.max(when(condition, row_struct)).alias(name)
            for name, condition in views.items()
        )
    )
    unpivoted = latest_rows.unpivot(list(keys), list(views), "view", "_winner").filter(
        isnotnull("_winner")
    )
    return unpivoted.select("view", *keys, "_winner.*").select("view", *changes.columns)


def union_stored_and_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the stored rows with the changes, flagging their origin in `IS_STORED_COLUMN`."""
    return stored.withColumn(IS_STORED_COLUMN, lit(True)).unionByName(
        changes.withColumn(IS_STORED_COLUMN, lit(False))
    )


def compute_upserts(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the SCD Type 1 inserts and updates, given the output of `union_stored_and_changes`.

    The `replaced` struct holds the non-key columns of the superseded row, or null for a new key.
    """
    changes = df.drop(IS_STORED_COLUMN)
    row_struct = _precedence(changes, keys, sequence_col)
    latest_and_stored = df.groupBy(*keys).agg(
        F.max(row_struct).alias("_winner"),
        F.max(when(col(IS_STORED_COLUMN), row_struct)).alias(REPLACED_COLUMN),
    )
    upserts = latest_and_stored.filter(~col("_winner").eqNullSafe(col(REPLACED_COLUMN)))
    return upserts.select(*keys, "_winner.*", REPLACED_COLUMN).select(
        *changes.columns, REPLACED_COLUMN
    )


def build_timeline(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per key and sequence value, with `__START_AT` set on rows that start a version.

    A row starts a version when a `tracked` column (by default, any) differs from the previous row.
    Unchanged rows are retained because a late-arriving change just before one can make it a new version.
    Changes are deduplicated first, so a key's window holds only one row per sequence value,
    regardless of how many input rows it has.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, sequence_col)]
    deduplicated = _get_max_row_per_key(
        changes, [*keys, sequence_col], struct(*value_cols)
    )
    sequence_window = Window.partitionBy(*keys).orderBy(sequence_col)
    tracked_values = struct(*(tracked or value_cols))
    is_new_version = ~tracked_values.eqNullSafe(
        lag(tracked_values).over(sequence_window)
    )
    with_start = deduplicated.withColumn(
        START_AT_COLUMN, when(is_new_version, col(sequence_col))
    )
    return with_start.withColumn(
        END, expr(f"lead({START_AT_COLUMN}) IGNORE NULLS").over(sequence_window)
    )


def extract_versions(timeline_df: DataFrame, sequence_col: str) -> DataFrame:
    """Return the rows from `build_timeline` that start a version, dropping the sequence column."""
    return timeline_df.filter(col(START_AT_COLUMN).isNotNull()).drop(sequence_col)


def history(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per version (SCD Type 2), valid from `__START_AT` (inclusive) to `__END_AT` (exclusive)."""
    return extract_versions(
        build_timeline(changes, keys, sequence_col, tracked), sequence_col
    )


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history_df.filter(col(END).isNull())


def _precedence(changes: DataFrame, keys: Sequence[str], sequence_col: str) -> Column:
    return struct(
        sequence_col,
        *(name for name in changes.columns if name not in (*keys, sequence_col)),
    )


def _get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], row_struct: Column
) -> DataFrame:
    max_rows = df.groupBy(*keys).agg(F.max(row_struct).alias("_winner"))
    return max_rows.select(*keys, "_winner.*").select(*df.columns)
