"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlake import sql_specs
from tellerlake.layers.customers import CUSTOMERS
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.plans.dashboard import FILTER_FIELDS
from tellerlake.sources.versioned import VersionedTable

_LINES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "exported_at": pa.timestamp("us", "UTC"),
        "line": pa.string(),
    }
)
INPUT_SCHEMAS = {
    "landing_customers": to_arrow_schema(CUSTOMERS.landing_schema),
    "landing_transactions": to_arrow_schema(TRANSACTIONS.landing_schema),
    "customer_csv": _LINES_SCHEMA,
    "transaction_csv": _LINES_SCHEMA,
    "dashboard_selections": pa.schema(
        {"selection_id": pa.int64(), **dict.fromkeys(FILTER_FIELDS, pa.string())}
    ),
}


def shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def customer(customer_id: int | None, exported: str = "2025-01-01", **changes) -> dict:
    """Build a valid customer landing row. The person and contact details are synthetic test data."""
    return {
        "customer_id": customer_id,
        "name": f"Person {customer_id}",
        "dob": date(1980, 5, 17),
        "gender": "F",
        "city": "Northby",
        "join_date": date(2020, 2, 3),
        "status": "Active",
        "email": f"person{customer_id}@post.example",
        "phone_number": f"+999 {customer_id or 0:09d}",
        "preferred_channel": "Online",
        "occupation": "Baker",
        "income_range": "Medium",
        "risk_segment": "Low",
        "file_id": 1,
        "exported_at": at(exported),
    } | changes


def transaction(
    txn_id: int | None,
    amount: float | None = -10.0,
    exported: str = "2025-06-02",
    **changes,
) -> dict:
    """Build a valid transaction landing row with synthetic test data."""
    return {
        "account_id": 100,
        "customer_id": 1,
        "account_type": "Checking",
        "balance": 500.0,
        "txn_id": txn_id,
        "txn_date": date(2025, 6, 1),
        "txn_type": "Credit" if (amount or 0) > 0 else "Debit",
        "txn_amount": amount,
        "txn_channel": "Online",
        "file_id": 1,
        "exported_at": at(exported),
    } | changes


def make_file_lines(file_id: int, exported: str, *lines: str) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "exported_at": at(exported),
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def to_csv_lines(rows: list[dict]) -> list[str]:
    """Serialize landing rows to CSV lines, starting with the header."""
    columns = [name for name in rows[0] if name not in ("file_id", "exported_at")]

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return [
        ",".join(columns),
        *(",".join(format_field(row[name]) for name in columns) for row in rows),
    ]


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each of the five input tables as a single Parquet file. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_input(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), INPUT_SCHEMAS[table_name]), part_path
    )
    return str(data_dir)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_nulls_first(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def planning_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Disable auto broadcast joins and AQE partition coalescing so small test tables are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    with planning_for_large_tables(df.sparkSession):
        partition_sizes = Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def stop_after_writing(table_name: str) -> Iterator[None]:
    """Inject a failure right after `table_name` is written, before its stream can checkpoint."""

    def inject_failure(write):
        def write_then_fail(table, *args, **kwargs):
            commit = write(table, *args, **kwargs)
            if table.path.endswith(table_name):
                raise RuntimeError("stopped by the test")
            return commit

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch:
        for method in ("append", "replace", "upsert"):
            patch.setattr(
                VersionedTable, method, inject_failure(getattr(VersionedTable, method))
            )
        yield


def run_sql_spec(data_dir: str, spec_name: str) -> pa.Table:
    """Run the named SQL spec in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql_specs.statement(spec_name)).to_arrow_table()


def assert_matches_spec(df: DataFrame, data_dir: str, spec_name: str) -> None:
    """Assert that `df` matches the SQL spec's result, which must be non-empty to avoid a vacuous pass."""
    expected = run_sql_spec(data_dir, spec_name)
    assert expected.num_rows > 0
    assert_same_rows(df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and tolerating floating-point rounding error."""
    actual, expected = _normalize_timestamps(actual), _normalize_timestamps(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            if pa.types.is_floating(actual[name].type):
                expected_values = pytest.approx(expected_values, rel=1e-13, abs=1e-10)
            assert actual[name].to_pylist() == expected_values, name


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
