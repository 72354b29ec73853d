"""Independent reference implementations of the jobs in DuckDB SQL, used by tests to verify job output.

The queries are in the `sql` directories next to the jobs, one file per result. They favor clarity
and correctness over performance. A query may select from another by name, or embed it as `${name}`
to run it against different input tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained query for `name` that needs only the input tables, registered as same-named views."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]}\n)"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: statement(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [cte for table in dependencies for cte in _resolve_dependencies(table)] + [
        name
    ]
