"""Load the reference ``.sql`` files, written in plain DuckDB SQL, used to validate and document job results.

A file may start with a dependency header such as ``-- with: pending_rows AS listings, cleaned_rows``. Each entry
names a SQL file or input table and becomes a common table expression (CTE), using the alias if one is given.

DuckDB evaluates some predicates on a bare column using Parquet statistics, which exclude NaN. The queries
therefore detect NaN with ``list_contains`` and check ``isfinite`` before applying a range predicate.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- with:"


def load_reference_sql(name: str) -> str:
    """Return ``NAME.sql`` with its dependencies inlined as CTEs. The query expects views named after the input tables."""
    sql_files = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

    def resolve_sql(stem: str) -> str:
        sql = sql_files[stem].read_text(encoding="utf-8")
        if not sql.startswith(_DEPENDENCY_PREFIX):
            return sql
        header, body = sql.split("\n", 1)
        ctes = []
        for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
            source, _, alias = dependency.strip().partition(" AS ")
            ctes.append(
                f"{alias or source} AS (\n{resolve_sql(source) if source in sql_files else f'FROM {source}'}\n)"
            )
        return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})"

    return resolve_sql(name)
