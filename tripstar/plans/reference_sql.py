"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file is one query over the input tables registered
as views under their own names (trip_records, landed_lines, zone_lookup);
``sql/star_schema.sql`` holds the calendar, fact and code-dimension CTEs the
queries share.  Tests run these with DuckDB and compare the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = "star_schema"


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _SHARED)


def reference_sql(name: str) -> str:
    """The full statement for ``name``: shared CTEs, then the query."""
    shared = (SQL_DIR / f"{_SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{shared}\n{body}"
