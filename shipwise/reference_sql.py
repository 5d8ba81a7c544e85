"""SQL statements that state what a query returns, kept beside each query's code.

Each `NAME.sql` file computes the result of the query NAME in plain SQL over
tables registered under their own names. The test suite runs them in DuckDB
and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str) -> str:
    """The SQL text that states the result of query `name`."""
    return _index()[name].read_text().rstrip().rstrip(";")


def names() -> list[str]:
    """Every query with a reference statement."""
    return sorted(_index())
