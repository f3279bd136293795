"""Reference SQL for DuckDB that states what some jobs return, over the same
tables registered as views under their names. Used by the tests."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
