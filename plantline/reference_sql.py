"""Reference SQL of the queries, for checking them against another engine.

Each query's SQL is a plain statement over the seven source tables, written
straight from what the query returns, without the plan shortcuts the Spark
code takes. It runs on DuckDB with the source tables registered as views
under their own names. A shared prelude defines the validated tables.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent / "sql"
PRELUDE = "validated_tables"


def with_prelude(body: str) -> str:
    """Put the validated-table definitions in front of a statement.

    ``body`` is either a final SELECT or further CTE definitions followed by
    one.
    """
    body = body.strip().rstrip(";")
    prelude = (_DIR / f"{PRELUDE}.sql").read_text().strip()
    joiner = "\n" if body[:6].upper() == "SELECT" else ",\n"
    return f"WITH {prelude}{joiner}{body}"


def reference_sql(name: str) -> str:
    """The SQL of query ``name``, prelude included."""
    return with_prelude((_DIR / f"{name}.sql").read_text())


def reference_queries() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != PRELUDE)
