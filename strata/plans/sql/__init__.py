"""Reference SQL (DuckDB dialect) stating what the layer tables and reports hold.

``silver_layers.sql`` defines the layer tables as common table expressions
over the raw tables; each ``<query>.sql`` selects one report from them. Tests
run the SQL with DuckDB over the same raw tables and compare it with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "silver_layers")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name``: layer definitions, then its select."""
    layers = (_HERE / "silver_layers.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text().lstrip()
    if body[:4].upper() == "WITH":
        # The select has common table expressions of its own: extend the list.
        return f"WITH\n{layers},\n{body[4:]}"
    return f"WITH\n{layers}\n{body}"
