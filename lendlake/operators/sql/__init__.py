"""Reference SQL of the queries, one file per query, written for DuckDB.

Each file states independently what its query returns over the same tables
(registered as views under their names) and is used to test the Spark plan.
Parameters are written ``$name`` and filled by :func:`reference_sql`; the name of
another query stands for its SQL, as a subquery.
"""

from __future__ import annotations

from importlib import resources
from string import Template


class _Values(dict):
    """Parameters by name; any other name is that of a query."""

    def __missing__(self, name: str) -> str:
        return f"({reference_sql(name, **self)})"


def reference_sql(name: str, **params) -> str:
    """The reference SQL of query ``name`` with its parameters filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return Template(text).substitute(_Values({k: str(v) for k, v in params.items()}))


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
