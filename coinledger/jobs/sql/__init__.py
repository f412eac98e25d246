"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

The files are independent statements of each result, written differently from
the Spark plans (brute force where the Spark plan is clever), and the tests
compare each query with its file over the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
