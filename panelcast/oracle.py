"""Reference SQL (DuckDB dialect) stating what some queries return, over the base tables
registered as views under their own names.  Tests compare the Spark jobs with it."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in resources.files("panelcast.operators").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
