"""DuckDB statements of what queries return, kept as .sql files beside the jobs.

Each statement runs over views named like the input tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql() -> dict[str, str]:
    folder = resources.files("quire.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
