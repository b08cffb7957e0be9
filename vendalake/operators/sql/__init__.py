"""Reference SQL (DuckDB dialect) stating what queries return over the stored tables.

Each file computes one query over tables registered under their own names,
with the whole-table parameters of the warehouse runners. Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
