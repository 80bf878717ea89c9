"""Reference SQL for the reports whose result plain SQL can state exactly.

Each ``<name>.sql`` file computes, over the tables registered as views under
their own names, what the report of the same name in
:mod:`gradewise.plans.queries` returns.  The tests run them in DuckDB and
compare; they are a second, independent statement of each report.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
