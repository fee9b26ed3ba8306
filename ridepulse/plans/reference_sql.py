"""Reference SQL of the reports, for checking them with another engine.

Each ``sql/<name>.sql`` states what report ``name`` returns, in DuckDB's
dialect, over views named like the seven tables. Rounding uses integer
arithmetic so that the reference is exact too.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name``."""
    return resources.files("ridepulse.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    folder = resources.files("ridepulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
