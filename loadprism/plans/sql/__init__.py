"""Reference SQL (DuckDB dialect) stating what several reports return.

Each file reads the views ``task_usage``, ``job_events``, ``usage_lines`` and
``saved_centroid_lines`` and is used by the tests to cross-check the Spark
plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``{name}.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
