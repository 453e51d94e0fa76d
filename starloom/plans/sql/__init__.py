"""SQL statements stating what each job returns, over the raw tables as views.

Each ``<job>.sql`` file is plain SQL (DuckDB dialect) over views named like
the raw tables (``play_log``, ``song_records``, ...).  The test suite runs
them next to the Spark jobs and compares the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement for one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
