"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` reads the ledger tables as views named after them and
computes the job's result by brute force. Tests run it next to the Spark job
and compare the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
