"""Reference SQL (DuckDB dialect) stating what several batch jobs return.

Each file is named for the job whose result it states and reads the raw
tables as views of the same names. Tests run them next to the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
