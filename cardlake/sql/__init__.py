"""Reference SQL for the named queries, one file per query.

Each file states, in plain SQL over the stored tables (``people``, ``cards``,
``txns``, ``new_people``, ``new_cards``, ``markers``), what its query returns.
The tests run these with DuckDB and compare the Spark results row for row.
Queries with approximate or generated output have no file.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
