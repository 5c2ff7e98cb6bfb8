"""SQL formulations (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name over
views named after the input tables.  They exist to test the Spark plans
against an independent formulation; the jobs never run them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all bundled SQL files."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
