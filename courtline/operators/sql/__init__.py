"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file computes one query's result from the landed tables,
registered as views under their table names.  Tests run them next to the
DataFrame implementation and compare the two.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
