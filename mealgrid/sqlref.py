"""Reference SQL kept beside the operators, used to cross-check them in DuckDB.

Each ``<name>.sql`` file states in plain SQL what the operator of the same name
returns with its default parameters, over tables registered under their own
names.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    for folder in sorted(_PACKAGE.glob("*/sql")):
        candidate = folder / f"{name}.sql"
        if candidate.exists():
            return candidate.read_text()
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for p in _PACKAGE.glob("*/sql/*.sql"))
