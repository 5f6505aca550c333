"""Reference SQL (DuckDB dialect) for queries whose result can be stated in SQL over the raw
tables registered as views under their names. Loaded from the ``.sql`` files beside the jobs."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "plans"


def load(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def available() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


ALL = available()
