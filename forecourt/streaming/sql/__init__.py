"""Expected results of the stream queries in plain SQL; see ``forecourt.plans.sql``."""

from pathlib import Path

from forecourt.plans import sql

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return sql.load(name, _HERE)
