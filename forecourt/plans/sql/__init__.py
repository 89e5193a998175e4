"""Expected results in plain SQL: what each exactly-defined job returns.

Each ``<query>.sql`` file states one job's result over the input tables
registered as views under their own names. It is written for a single-node SQL
engine and serves to check the Spark plans; the jobs never run it. Steps that
several files need are in ``shared/``, and stand in them as ``{<name>}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str, folder: Path = _HERE) -> str:
    text = (folder / f"{name}.sql").read_text()
    for part in (_HERE / "shared").glob("*.sql"):
        text = text.replace(f"{{{part.stem}}}", part.read_text().strip())
    return text
