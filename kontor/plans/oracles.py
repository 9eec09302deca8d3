"""SQL statements of what some jobs compute, for checking them with another engine.

Each statement reads the tables as views under their own names and states a
job's result in plain SQL; only jobs whose result SQL can state are listed.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, one ``<job>.sql`` file each."""
    if not _SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
