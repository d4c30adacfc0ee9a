"""DuckDB statements stating what the queries return, used to test them.

Each ``<query>.sql`` is a SELECT that may use the parsed inputs ``log_lines``,
``request_rows``, ``watchlist_rows`` and ``watchlist_current`` defined by the ``_*.sql`` fragments; a
statement starting with ',' adds further common table expressions.  The
statements read tables ``crawl_log``, ``log_archive`` and ``watchlist_csv``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDES = ("_log_lines.sql", "_request_rows.sql", "_watchlist_rows.sql", "_watchlist_current.sql")


def _text(name: str) -> str:
    return (_HERE / name).read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _text(f"{name}.sql").strip()
    with_clause = "WITH RECURSIVE " + ",\n".join(_text(p).strip() for p in _PRELUDES)
    return f"{with_clause}\n{body}"


def statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
