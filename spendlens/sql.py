"""Reference SQL kept beside the queries it states.

Some queries have a second statement of their result in portable SQL (run by
DuckDB over the same tables in tests).  Each lives in a ``<query>.sql`` file
in the package folder of the query's code.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}
