"""Reference SQL: DuckDB statements that state what some jobs return.

Each ``<job>.sql`` file lies beside the module that builds the job and reads
the raw tables as views named after them. Tests run them with DuckDB and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_FOLDERS = ("operators", "plans")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every reference statement shipped."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text(encoding="utf-8")
    return out
