"""Reference SQL kept beside the code it checks.

Some queries have a plain SQL statement of what they return, written for
DuckDB over the input tables registered as views under their table names.
Each is a ``<query>.sql`` file in the package of the module that implements
the query; tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """All reference statements, keyed by query name."""
    out = {}
    for p in sorted(_ROOT.rglob("*.sql")):
        out[p.stem] = p.read_text()
    return out
