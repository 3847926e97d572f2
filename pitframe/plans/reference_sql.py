"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<query>.sql`` file beside the job modules computes the same rows as the
job of that name with its default parameters, over the landed tables registered
as views under their own names. The test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
