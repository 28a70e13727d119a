"""SQL stating the expected result of the analyses, one file per analysis named after it.

Each statement reads the raw tables registered under their own names and states in plain SQL what
the analysis returns; the tests run it on DuckDB and compare. ``expected_sql()`` maps analysis
names to their text.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
