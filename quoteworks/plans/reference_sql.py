"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file computes the same rows as the job of that name
over the landed tables registered as views under their table names.  The
test suite runs both and compares the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
