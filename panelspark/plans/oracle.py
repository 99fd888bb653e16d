"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<name>.sql`` file is a plain SQL statement over views named
after the tables; tests compare the Spark result with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def all_sql() -> dict[str, str]:
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql"):
            with open(os.path.join(SQL_DIR, fname), encoding="utf-8") as fh:
                out[fname[:-4]] = fh.read()
    return out
