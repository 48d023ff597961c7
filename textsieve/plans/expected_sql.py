"""SQL that states the expected result of the jobs plain SQL can express.

Each ``sql/<query>.sql`` file is a DuckDB query over the tables registered as
views under their own names; the tests compare the Spark job with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
