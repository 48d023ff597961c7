"""Row selection on computed columns without recomputing them.

A ``Filter`` on a column computed by a projection is pushed below that
projection by the optimizer, with the column's expression copied into the
condition.  For the expensive text expressions of this library (regex
passes over whole books) that doubles the work and bloats generated code.
``keep_where`` selects rows through a generator instead, which the optimizer
does not rewrite, so each expression is evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, keep: list, generator: Column, names: list[str]) -> DataFrame:
    """``keep`` columns plus the elements of an array column, one row per element.

    The outer generator is used and its null row for an empty or null array
    is dropped afterwards: a plain generator makes the optimizer add a
    "non-empty array" filter below it, which evaluates the array expression
    (a regex over a whole text) a second time.
    """
    out = df.select(*keep, generator.alias(*names))
    return out.filter(F.col(names[0]).isNotNull())


def keep_where(df: DataFrame, cond: Column, columns: list[str] | None = None, beside: list[str] = ()) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, with ``columns`` (default all).

    The columns ``beside`` come first and do not pass through the generator: a
    later filter on them is applied before ``cond`` and what it needs are computed.
    """
    cols = [c for c in columns or df.columns if c not in beside]
    packed = F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))
    return df.select(*beside, F.inline(packed))
