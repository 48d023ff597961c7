"""Spark jobs against their expected-result SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from textsieve.plans import classifier, corpus, lengths, runs, sections
from textsieve.plans.expected_sql import expected_sql

MODULES = [corpus, lengths, runs, sections, classifier]
TABLES = ["corpus_files", "length_exports", "job_runs", "recorded_matrices", "section_classes"]


def job_for(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("name", sorted(expected_sql()))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, tables):
    data_dir = os.path.join(data_root, tables)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {tables} tables")
    cols, expected = duck(data_dir, expected_sql()[name])
    df = job_for(name)(spark, data_dir)
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(expected)
