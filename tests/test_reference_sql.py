"""Each job against its reference SQL, run by DuckDB over the same tables."""

import datetime
import decimal
import os
from collections import Counter

import duckdb
import pytest

from cadastra.plans import jobs
from cadastra.plans.reference_sql import reference_queries

TABLES = ["estabelecimentos", "empresas", "cnaes", "municipios", "listagens", "arquivos"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, small, duck, name):
    df = getattr(jobs, name)(spark, small)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    expected = Counter(tuple(_norm(x) for x in r) for r in duck.execute(reference_queries()[name]).fetchall())
    assert got == expected
    assert len(df.columns) == len(duck.execute(reference_queries()[name]).description)
