"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

The queries run over the smallest scale and over the odd tables (nulls,
repeated rows and repeated keys); the jobs, which write, over the smallest scale.
"""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import TABLES, assert_same_rows, data_root
from tillroll.plans import landing, reports, runs, warehouse

QUERY_MODULES = [landing, warehouse, reports]


def _pairs(modules):
    for module in modules:
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            sql_name = f"{name.upper()}_SQL"
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and hasattr(module, sql_name):
                yield module, name, sql_name


@pytest.fixture(scope="module")
def odd():
    folder = f"{data_root()}/odd"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("module,name,sql_name", [pytest.param(*p, id=p[1]) for p in _pairs(QUERY_MODULES + [runs])])
def test_query_matches_reference_sql(spark, duck, small_dir, module, name, sql_name):
    df = getattr(module, name)(spark, small_dir)
    assert_same_rows(df, duck, getattr(module, sql_name))


@pytest.mark.parametrize("module,name,sql_name", [pytest.param(*p, id=p[1]) for p in _pairs(QUERY_MODULES)])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, module, name, sql_name):
    folder, con = odd
    assert_same_rows(getattr(module, name)(spark, folder), con, getattr(module, sql_name))
