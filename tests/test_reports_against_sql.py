"""Every report that has a DuckDB statement beside it returns the same rows."""

import os

import duckdb
import pytest

from geotrace.plans import call_record_reports, movement_reports, web_log_reports
from tests.frames import duckdb_rows, same_rows, spark_rows

TABLES = ["movement", "web_logs", "log_lines", "call_records"]


def _pairs():
    out = []
    for module in (movement_reports, web_log_reports, call_record_reports):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))
    return out


def _con(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module")
def cons(data_root):
    return {name: _con(os.path.join(data_root, name)) for name in ("sf0.001", "sf0.01", "odd")}


def test_every_report_module_has_statements():
    assert len(_pairs()) >= 55


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_report_matches_sql(spark, data_root, cons, folder, fn, sql):
    cols, rows = spark_rows(fn(spark, os.path.join(data_root, folder)))
    expected = duckdb_rows(cons[folder], sql, cols)
    problem = same_rows(rows, expected)
    assert problem is None, problem
