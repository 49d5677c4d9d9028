"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple, digits: int):
    return tuple(
        (0, "") if v is None else (1, round(v, digits)) if isinstance(v, float) else (1, v) for v in row
    )


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6, digits: int = 5) -> str | None:
    """None when both bags of rows agree (floats within tolerance), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=lambda r: _key(r, digits))
    rs = sorted(right, key=lambda r: _key(r, digits))
    for a, b in zip(ls, rs):
        for x, y in zip(a, b):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return f"row differs: {a} vs {b}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"row differs: {a} vs {b}"
            elif x != y:
                return f"row differs: {a} vs {b}"
    return None


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    cols = list(pdf.columns)
    return cols, rows_of(pdf, cols)


def duckdb_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    return rows_of(con.execute(sql).df(), columns)
