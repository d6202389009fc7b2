"""Comparison of Spark results with reference query results.

Values are normalised so that equal numbers compare equal whatever their
type (Decimal, float, numpy scalar), NaN and None are both missing, dates and
timestamps compare by ISO text, and arrays compare element-wise.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        if np.isnan(v):
            return None
        v = float(v)
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, digits)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) and v.tzinfo is None:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return norm(v.to_pydatetime(), digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return norm(v.item(), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def rows_of(pdf, digits: int = 6) -> list[tuple]:
    return [tuple(norm(x, digits) for x in row) for row in pdf.astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def same_rows(a_pdf, b_pdf, ordered: bool = False, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two pandas frames by position of columns; returns (ok, message)."""
    if list(a_pdf.columns) != list(b_pdf.columns):
        return False, f"columns differ: {list(a_pdf.columns)} vs {list(b_pdf.columns)}"
    a, b = rows_of(a_pdf, digits), rows_of(b_pdf, digits)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            if u == v:
                continue
            if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, int):
                if math.isclose(u, v, rel_tol=rel, abs_tol=10 ** (-digits)):
                    continue
            return False, f"row {i} column {a_pdf.columns[j]}: {x} vs {y}"
    return True, ""
