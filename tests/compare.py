"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, pd.Timestamp):
        return int(x.value // 1000)
    if isinstance(x, (np.floating, float)):
        x = float(x)
        return int(x) if x.is_integer() and abs(x) < 2 ** 53 else x
    if isinstance(x, (np.integer, int)) and not isinstance(x, bool):
        return int(x)
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_cell(i) for i in x)
    return x


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples; timestamps as epoch microseconds, whole floats as ints."""
    out = []
    for row in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_cell(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v))
                               else v) for v in row))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())
