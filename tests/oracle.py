"""Compare a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

from panelcast.plans.sql import reference_sql


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    import datetime as dt

    if v is None:
        return None
    if type(v) is float:
        return (round(v, 6) or 0.0) if v == v else "NaN"
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, np.integer)) and not isinstance(v, bool):
        return _norm_value(float(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        v = v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return v.replace(tzinfo=None)
        except TypeError:
            return v
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm_value(x) for x in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, name: str, data_dir: str, sql: str | None = None) -> None:
    """Assert equal columns, row count and rounded values (order-insensitive)."""
    left_cols = spark_df.columns
    left = [tuple(r) for r in spark_df.collect()]
    cur = duck(data_dir).execute(sql or reference_sql(name))
    right_cols = [d[0] for d in cur.description]
    right = cur.fetchall()
    assert left_cols == right_cols, (left_cols, right_cols)
    assert len(left) == len(right), f"{name}: spark {len(left)} rows, sql {len(right)} rows"
    lrows, rrows = _sorted(left), _sorted(right)
    bad = [(a, b) for a, b in zip(lrows, rrows) if a != b]
    assert not bad, f"{name}: {len(bad)} differing rows, first: {bad[:3]}"
