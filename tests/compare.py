"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "temperature_readings",
    "precipitation_readings",
    "station_catalog",
    "region_members",
    "forecast_targets",
    "landing_lines",
)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return ("v", v)


def _key(row):
    """Sort key that orders rows of one result consistently on both engines:
    NULLs first, floats rounded to six decimals, NaN last."""
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append((1, round(n[1], 6)))
        elif n[0] == "nan":
            out.append((3,))
        elif n[0] == "v" and v is None:
            out.append((0,))
        else:
            out.append((2, n[1]))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    if na[0] == "f" and nb[0] == "v" and isinstance(nb[1], int):
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    if nb[0] == "f" and na[0] == "v" and isinstance(na[1], int):
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    return na == nb


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats within ``rel``), else a message."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel, rel) for x, y in zip(a, b)):
            return f"first difference: {a} != {b}"
    return None


def same_order(got: list[tuple], want: list[tuple], n_keys: int) -> bool:
    """True when the first ``n_keys`` columns appear in the same order."""
    return [_key(r[:n_keys]) for r in got] == [_key(r[:n_keys]) for r in want]


def duckdb_frame(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(df):
    """Timestamps as naive UTC and dates as ISO text, the same on both engines."""
    import pandas as pd

    for c in df.columns:
        col = df[c]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            df[c] = col.dt.tz_convert("UTC").dt.tz_localize(None).astype(str)
        elif col.dtype.kind == "M":
            df[c] = col.astype(str)
        elif col.dtype == object and len(col) and isinstance(col.dropna().iloc[0] if col.notna().any() else None, dt.date):
            df[c] = col.map(lambda v: None if v is None else v.isoformat())
    return df


def diff_frames(got, want, rel: float = 1e-7) -> str | None:
    """Like :func:`diff_rows` for large results, on pandas frames with the same columns."""
    import numpy as np

    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    got, want = _plain(got.copy()), _plain(want.copy())
    want.columns = got.columns
    keys = []
    for c in got.columns:
        if got[c].dtype.kind == "f":
            keys.append(f"_k_{c}")
            got[f"_k_{c}"] = got[c].round(6)
            want[f"_k_{c}"] = want[c].astype(float).round(6)
        else:
            got[c] = got[c].astype(str)
            want[c] = want[c].astype(str)
            keys.append(c)
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in [c for c in got.columns if not c.startswith("_k_")]:
        a, b = got[c].to_numpy(), want[c].to_numpy()
        if got[c].dtype.kind == "f":
            ok = np.isclose(a, b.astype(float), rtol=rel, atol=rel, equal_nan=True)
        else:
            ok = a == b
        if not ok.all():
            i = int(np.argmin(ok))
            return f"column {c} row {i}: {a[i]!r} != {b[i]!r}"
    return None
