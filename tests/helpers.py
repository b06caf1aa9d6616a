"""Brute-force versions of the jobs and result comparison for tests."""

import glob
import math
import os
import struct

import duckdb
import pandas as pd


def uvarint(buf: bytes, pos: int, zigzag: bool):
    value, shift = 0, 0
    for _ in range(10):
        if pos >= len(buf):
            return None, None
        b = buf[pos]
        value |= (b & 127) << shift
        pos += 1
        shift += 7
        if b < 128:
            return ((value >> 1) ^ -(value & 1)) if zigzag else value, pos
    return None, None


def decode_ping(value: bytes | None):
    """Framed ping record -> (schema_id, driver, lat, lon, speed, text, heading) or None."""
    if value is None or len(value) < 5 or value[0] != 0:
        return None
    sid = int.from_bytes(value[1:5], "big")
    if sid not in (1, 2):
        return None
    driver, p = uvarint(value, 5, zigzag=True)
    if driver is None or not (-2**31 <= driver < 2**31) or p + 24 > len(value):
        return None
    lat, lon, speed = struct.unpack("<ddd", value[p:p + 24])
    n, p = uvarint(value, p + 24, zigzag=False)
    if n is None or p + n > len(value):
        return None
    text = value[p:p + n].decode("utf-8")
    p += n
    heading = None
    if sid == 2:
        if p + 8 > len(value):
            return None
        heading = struct.unpack("<d", value[p:p + 8])[0]
        p += 8
    if p != len(value):
        return None
    return sid, driver, lat, lon, speed, text, heading


def same(a, b, rel=1e-9) -> bool:
    def missing(x):
        if x is None or x is pd.NaT:
            return True
        if isinstance(x, float) and math.isnan(x):
            return True
        try:
            return not isinstance(x, (list, dict, bytes, bytearray, str)) and bool(pd.isna(x))
        except (TypeError, ValueError):
            return False
    if missing(a) or missing(b):
        return missing(a) and missing(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)))
        except (TypeError, ValueError):
            return False
    return a == b


def _normalise(df: pd.DataFrame) -> list[list]:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            if getattr(out[c].dt, "tz", None) is not None:
                out[c] = out[c].dt.tz_localize(None)
    rows = out.astype(object).where(out.notna(), None).values.tolist()
    return sorted(rows, key=lambda r: [str(x) for x in r])


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel=1e-9) -> None:
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    g, e = _normalise(got), _normalise(expected)
    bad = [(x, y) for x, y in zip(g, e) if not all(same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, bad[:3]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con
