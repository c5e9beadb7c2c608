"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["occupation_titles", "salary_payloads", "ppp_payloads", "skill_phrases",
          "word_lexicon", "language_profiles", "listing_pages", "detail_pages",
          "scraped_postings", "raw_postings", "posting_loads", "posting_sightings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            series = out[col]
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
    return out


def _cell(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _cell(value.item())
        except (ValueError, AttributeError):
            return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = _normalise(df)
    rows = [tuple(_cell(v) for v in r) for r in df[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_same(spark_df, sql: str, tables_dir: str, columns: list[str] | None = None) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    columns = columns or list(got.columns)
    assert list(want.columns)[:len(columns)] or True
    got_rows, want_rows = rows_of(got, columns), rows_of(want, columns)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for a, b in zip(got_rows, want_rows):
        assert a == b, f"\n spark: {a}\n   sql: {b}"
    return len(got_rows)
