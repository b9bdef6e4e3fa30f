"""Row-multiset comparison of a Spark result with DuckDB rows, with a relative float tolerance."""

import datetime as dt
import math

import duckdb

TABLES = ["market_prices", "price_revisions", "ministry_prices", "county_locations", "target_counties", "forecast_dates"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(spark_df, con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    left = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:3]
