"""Result comparison helpers: Spark rows versus DuckDB rows, as multisets."""

from __future__ import annotations

import datetime as dt
import math

TABLES = ("statuses", "status_messages", "country_keywords", "tweet_store",
          "favorite_snapshot", "report_data", "vote_posts",
          "arrivals_1", "arrivals_2", "arrivals_3", "arrivals_4")


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return int(v)
    return v


def spark_rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(con, sql: str):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, ordered_cols: bool = True):
    a = spark_rows(df)
    b = duck_rows(con, sql)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"rows differ: spark {len(a)} vs duckdb {len(b)}\n"
                             f"only spark: {only_a}\nonly duckdb: {only_b}")
