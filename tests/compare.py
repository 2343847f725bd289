"""Result comparison between a Spark DataFrame and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = (
    "airing_log", "attribution", "legacy_log", "visit_log", "registrations", "subscriptions",
    "net_sales", "promotions", "products", "reportable_skus", "program_groups", "countries",
)


def duck_connection(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, Decimal):
        return (3, f"{v.normalize():f}" if v == v else "nan")
    if isinstance(v, int):
        return (3, f"{Decimal(v).normalize():f}")
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def normalised_rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Return (ok, message).  Column names must match; rows compare as multisets."""
    rel = con.sql(sql)
    d_cols = [c.lower() for c in rel.columns]
    s_cols = [c.lower() for c in spark_df.columns]
    if d_cols != s_cols:
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_rows = rel.fetchall()
    if ordered:
        s_seq = [tuple(_norm(v) for v in r) for r in s_rows]
        d_seq = [tuple(_norm(v) for v in r) for r in d_rows]
        if s_seq != d_seq:
            return False, "order or values differ"
    a, b = normalised_rows(s_rows), normalised_rows(d_rows)
    if a != b:
        only_s = [r for r in a if r not in b][:3]
        only_d = [r for r in b if r not in a][:3]
        return False, f"rows differ: spark={len(a)} duckdb={len(b)}; spark-only={only_s}; duckdb-only={only_d}"
    return True, f"{len(a)} rows"
