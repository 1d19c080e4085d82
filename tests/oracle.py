"""Run reference SQL in DuckDB over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["posts", "tracked_terms", "portal_pages", "count_files", "saved_totals", "board_lines",
          "song_ratings", "chart_entries", "feed_docs"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    return tuple((k, repr(x)) for k, x in row)


def same_rows(spark_rows, duck, rel=1e-9):
    """Assert the Spark rows and DuckDB rows hold the same multiset of values per column."""
    cols, drows = duck
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_rows]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), f"row count {len(srows)} != {len(drows)}"
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        for (ka, va), (kb, vb) in zip(a, b):
            if ka == "f" or kb == "f":
                if va is None or vb is None:
                    assert va is None and vb is None, (a, b)
                else:
                    assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert va == vb, (a, b)
