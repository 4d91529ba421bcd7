"""Result comparison of a Spark DataFrame with DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["comments", "mail_lines", "books", "interactions", "image_relations", "image_files", "vrd_names",
          "lexicon", "thesaurus", "person_names", "stop_words", "segment_dictionary"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple(repr(x) if isinstance(x, float) else (x is None, repr(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _strip_floats(row):
    return tuple((round(x, 5) if isinstance(x, float) else (tuple(_strip_floats(x)) if isinstance(x, tuple) else x))
                 for x in row)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, data_dir: str, sql: str, tol: float = 1e-9):
    """Rows of ``df`` equal the rows of ``sql`` as multisets (doubles within ``tol``)."""
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert len(got) == len(expected)
    key = lambda r: repr(_strip_floats(r))
    got.sort(key=key)
    expected.sort(key=key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e, tol)]
    assert not bad, bad[:3]
