"""DuckDB reference SQL for the queries, kept beside the queries as .sql files.

Each file is a standalone query over the input tables registered as views
under their names.  A line ``-- include: NAME`` pastes ``NAME.sql`` (a common
table expression) in its place, so shared steps are written once.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


STREAMING_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "streaming")


def _sql_file(n: str) -> str:
    for folder in (SQL_DIR, STREAMING_DIR):
        path = os.path.join(folder, f"{n}.sql")
        if os.path.exists(path):
            return path
    raise FileNotFoundError(f"no reference SQL named {n}")


def load_sql(name: str) -> str:
    """The reference SQL of ``name`` with its includes expanded (each at most once).
    Queries live beside their code: in ``plans/sql`` or in ``streaming``."""
    seen: set[str] = set()

    def expand(n: str) -> str:
        with open(_sql_file(n), encoding="utf-8") as f:
            text = f.read()

        def sub(m: re.Match) -> str:
            inc = m.group(1)
            if inc in seen:
                return ""
            seen.add(inc)
            return expand(inc)

        return _INCLUDE.sub(sub, text)

    return expand(name)


def available() -> list[str]:
    """Names of the standalone reference queries (files that start a query)."""
    out = []
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                body = "\n".join(l for l in fh.read().splitlines() if not l.startswith("--")).strip()
            if body.upper().startswith(("WITH", "SELECT")):
                out.append(f[:-4])
    return out
