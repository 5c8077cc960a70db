"""Helpers that compare a Spark job with its reference SQL on DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

from tradeledger.sources.tables import INPUT_TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def compare_bags(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> list[str]:
    """Differences between two bags of rows; floats compare with tolerance."""
    a = Counter(tuple(_norm(v) for v in r) for r in left)
    b = Counter(tuple(_norm(v) for v in r) for r in right)
    if a == b:
        return []
    only_a = sorted((a - b).elements(), key=_key)
    only_b = sorted((b - a).elements(), key=_key)
    if len(only_a) == len(only_b):
        problems = []
        for x, y in zip(only_a, only_b):
            for u, w in zip(x, y):
                if isinstance(u, float) and isinstance(w, float):
                    if not math.isclose(u, w, rel_tol=rel, abs_tol=1e-9):
                        problems.append(f"{x} != {y}")
                        break
                elif u != w:
                    problems.append(f"{x} != {y}")
                    break
        if not problems:
            return []
        return problems[:10] + [f"... {len(problems)} differing rows"]
    return ([f"{len(only_a)} rows only in spark, {len(only_b)} only in sql"]
            + [f"spark: {r}" for r in only_a[:5]] + [f"sql: {r}" for r in only_b[:5]])
