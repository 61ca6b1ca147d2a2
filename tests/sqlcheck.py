"""Compare a Spark job's rows with reference SQL run by DuckDB over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, base_dir: str, sql: str, key: list, rel_tol: float = 1e-9):
    cols, expected = duck(base_dir, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    ek = {tuple(_norm(r[k]) for k in key): r for r in expected}
    gk = {tuple(_norm(r[k]) for k in key): r for r in got}
    assert set(ek) == set(gk)
    for k, e in ek.items():
        g = gk[k]
        for c in cols:
            a, b = g[c], e[c]
            if isinstance(b, float) or isinstance(a, float):
                if a is None or b is None:
                    assert a is None and b is None, (k, c, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12), (k, c, a, b)
            elif isinstance(b, (list, tuple)):
                assert len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12)
                                                for x, y in zip(a, b)), (k, c, a, b)
            else:
                assert _norm(a) == _norm(b), (k, c, a, b)
