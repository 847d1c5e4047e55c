"""Compare a Spark result with rows from DuckDB as bags, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else float(f"{v:.9g}"))
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, bytes, dt.date)):
        return ("i", int(v))
    return ("v", v)


def _rows_equal(a, b, rel: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif _norm(x) != _norm(y):
            return False
    return True


def _key(row):
    return tuple(_norm(v) if not isinstance(v, float) else ("f",) for v in row)


def same_bag(spark_rows, duck_rows, rel: float = 1e-9) -> str | None:
    """None when the two bags agree, else a short description of the difference."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    left: dict = {}
    for r in spark_rows:
        left.setdefault(_key(r), []).append(tuple(r))
    right: dict = {}
    for r in duck_rows:
        right.setdefault(_key(r), []).append(tuple(r))
    if Counter({k: len(v) for k, v in left.items()}) != Counter({k: len(v) for k, v in right.items()}):
        missing = [k for k in right if len(left.get(k, [])) != len(right[k])][:3]
        return f"rows differ, e.g. {missing}"
    for k, rows in left.items():
        a = sorted(rows, key=lambda r: [(-math.inf if v is None else v) if isinstance(v, float) or v is None else 0 for v in r])
        b = sorted(right[k], key=lambda r: [(-math.inf if v is None else v) if isinstance(v, float) or v is None else 0 for v in r])
        for x, y in zip(a, b):
            if not _rows_equal(x, y, rel):
                return f"values differ: {x} vs {y}"
    return None
