"""Seeded random draws that do not depend on partitioning.

A draw is the first 13 hex digits of md5("seed:purpose:key") divided by 2^52, a uniform number in [0, 1).
Unlike rand(seed) it gives the same value for a row however the table is partitioned or recomputed, so a
lost executor recomputes the same choice. Each purpose (split, folds, each sampler) uses its own name so
its choices are independent of the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def uniform_draw(seed: int | Column, purpose: str, *keys: Column | str) -> Column:
    """Uniform number in [0, 1) determined by the seed (a number or a column of them), the purpose and the row's keys."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    start = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws(":", start, F.lit(purpose), *[p.cast("string") for p in parts])
    digest = F.md5(text)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_52)


def uniform_draw_sql(seed: int, purpose: str, key_sql: str) -> str:
    """The same draw as a DuckDB expression, for reference queries in tests."""
    return (f"((('0x' || substr(md5('{seed}:{purpose}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE"
            f" / 4503599627370496.0)")
