"""Expressions for quartile buckets, RFM codes, scores, tiers and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value tiers in their display order, best first.
TIER_LEVELS = ("Gold", "Silver", "Bronze")


def ntile_of_rank(rank: Column, n: Column | int, buckets: int) -> Column:
    """The SQL ``ntile(buckets)`` bucket of a 1-based rank among ``n`` rows.

    Buckets hold ``n div buckets`` rows and the first ``n mod buckets`` of
    them hold one more, exactly as ``ntile`` deals rows out.
    """
    n = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n / buckets).cast("bigint")
    m = (n % buckets).cast("bigint")
    big = m * (q + 1)
    return (
        F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
        .otherwise(m + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("bigint")
    )


def rfm_code(r: Column, f: Column, m: Column, t: Column) -> Column:
    """Quartiles joined in R, F, M, T order, such as ``4231``; null as ``NA``."""
    return F.concat(*[F.coalesce(c.cast("string"), F.lit("NA")) for c in (r, f, m, t)])


def rfm_score(r: Column, f: Column, m: Column, t: Column) -> Column:
    """Sum of the four quartiles, 4 to 16; null when any quartile is null."""
    return (r + f + m + t).cast("bigint")


def tier_of_score(score: Column, gold_above: int = 12, silver_above: int = 8, bronze_above: int = 0) -> Column:
    """First match wins: above 12 Gold, above 8 Silver, above 0 Bronze, else null."""
    return (
        F.when(score > gold_above, F.lit("Gold"))
        .when(score > silver_above, F.lit("Silver"))
        .when(score > bronze_above, F.lit("Bronze"))
    )


def positive_log(x: Column) -> Column:
    """Natural log, null for zero, negative or null input."""
    return F.when(x > 0, F.log(x.cast("double")))


def level_order(c: Column, levels: Sequence[str], null_last: bool = True) -> Column:
    """1-based position of ``c`` among ``levels``; unlisted values after them."""
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, c)
    out = F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1))
    if null_last:
        out = F.when(c.isNull(), F.lit(len(levels) + 1)).otherwise(out)
    return out.cast("bigint")


def decimal_label(x: Column, digits: int = 2) -> Column:
    """``x`` rounded half to even and written as its shortest decimal.

    For example ``-0.74``, ``1.4``, ``-1`` and ``0``; null stays null.
    """
    s = F.bround(x, digits).cast(f"decimal(38,{digits})").cast("string")
    return F.regexp_replace(s, r"\.?0+$", "") if digits > 0 else s
