"""Calendar helpers: lookback cut-offs and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cutoff_start(as_of: str, months: int) -> Column:
    """First day of the month ``months`` before ``as_of`` (a date)."""
    return F.trunc(F.add_months(F.lit(as_of).cast("date"), -months), "month")


def cutoff_pair(as_of: str, months: int) -> tuple[int, int]:
    """(year, month) of :func:`cutoff_start`, for predicates on split year/month columns."""
    import datetime as _dt

    d = _dt.date.fromisoformat(as_of[:10])
    total = d.year * 12 + (d.month - 1) - months
    return total // 12, total % 12 + 1


def period_at_least(year: Column, month: Column, cutoff: tuple[int, int]) -> Column:
    """``(year, month) >= cutoff`` as a predicate Parquet can push down."""
    y, m = cutoff
    return (year > y) | ((year == y) & (month >= m))


def label_to_triple(label: Column) -> Column:
    """Parse ``D/M/YYYY`` or ``M/YYYY`` into struct(year, month, day); anything else is (0, 0, 0)."""
    parts = F.split(label, "/")
    n = F.size(parts)
    p = [F.get(parts, i).try_cast("int") for i in range(3)]
    three = F.struct(p[2].alias("year"), p[1].alias("month"), p[0].alias("day"))
    two = F.struct(p[1].alias("year"), p[0].alias("month"), F.lit(0).alias("day"))
    zero = F.struct(F.lit(0).alias("year"), F.lit(0).alias("month"), F.lit(0).alias("day"))
    ok3 = (n == 3) & p[0].isNotNull() & p[1].isNotNull() & p[2].isNotNull()
    ok2 = (n == 2) & p[0].isNotNull() & p[1].isNotNull()
    return F.when(label.isNull(), zero).when(ok3, three).when(ok2, two).otherwise(zero)
