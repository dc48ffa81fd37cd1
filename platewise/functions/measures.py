"""Aggregate measures and ordering shared by the marts and gold tables.

Money is DECIMAL, so sums are exact and do not depend on partitioning.
Means of money are the exact sum divided by the count; reports that show a
mean as DOUBLE convert the exact sum once and divide by the count, so the
value does not depend on how partial sums were split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def money_sum(c: str | Column) -> Column:
    """Exact sum of a DECIMAL(18,2) column as DECIMAL(38,2); null if no values."""
    return F.sum(c).cast("decimal(38,2)")


def money_sum_rounded(c: str | Column, scale: int = 2) -> Column:
    """Exact sum rounded half away from zero, as DECIMAL(38,scale)."""
    return F.round(F.sum(c), scale).cast(f"decimal(38,{scale})")


def money_mean_double(c: str | Column) -> Column:
    """Mean of non-null values as DOUBLE (exact sum converted once)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def money_mean_rounded(c: str | Column, scale: int = 2) -> Column:
    """Exact mean (sum / count in DECIMAL) rounded half away from zero."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.try_divide(F.sum(col), F.count(col)), scale).cast(f"decimal(38,{scale})")


def ratio_mean_rounded(part: str, whole: str, scale: int = 2) -> Column:
    """Mean of the rows' ratios in DECIMAL, rounded half away from zero; rows without a ratio don't count.

    Rounding to ten places first gives ratios that don't end, such as thirds,
    the value that their exact mean has.
    """
    ratio = F.try_divide(F.col(part), F.col(whole))
    mean = F.try_divide(F.sum(ratio), F.count(ratio))
    return F.round(F.round(mean, 10), scale).cast(f"decimal(38,{scale})")


def over_budget(expense: Column, budget: Column) -> Column:
    """True when both are present and the expense is strictly above the budget."""
    return F.coalesce(expense > budget, F.lit(False))


def ranked(df: DataFrame, measure: str, keys: Sequence[str], descending: bool = True) -> DataFrame:
    """Sort by a measure (nulls last), ties broken by the keys ascending, nulls last.

    Every sort in the reports names a full tie-break, so the order (and any
    top-k cut) does not depend on partitioning.
    """
    first = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return df.orderBy(first, *[F.col(k).asc_nulls_last() for k in keys])
