"""Key, not-null and reference checks for the operational tables.

Parquet tables cannot enforce keys, so the checks return the violations as
DataFrames before data is loaded into a keyed database or published.  Every
check is an aggregation or an anti join; nothing is collected.  Keys are dealt
out before they are counted, as nearly all are distinct; references are counted
before the shuffle too, so a hot one is combined there.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.snapshots import by_key


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """table_name, key_value, row_count for key values that are null or repeated."""
    keys = by_key(df.select(F.col(key).alias("key_value")), ["key_value"])
    counts = keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table).alias("table_name"), "key_value", "row_count")


def primary_key_report(tables: Sequence[tuple[str, DataFrame]], key: str = "id") -> DataFrame:
    """Key violations of several tables in one result."""
    return _union(key_violations(df, name, key) for name, df in tables)


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, null_count (one scan of the table)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.unpivot([], list(columns), "column_name", "null_count")
    return stacked.select(F.lit(table).alias("table_name"), "column_name",
                          F.col("null_count").cast("bigint"))


def not_null_report(checks: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    return _union(null_counts(df, name, cols) for name, df, cols in checks)


def orphans(child: DataFrame, child_table: str, column: str,
            parent: DataFrame, key: str = "id") -> DataFrame:
    """child_table, child_column, missing_id, row_count for references without a parent.

    A null reference is allowed.  Child rows are counted per missing value
    before the anti join is built, so a hot reference adds one row, not many.
    """
    refs = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("missing_id")).agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(key).alias("missing_id")).where(F.col("missing_id").isNotNull())
    missing = refs.join(keys, "missing_id", "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                          "missing_id", "row_count")


def foreign_key_report(references: Sequence[tuple[str, DataFrame, str, DataFrame]]) -> DataFrame:
    """Orphans of several references: (child name, child, column, parent)."""
    return _union(orphans(child, name, column, parent) for name, child, column, parent in references)
