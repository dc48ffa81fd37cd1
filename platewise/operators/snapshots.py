"""Current state from repeated full exports and repeated uploads.

Orders and order lines arrive as full snapshots of the operational tables,
each under a new export folder, so the newest export *is* the current table:
an order missing from it was deleted and a changed total is a correction.
Reading every export would count an order once per export.

The newest export is found from the distinct export paths (a narrow scan of
one dictionary-encoded column whose few distinct values reach the regex),
and only that one token comes back to the driver.  The rows are then
filtered with a literal predicate: ``contains('_<token>/')`` is pushed down
to Parquet, whose dictionary filter skips every row group of older exports,
and the exact token comparison runs on what is left.  Repeated rows are
exact copies, so one row per key is kept with ``dropDuplicates(key)``.  Most
keys occur once or twice, so the rows are dealt out by key first (see
:func:`by_key`): a task then holds the keys of one shuffle partition, not all
those of a file split.  The table stays partitioned by its key, so later joins
and aggregations on that key need no new shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.snapshots import export_token


def export_tokens(exports: DataFrame, path_col: str = "export_file") -> DataFrame:
    """Distinct export tokens (one row per export)."""
    paths = exports.select(path_col).distinct()
    return paths.select(export_token(F.col(path_col)).alias("token")).distinct()


def newest_tokens(exports: DataFrame, n: int = 1, path_col: str = "export_file") -> list[str]:
    """The ``n`` newest export tokens, newest first (fewer if there are fewer exports)."""
    rows = export_tokens(exports, path_col).orderBy(F.col("token").desc()).limit(n).collect()
    return [r["token"] for r in rows]


def in_export(token: str, path_col: str = "export_file") -> Column:
    """Rows of the export named by ``token`` (pushdown-friendly, then exact)."""
    path = F.col(path_col)
    return path.contains(f"_{token}/") & (export_token(path) == F.lit(token))


def newest_token(exports: DataFrame, path_col: str = "export_file") -> str | None:
    tokens = newest_tokens(exports, 1, path_col)
    return tokens[0] if tokens else None


def newest_export(exports: DataFrame, path_col: str = "export_file") -> DataFrame:
    """The rows of the newest export only, as stored (copies kept)."""
    token = newest_token(exports, path_col)
    if token is None:
        return exports.limit(0)
    if token == "":
        return exports.where(export_token(F.col(path_col)) == "")
    return exports.where(in_export(token, path_col))


def by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt out by key to ``spark.sql.shuffle.partitions`` partitions.

    Where nearly every key is its own, collapsing rows before a shuffle saves
    nothing and holds all keys of a split in memory.  The number is given, so
    Spark doesn't merge the partitions into fewer large ones.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def once_per_key(df: DataFrame, keys: Sequence[str], whole: bool = False) -> DataFrame:
    """One row per key, for inputs whose same-key rows are exact copies.

    By key, columns that nobody reads are skipped, but text columns that are
    read make Spark sort.  Say ``whole`` where all columns are read: equal rows
    are then collapsed by hash, without a sort.
    """
    dealt = by_key(df, keys)
    return dealt.distinct() if whole else dealt.dropDuplicates(list(keys))


def current_orders(food_orders: DataFrame, whole: bool = False) -> DataFrame:
    """Current orders: the newest export, one row per order id, values as stored."""
    rows = newest_export(food_orders).select(
        F.col("id").alias("order_id"), "order_date", "order_hour",
        "member_id", "restaurant_id", "total_order",
    )
    return once_per_key(rows, ["order_id"], whole)


def current_order_details(order_details: DataFrame) -> DataFrame:
    """Current order lines: the newest export, one row per line id."""
    rows = newest_export(order_details).select(F.col("id").alias("order_detail_id"), "order_id", "meal_id")
    return once_per_key(rows, ["order_detail_id"])


def current_members(members: DataFrame, whole: bool = False) -> DataFrame:
    """One row per member id of the uploaded member file."""
    rows = members.select(
        F.col("id").alias("member_id"), "first_name", "surname", "sex",
        "email", "city_id", "monthly_budget",
    )
    return once_per_key(rows, ["member_id"], whole)


MEMBER_TOTALS_KEY = ("member_id", "year", "month")


def current_member_totals(totals: DataFrame, whole: bool = False) -> DataFrame:
    """One row per (member_id, year, month) of the uploaded monthly totals."""
    return once_per_key(totals, MEMBER_TOTALS_KEY, whole)
