"""Small reports: top-k, record lookup, previews, load audits, export diffs.

Top-k cuts use a total order (measure, then every group column), so Spark
plans them as a per-partition top-k merged once (``TakeOrderedAndProject``)
and the chosen rows never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.measures import ranked
from platewise.functions.snapshots import export_token, token_instant
from platewise.operators.snapshots import export_tokens, in_export, newest_token, newest_tokens


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending (nulls last), ties by ``keys``."""
    return ranked(df, measure, keys).limit(k)


def most_exported_id(food_orders: DataFrame) -> DataFrame:
    """One-row frame: the order id with the most stored rows, ties to the smallest id."""
    counts = food_orders.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.orderBy(F.col("copies").desc(), F.col("id").asc()).limit(1).select("id")


def record_lookup(food_orders: DataFrame, order_id) -> DataFrame:
    """Every stored row of one order id across all exports, repeated rows included.

    ``order_id`` is a value or a one-row frame with an ``id`` column.  A value
    becomes a literal filter that Parquet pushes down (row groups whose id
    range excludes it are skipped); a frame such as :func:`most_exported_id`
    costs one aggregation over every export first.
    """
    columns = ["id", "order_date", "order_hour", "member_id", "restaurant_id",
               "total_order", "export_file"]
    if isinstance(order_id, DataFrame):
        wanted = F.col("id") == order_id.select("id").scalar()
    else:
        wanted = F.col("id") == F.lit(order_id).cast("bigint")
    return food_orders.where(wanted).select(*columns)


def preview(df: DataFrame, n: int = 5, by: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``by`` (all rows if fewer)."""
    return df.orderBy(F.col(by).asc_nulls_last()).limit(n)


def row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """tbl, row_count for each table; one row per table even when it is empty."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("tbl"), "row_count")
             for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORDER_VALUES = ("order_date", "order_hour", "member_id", "restaurant_id", "total_order")


def snapshot_changes(food_orders: DataFrame) -> DataFrame:
    """Orders inserted, deleted or updated between the two newest exports.

    The two newest export tokens come from the distinct export paths; both
    exports are reduced to one row per id and compared with a full outer
    join on the id (nulls compare equal).  Fewer than two exports: no rows.
    """
    tokens = newest_tokens(food_orders, 2)
    schema = "order_id bigint, change_type string, old_total decimal(18,2), new_total decimal(18,2)"
    if len(tokens) < 2:
        return food_orders.sparkSession.createDataFrame([], schema)
    newest, previous = tokens

    def side(instant, tag):
        rows = food_orders.where(in_export(instant)).drop("export_file").distinct()
        return rows.select(F.col("id").alias("order_id"), F.lit(True).alias(f"in_{tag}"),
                           *[F.col(c).alias(f"{tag}_{c}") for c in ORDER_VALUES])

    both = side(previous, "old").join(side(newest, "new"), "order_id", "full_outer")
    same = F.lit(True)
    for c in ORDER_VALUES:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("in_old").isNull(), "inserted")
              .when(F.col("in_new").isNull(), "deleted")
              .when(~same, "updated"))
    return (both.select("order_id", change.alias("change_type"),
                        F.col("old_total_order").alias("old_total"),
                        F.col("new_total_order").alias("new_total"))
            .where(F.col("change_type").isNotNull()))



def late_orders(food_orders: DataFrame) -> DataFrame:
    """Current orders first exported only after exports that should have held them.

    An export misses an order when its instant falls on or after the day
    after the order date and before the order's first export.  Per order,
    the first and last export and the current order date are one
    aggregation over every export (partial aggregation map-side).  The
    number of exports before an instant comes from one running count over
    the export instants merged with the day cutoffs in time order: a table
    with one row per export run and per distinct order date, bounded by the
    calendar rather than by the data.  No order is paired with any export.
    """
    token = export_token(F.col("export_file"))
    newest = newest_token(food_orders)
    if newest is None:
        schema = "order_id bigint, order_date date, first_exported_at timestamp_ntz, missed_exports int"
        return food_orders.sparkSession.createDataFrame([], schema)
    per_order = food_orders.groupBy("id").agg(
        F.min(token).alias("first_token"),
        F.max(token).alias("last_token"),
        F.max_by("order_date", token).alias("order_date"),
    ).where((F.col("last_token") == F.lit(newest)) & F.col("order_date").isNotNull())

    exports = export_tokens(food_orders).where(F.col("token") != "")
    marks = exports.select(token_instant(F.col("token")).alias("at"), F.lit(1).alias("is_export"),
                           F.col("token").alias("first_token"), F.lit(None).cast("date").alias("order_date"))
    cutoffs = per_order.select("order_date").distinct().select(
        F.date_add("order_date", 1).cast("timestamp_ntz").alias("at"), F.lit(0).alias("is_export"),
        F.lit(None).cast("string").alias("first_token"), "order_date")
    # At equal instants a cutoff sorts first, so it counts only earlier exports.
    timeline = Window.orderBy("at", "is_export").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = marks.unionByName(cutoffs).withColumn("exports_so_far", F.sum("is_export").over(timeline))
    before_first = counted.where(F.col("is_export") == 1).select(
        "first_token", (F.col("exports_so_far") - 1).alias("before_first"))
    before_cutoff = counted.where(F.col("is_export") == 0).select(
        "order_date", F.col("exports_so_far").alias("before_cutoff"))

    scored = per_order.join(before_first, "first_token").join(before_cutoff, "order_date")
    missed = F.greatest(F.col("before_first") - F.col("before_cutoff"), F.lit(0))
    return (scored.select(F.col("id").alias("order_id"), "order_date",
                          token_instant(F.col("first_token")).alias("first_exported_at"),
                          missed.cast("int").alias("missed_exports"))
            .where(F.col("missed_exports") > 0))
