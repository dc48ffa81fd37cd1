"""Patterns in what is ordered: trends, overspending months and meals that go together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.measures import money_sum
from platewise.operators.snapshots import by_key


def _share(part: str, whole: Column) -> Column:
    return F.try_divide(F.col(part).cast("double"), whole.cast("double"))


def cuisine_trends(orders_enriched: DataFrame) -> DataFrame:
    """Orders, revenue, share of the month's revenue and change since the month before, per cuisine and month.

    The windows run over the aggregate, which has one row per cuisine and month.
    """
    monthly = orders_enriched.groupBy(F.trunc("order_date", "month").alias("order_month"), "restaurant_type").agg(
        F.count(F.lit(1)).alias("total_orders"), money_sum("total_order").alias("total_revenue"))
    of_month = F.sum("total_revenue").over(Window.partitionBy("order_month"))
    in_time = Window.partitionBy("restaurant_type").orderBy("order_month")
    follows = F.lag("order_month").over(in_time) == F.add_months("order_month", -1)
    change = F.when(follows, F.col("total_revenue") - F.lag("total_revenue").over(in_time))
    return monthly.select("order_month", "restaurant_type", "total_orders", "total_revenue",
                          _share("total_revenue", of_month).alias("revenue_share"),
                          change.cast("decimal(38,2)").alias("revenue_change"))


def overspend_by_cuisine(orders_enriched: DataFrame, budget_status: DataFrame) -> DataFrame:
    """What members order in months when they overspend, in their other months, and where that is unknown."""
    months = budget_status.select(F.col("member_id").alias("_member"), F.col("year").alias("_year"),
                                  F.col("month").alias("_month"), "is_overspending")
    same = [F.col("member_id") == F.col("_member"), F.year("order_date") == F.col("_year"),
            F.month("order_date") == F.col("_month")]
    groups = orders_enriched.join(months, same, "left").groupBy("is_overspending", "restaurant_type").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_distinct("member_id").alias("num_members"),
        money_sum("total_order").alias("total_revenue"))
    of_status = F.sum("total_revenue").over(Window.partitionBy("is_overspending"))
    return groups.withColumn("revenue_share", _share("total_revenue", of_status))


def meals_ordered_together(lines: DataFrame, meals: DataFrame, companions: int = 5) -> DataFrame:
    """For each meal, the meals most often found in the same order.

    Pairs are formed within single orders, which are small, and counted before
    they are ranked; each meal then has at most one row per other meal.  Orders
    are dealt out first, so that a task holds the pairs of its share of them only.
    """
    known = lines.join(meals.select(F.col("id").alias("meal_id")).distinct(), "meal_id", "left_semi")
    bought = by_key(known.where(F.col("order_id").isNotNull()).select("order_id", "meal_id").distinct(), ["order_id"])
    others = bought.withColumnRenamed("meal_id", "companion_id")
    # A pair is counted once, smaller id first, and then listed for both meals.
    counted = (bought.join(others, "order_id").where(F.col("meal_id") < F.col("companion_id"))
               .groupBy("meal_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    pairs = counted.select(F.inline(F.array(
        F.struct("meal_id", "companion_id", "orders_together"),
        F.struct(F.col("companion_id").alias("meal_id"), F.col("meal_id").alias("companion_id"), "orders_together"))))
    best_first = Window.partitionBy("meal_id").orderBy(F.col("orders_together").desc(), "companion_id")
    top = pairs.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= companions)
    orders = bought.groupBy("meal_id").agg(F.count(F.lit(1)).alias("orders"))
    return top.join(orders, "meal_id").select("meal_id", "position", "companion_id", "orders_together",
                                              _share("orders_together", F.col("orders")).alias("share"))
