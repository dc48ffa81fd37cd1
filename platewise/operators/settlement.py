"""What each restaurant is owed per month, with corrections of months already settled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.snapshots import in_export, newest_tokens, once_per_key

KEY = ("restaurant_id", "order_month")


def billable_orders(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """The orders of the two newest exports with their commission rate and why they can't be settled.

    ``is_current`` tells the newest export's orders from those settled before;
    ``reason`` is null for an order that can be settled.  Copies of an order are
    still there.
    """
    tokens = newest_tokens(food_orders, 2)
    exports = [in_export(token) for token in tokens]
    rates = restaurants.select("id", F.col("income_persentage").alias("rate"), F.lit(True).alias("is_known"))
    chosen = food_orders.where(exports[0] | exports[-1]) if exports else food_orders.limit(0)
    reason = (F.when(F.col("order_date").isNull(), "no_date").when(F.col("total_order").isNull(), "no_total")
              .when(F.col("is_known").isNull(), "unknown_restaurant").when(F.col("rate").isNull(), "no_rate"))
    return chosen.join(rates.withColumnRenamed("id", "restaurant_id"), "restaurant_id", "left").select(
        F.col("id").alias("order_id"), (exports[0] if exports else F.lit(True)).alias("is_current"),
        "order_date", "restaurant_id", "total_order", "rate", reason.alias("reason"))


def set_aside(orders: DataFrame) -> DataFrame:
    """Current orders that can't be settled, each once, with the first reason."""
    found = orders.where(F.col("is_current") & F.col("reason").isNotNull())
    return found.select("order_id", "order_date", "restaurant_id", "total_order", "reason").distinct()


def settlements(orders: DataFrame) -> DataFrame:
    """Per restaurant and month: revenue, commission, payout, and what is due after earlier payouts.

    Earlier payouts are worked out from the export before at the same rates, so
    an order corrected or deleted since changes only the amount due.
    """
    once = once_per_key(orders.where(F.col("reason").isNull()), ["is_current", "order_id"])

    def revenue(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("total_order"))), F.lit(0)).cast("decimal(38,2)")

    def commission(side: Column) -> Column:
        exact = F.sum(F.when(side, F.col("total_order") * F.col("rate")))
        return F.coalesce(F.round(exact, 2), F.lit(0)).cast("decimal(38,2)")

    now, before = F.col("is_current"), ~F.col("is_current")
    months = once.groupBy("restaurant_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count_if(now).alias("total_orders"), revenue(now).alias("total_revenue"),
        commission(now).alias("total_commission"), revenue(before).alias("revenue_before"),
        commission(before).alias("commission_before"))
    payout, paid = F.col("total_revenue") - F.col("total_commission"), F.col("revenue_before") - F.col("commission_before")
    return months.select(*KEY, "total_orders", "total_revenue", "total_commission",
                         *[c.cast("decimal(38,2)").alias(name) for name, c in
                           (("payout", payout), ("paid_before", paid), ("amount_due", payout - paid))])
