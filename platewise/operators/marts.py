"""Warehouse marts: revenue reports over orders, spending reports over totals.

Revenue marts read the enriched current orders, which hold exactly one row
per order id, so the distinct order count is a plain count of ids: the plan
needs a single partial/final aggregation instead of the expand-and-two-shuffle
plan of a distinct aggregate.  Spending marts read the uploaded monthly
totals with exact repeated rows counted once.

Every mart sorts with a full tie-break (see :func:`ranked`); ``ordered=False``
returns the unsorted aggregate, which is what a job writes (sorting the
written files would only add a range shuffle; readers sort the small result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.measures import money_mean_double, money_sum, over_budget, ranked
from platewise.functions.timeofday import hour_of_day

RESTAURANT_GROUP = ("restaurant_name", "restaurant_type", "restaurant_city")
MEMBER_GROUP = ("member_id", "first_name", "surname", "city")

# Report order: (measure, tie-break keys, descending).
ORDER = {
    "revenue_by_restaurant": ("total_revenue", RESTAURANT_GROUP, True),
    "revenue_by_cuisine": ("total_revenue", ("restaurant_type",), True),
    "revenue_by_city": ("total_revenue", ("restaurant_city",), True),
    "revenue_by_hour": ("hour_of_day", (), False),
    "revenue_by_month": ("order_month", (), False),
    "revenue_by_meal_type": ("total_revenue", ("meal_type", "serve_type"), True),
    "top_spenders": ("lifetime_expense", MEMBER_GROUP, True),
    "overspend_risk_segments": ("months_overspent", (), False),
    "spending_by_city": ("total_expense", ("city",), True),
}


def order(df: DataFrame, report: str) -> DataFrame:
    """Sort a mart the way it is reported."""
    measure, keys, descending = ORDER[report]
    return ranked(df, measure, keys, descending)


def _order_measures(with_average: bool) -> list:
    measures = [
        F.count("order_id").alias("total_orders"),
        money_sum("total_order").alias("total_revenue"),
    ]
    if with_average:
        measures.append(money_mean_double("total_order").alias("avg_order_value"))
    return measures


def revenue_by_restaurant(orders_enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Orders, revenue and mean order value per restaurant name, cuisine and city."""
    out = orders_enriched.groupBy(*RESTAURANT_GROUP).agg(*_order_measures(True))
    return order(out, "revenue_by_restaurant") if ordered else out


def revenue_by_cuisine(orders_enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Orders, revenue and mean order value per cuisine."""
    out = orders_enriched.groupBy("restaurant_type").agg(*_order_measures(True))
    return order(out, "revenue_by_cuisine") if ordered else out


def revenue_by_city(orders_enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Orders and revenue per restaurant city."""
    out = orders_enriched.groupBy("restaurant_city").agg(*_order_measures(False))
    return order(out, "revenue_by_city") if ordered else out


def revenue_by_hour(orders: DataFrame, ordered: bool = True) -> DataFrame:
    """Orders and revenue per hour of day (``'09'``), from zero-padded times."""
    out = (orders.groupBy(hour_of_day(F.col("order_hour")).alias("hour_of_day"))
           .agg(*_order_measures(False)))
    return order(out, "revenue_by_hour") if ordered else out


def revenue_by_month(orders: DataFrame, ordered: bool = True) -> DataFrame:
    """Orders and revenue per calendar month (first day of the order date's month)."""
    out = (orders.groupBy(F.trunc("order_date", "month").alias("order_month"))
           .agg(*_order_measures(False)))
    return order(out, "revenue_by_month") if ordered else out


def revenue_by_meal_type(order_details_enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Lines, menu-price revenue and mean price per food category and course."""
    out = order_details_enriched.groupBy("meal_type", "serve_type").agg(
        F.count(F.lit(1)).alias("times_ordered"),
        money_sum("price").alias("total_revenue"),
        money_mean_double("price").alias("avg_price"),
    )
    return order(out, "revenue_by_meal_type") if ordered else out


def member_budget_status(totals: DataFrame) -> DataFrame:
    """Per member-month: overspent flag and share of budget used (percent, 1 decimal)."""
    expense, budget = F.col("total_expense"), F.col("monthly_budget")
    # A DECIMAL(3,0) hundred keeps 16 exact decimals in the quotient before rounding.
    pct = F.when(budget != 0, F.round(expense * F.lit(100).cast("decimal(3,0)") / budget, 1))
    return totals.select(
        "member_id", "first_name", "surname", "city", "year", "month", "order_count",
        "meals_count", "monthly_budget", "total_expense", "balance", "commission",
        over_budget(expense, budget).alias("is_overspending"),
        pct.cast("decimal(38,1)").alias("pct_of_budget_used"),
    )


def top_spenders(totals: DataFrame, ordered: bool = True) -> DataFrame:
    """Lifetime spending, mean budget and overspent months per member, name and city."""
    out = totals.groupBy(*MEMBER_GROUP).agg(
        money_sum("total_expense").alias("lifetime_expense"),
        money_mean_double("monthly_budget").alias("avg_monthly_budget"),
        F.count_if(F.col("total_expense") > F.col("monthly_budget")).alias("months_overspent"),
    )
    return order(out, "top_spenders") if ordered else out


def overspend_risk_segments(totals: DataFrame, ordered: bool = True) -> DataFrame:
    """How many members overspent in 0, 1, 2, ... months (any city or name)."""
    per_member = totals.groupBy("member_id").agg(
        F.count_if(F.col("total_expense") > F.col("monthly_budget")).alias("months_overspent"))
    out = per_member.groupBy("months_overspent").agg(F.count(F.lit(1)).alias("num_members"))
    return order(out, "overspend_risk_segments") if ordered else out


def spending_by_city(totals: DataFrame, ordered: bool = True) -> DataFrame:
    """Members, total expense and mean expense per member-month for each city text."""
    out = totals.groupBy("city").agg(
        F.count_distinct("member_id").alias("num_members"),
        money_sum("total_expense").alias("total_expense"),
        money_mean_double("total_expense").alias("avg_expense_per_member_month"),
    )
    return order(out, "spending_by_city") if ordered else out


def member_summary(members_enriched: DataFrame, totals: DataFrame) -> DataFrame:
    """Each member of either table with city and budget, and the months reported and overspent."""
    spent = totals.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("months_reported"), money_sum("total_expense").alias("lifetime_expense"),
        F.count_if(F.col("total_expense") > F.col("monthly_budget")).alias("months_overspent"))
    both = members_enriched.select("member_id", "first_name", "surname", "member_city", "monthly_budget").join(
        spent, "member_id", "full")
    return both.fillna(0, ["months_reported", "months_overspent"])
