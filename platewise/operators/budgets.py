"""Monthly spending of members against their budgets, from single orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.measures import over_budget

MONTH = ("member_id", "order_month")


def monthly_spending(orders: DataFrame, sign: int = 1) -> DataFrame:
    """Orders and expense per member and month, to be added up (or taken off, with ``sign`` -1).

    Orders without a member or date are left out.  ``priced`` counts the totals
    that aren't null, so that a sum of none can be told from zero.
    """
    known = orders.where(F.col("member_id").isNotNull() & F.col("order_date").isNotNull())
    expense = F.coalesce(F.sum("total_order"), F.lit(0)).cast("decimal(38,2)")
    return known.groupBy("member_id", F.trunc("order_date", "month").alias("order_month")).agg(
        (F.count(F.lit(1)) * sign).alias("order_count"), (F.count("total_order") * sign).alias("priced"),
        (expense * sign).cast("decimal(38,2)").alias("expense"))


def _with_expense(spending: DataFrame) -> DataFrame:
    return spending.select(*MONTH, "order_count",
                           F.when(F.col("priced") > 0, F.col("expense")).cast("decimal(38,2)").alias("total_expense"))


def _judged(months: DataFrame) -> DataFrame:
    return months.select(*MONTH, "order_count", "total_expense", "monthly_budget",
                         over_budget(F.col("total_expense"), F.col("monthly_budget")).alias("is_overspending"))


def budget_status(spending: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's months by the member's one budget.

    ``spending`` may hold several parts of a month (see ``monthly_spending``);
    months whose orders have all been taken off are left out.
    """
    months = spending.groupBy(*MONTH).agg(*[F.sum(c).alias(c) for c in ("order_count", "priced", "expense")])
    budgets = members.select("member_id", "monthly_budget")
    return _judged(_with_expense(months.where(F.col("order_count") > 0)).join(budgets, "member_id", "left"))


def historic_budget_status(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Each member's months by the budget that was in force when the month ended.

    ``states`` gives every state of each member from ``valid_from`` (null: from
    the start) to ``valid_to`` (null: still so).  Orders are added up before they
    meet the states, so a member with many orders is one row a month.
    """
    months = _with_expense(monthly_spending(orders)).withColumn(
        "month_end", F.add_months("order_month", 1).cast("timestamp_ntz"))
    budgets = states.select(F.col("member_id").alias("_member"), "monthly_budget", "valid_from", "valid_to")
    in_force = ((F.col("member_id") == F.col("_member"))
                & (F.col("valid_from").isNull() | (F.col("valid_from") < F.col("month_end")))
                & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("month_end"))))
    return _judged(months.join(budgets, in_force, "left"))
