"""Next month: how likely each member is to overspend, and what each restaurant will earn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.measures import over_budget


def overspend_forecast(totals: DataFrame) -> DataFrame:
    """Per member, the probability of overspending in the month after the newest one.

    It is the member's own share of overspent months, drawn towards the share of
    all months.  How strongly depends on how alike the months of one member are
    over all members (their intraclass correlation): if they are no more alike
    than those of different members, everyone gets the common share; if members
    always or never overspend, their own months decide.  ``totals`` has one row
    per member and month.
    """
    members = totals.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.count_if(over_budget(F.col("total_expense"), F.col("monthly_budget"))).cast("double").alias("over"),
        F.max(F.make_date("year", "month", F.lit(1))).alias("newest"))
    # Pairs of months of one member: how many there are, start with an overspent one, and are both overspent.
    found = members.agg(
        F.max("newest").alias("newest"), F.sum("n").alias("n"), F.sum("over").alias("over"),
        F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs"), F.sum(F.col("over") * (F.col("n") - 1)).alias("first"),
        F.sum(F.col("over") * (F.col("over") - 1)).alias("both")).first()
    share = found.over / found.n if found.n else 0.0
    alike = 0.0
    if found.pairs and 0 < found.first < found.pairs:
        rate = found.first / found.pairs
        alike = min(1.0, max(0.0, (found.both / found.pairs - rate * rate) / (rate * (1 - rate))))
    own = (F.col("over") - F.col("n") * share) * alike / (1 + (F.col("n") - 1) * alike)
    return members.select(
        "member_id", F.add_months(F.lit(found.newest).cast("date"), 1).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), share + own)).alias("overspend_probability"))


# Months of revenue that a restaurant's share may be taken from, and newest months on which spans are tried.
LONGEST_SPAN = 12
TRIED_MONTHS = 3


def recent_revenue(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per known restaurant, its revenue in each of the latest months, newest first: restaurant_id, newest, revenue."""
    known = orders.where(F.col("order_date").isNotNull() & F.col("total_order").isNotNull()).join(
        restaurants.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_semi")
    newest = orders.agg(F.trunc(F.max("order_date"), "month")).first()[0]
    age = F.months_between(F.lit(newest).cast("date"), F.trunc("order_date", "month"))
    months = [F.coalesce(F.sum(F.when(age == i, F.col("total_order"))), F.lit(0)).cast("double")
              for i in range(LONGEST_SPAN + TRIED_MONTHS)]
    return known.groupBy("restaurant_id").agg(F.lit(newest).cast("date").alias("newest"), F.array(*months).alias("revenue"))


def revenue_forecast(recent: DataFrame) -> DataFrame:
    """Each restaurant's expected revenue in the month after the newest one.

    It is the restaurant's share of all revenue over its latest months, applied to
    all revenue of the newest month: shares move slowly, and the common trend
    shows in the total.  How many months count is the number that would have
    forecast the newest months best, by the absolute error over all restaurants.
    """
    size = LONGEST_SPAN + TRIED_MONTHS
    total = recent.agg(*[F.coalesce(F.sum(F.col("revenue")[i]), F.lit(0.0)) for i in range(size)]).first()

    def expected(span: int, newest: int) -> Column:
        months = range(newest, newest + span)
        whole = sum(total[i] for i in months)
        return sum((F.col("revenue")[i] for i in months), F.lit(0.0)) * F.lit(total[newest] / whole if whole else 0.0)

    errors = recent.agg(*[
        F.sum(sum((F.abs(expected(span, i + 1) - F.col("revenue")[i]) for i in range(TRIED_MONTHS)), F.lit(0.0)))
        for span in range(1, LONGEST_SPAN + 1)]).first()
    best = min(range(LONGEST_SPAN), key=lambda i: errors[i] or 0.0) + 1
    return recent.select("restaurant_id", F.add_months("newest", 1).alias("forecast_month"),
                         expected(best, 0).alias("expected_revenue"))
