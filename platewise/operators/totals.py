"""Monthly member totals recomputed from orders, and their reconciliation.

The uploaded monthly totals are an independent source.  Rebuilding them from
the current orders lets the team check the upload: lines are counted per
order *before* joining (a join of lines to orders would repeat each order's
total once per line), the restaurant rate is attached per order, and only
then are orders rolled up per member and month.  Member names, budget and
city are attached to the rolled-up rows, which are far fewer than orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.operators.snapshots import MEMBER_TOTALS_KEY, by_key


def rebuild_member_totals(orders: DataFrame, lines: DataFrame, members: DataFrame,
                          cities: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per member, year and month of current orders with member and date.

    ``orders`` and ``lines`` are the current (deduplicated) exports and
    ``members`` holds one row per member id.
    """
    line_counts = (by_key(lines.where(F.col("order_id").isNotNull()), ["order_id"])
                   .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines")))
    rates = restaurants.select(F.col("id").alias("restaurant_id"), "income_persentage")
    placed = (orders.where(F.col("member_id").isNotNull() & F.col("order_date").isNotNull())
              .join(line_counts, "order_id", "left")
              .join(rates, "restaurant_id", "left"))
    # A member has few orders a month, so adding them up before the shuffle would save little.
    monthly = by_key(placed, ["member_id"]).groupBy(
        "member_id",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("meals_count"),
        F.sum("total_order").cast("decimal(38,2)").alias("total_expense"),
        F.sum(F.col("total_order") * F.col("income_persentage")).cast("decimal(38,8)").alias("commission"),
    )
    places = cities.select(F.col("id").alias("city_id"), F.col("city"))
    people = (members.join(places, "city_id", "left")
              .select("member_id", "first_name", "surname", "sex", "email", "city", "monthly_budget"))
    out = monthly.join(people, "member_id", "left")
    return out.select(
        "member_id", "first_name", "surname", "sex", "email", "city", "year", "month",
        "order_count", "meals_count", "monthly_budget", "total_expense",
        (F.col("monthly_budget") - F.col("total_expense")).cast("decimal(38,2)").alias("balance"),
        "commission",
    )


def reconcile_member_totals(uploaded: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Uploaded vs rebuilt expense and order count per member-month, with a status."""
    up = uploaded.select(*MEMBER_TOTALS_KEY, F.lit(True).alias("_up"),
                         F.col("total_expense").cast("decimal(38,2)").alias("uploaded_expense"),
                         F.col("order_count").alias("uploaded_orders"))
    re = rebuilt.select(*MEMBER_TOTALS_KEY, F.lit(True).alias("_re"),
                        F.col("total_expense").cast("decimal(38,2)").alias("rebuilt_expense"),
                        F.col("order_count").alias("rebuilt_orders"))
    both = up.join(re, list(MEMBER_TOTALS_KEY), "full_outer")
    same = (F.col("uploaded_expense").eqNullSafe(F.col("rebuilt_expense"))
            & F.col("uploaded_orders").eqNullSafe(F.col("rebuilt_orders")))
    status = (F.when(F.col("_re").isNull(), "only_uploaded")
              .when(F.col("_up").isNull(), "only_rebuilt")
              .when(same, "match").otherwise("mismatch"))
    return both.select(*MEMBER_TOTALS_KEY, "uploaded_expense", "rebuilt_expense",
                       "uploaded_orders", "rebuilt_orders", status.alias("status"))


def spending_trend(spending: DataFrame) -> DataFrame:
    """Month-over-month change of each member's uploaded expense and spending ratio.

    ``spending`` is one row per member-month with ``spending_ratio`` (see
    :func:`platewise.operators.enrich.member_spending`).  Each row gets the
    same member's figures for the previous calendar month and the change
    from them; they are null when that month was not uploaded.  The window
    is per member and holds at most one row per month, so no window group
    grows with the data.  Rows without a member id, year or month have no
    previous month; they bypass the window (their null keys would otherwise
    form one large group) and are added back with null changes.
    """
    month_no = F.col("year") * 12 + F.col("month") - 1
    keyed = F.col("member_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    base = spending.select("member_id", "year", "month", "monthly_budget", "total_expense",
                           "spending_ratio", month_no.alias("_month_no"))
    by_member = Window.partitionBy("member_id").orderBy("_month_no")
    follows = F.lag("_month_no").over(by_member) == F.col("_month_no") - 1
    with_prev = base.where(keyed).select(
        "*",
        F.when(follows, F.lag("total_expense").over(by_member)).alias("prev_total_expense"),
        F.when(follows, F.lag("spending_ratio").over(by_member)).alias("prev_spending_ratio"),
    )
    without_prev = base.where(~keyed).select(
        "*",
        F.lit(None).cast(spending.schema["total_expense"].dataType).alias("prev_total_expense"),
        F.lit(None).cast("double").alias("prev_spending_ratio"),
    )
    out = with_prev.unionByName(without_prev)
    return out.select(
        "member_id", "year", "month", "monthly_budget", "total_expense", "spending_ratio",
        "prev_total_expense",
        (F.col("total_expense") - F.col("prev_total_expense")).alias("expense_change"),
        "prev_spending_ratio",
        (F.col("spending_ratio") - F.col("prev_spending_ratio")).alias("spending_ratio_change"),
    )
