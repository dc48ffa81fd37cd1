"""Revenue and customers on every level from all orders down to single restaurants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.measures import money_sum
from platewise.operators.snapshots import by_key

GROUPS = ("restaurant_city", "restaurant_type", "restaurant_name")
# The columns that each level groups by.
LEVELS = {
    "all": (), "city": GROUPS[:1], "cuisine": GROUPS[1:2], "city_cuisine": GROUPS[:2], "restaurant": GROUPS,
}


def revenue_subtotals(orders_enriched: DataFrame) -> DataFrame:
    """Orders, distinct members and revenue per group of each level.

    Orders are dealt out by member and added up per restaurant and member first; the
    levels are then made from these rows in one pass.  A column that a level doesn't group by is null,
    which ``level`` tells from an unknown value.
    """
    bought = by_key(orders_enriched, ["member_id"]).groupBy(*GROUPS, "member_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_order").alias("revenue"))
    # GROUPING_ID has a bit for each column that a level leaves out, the first column's highest.
    left_out = {sum((name not in used) << (len(GROUPS) - 1 - i) for i, name in enumerate(GROUPS)): level
                for level, used in LEVELS.items()}
    sets = [[F.col(name) for name in used] for used in LEVELS.values()]
    level = F.element_at(F.create_map(*[F.lit(x) for pair in left_out.items() for x in pair]), F.col("left_out").cast("int"))
    return bought.groupingSets(sets, *GROUPS).agg(
        F.grouping_id().alias("left_out"), F.sum("orders").alias("total_orders"),
        F.count_distinct("member_id").alias("num_members"), money_sum("revenue").alias("total_revenue"),
    ).select(level.alias("level"), *GROUPS, "total_orders", "num_members", "total_revenue")
