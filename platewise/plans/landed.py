"""Bring all landed files into silver and every report up to date with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import enrich
from platewise.plans import frames, loads
from platewise.plans.concurrent import run_all
from platewise.plans.refresh import gold_frames, mart_frames, publish_all
from platewise.sources.lake import Lake
from platewise.sources.tables import RawTables

# Reports whose movement is shown: group, count and amount.
COMPARED = {
    "revenue_by_cuisine": ("restaurant_type", "total_orders", "total_revenue"),
    "revenue_by_city": ("restaurant_city", "total_orders", "total_revenue"),
    "revenue_by_hour": ("hour_of_day", "total_orders", "total_revenue"),
    "revenue_by_month": ("order_month", "total_orders", "total_revenue"),
    "spending_by_city": ("city", "num_members", "total_expense"),
}


def figures(marts: dict[str, DataFrame], side: str) -> DataFrame:
    """Count and amount of every group of the compared reports, named for ``side``."""
    parts = [marts[report].select(F.lit(report).alias("report"), F.col(group).cast("string").alias("group_value"),
                                  F.col(count).alias(f"count_{side}"), F.col(amount).alias(f"amount_{side}"))
             for report, (group, count, amount) in COMPARED.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def landed_data_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed files into silver, rebuild marts and gold from it, and show what moved.

    The exports are deduplicated once and stored; the merges, the figures
    before and all reports read the stored tables.
    """
    raw, lake = RawTables(spark, root), Lake(spark)
    restaurants = frames.restaurant_dimension(raw)
    before = publish_all(lake, "silver", {
        "orders": frames.orders(raw, whole=True), "member_totals": frames.member_totals(raw, whole=True),
        "order_details_enriched": frames.order_details_enriched(raw)})
    merged = run_all({
        "orders": lambda: loads.merge_orders(lake, raw, before["orders"]),
        "members": lambda: loads.merge_members(lake, raw),
        "totals": lambda: loads.merge_member_totals(lake, raw, before["member_totals"]),
    })
    silver = publish_all(lake, "silver", {
        "orders_with_commission": enrich.orders_with_commission(merged["orders"], restaurants),
        "members_enriched": enrich.enrich_members(merged["members"], raw.cities),
        "member_spending": enrich.member_spending(merged["totals"])})
    staged = {"orders_enriched": silver["orders_with_commission"],
              "order_details_enriched": before["order_details_enriched"]}
    marts = publish_all(lake, "mart", mart_frames(staged, merged["totals"]))
    publish_all(lake, "gold", gold_frames(silver))
    old = mart_frames(staged | {"orders_enriched": enrich.enrich_orders(before["orders"], restaurants)},
                      before["member_totals"])
    both = figures(old, "before").unionByName(figures(marts, "after"), allowMissingColumns=True)
    columns = ("count_before", "count_after", "amount_before", "amount_after")
    # Each side has at most one row of a group, so the greatest value is the value.
    return both.groupBy("report", "group_value").agg(*[F.max(c).alias(c) for c in columns])
