"""Full rebuilds: silver layer, warehouse marts, medallion gold and publishing.

Each plan writes a layer once and builds the next layer from the stored
tables, so the raw exports are scanned and deduplicated once per run, the
lineage of every report is cut at the stored layer (a lost executor
recomputes from stored silver, not from the raw exports), and the reports
fan out from compact tables.

The raw folder is registered as the ``raw`` (warehouse) or ``bronze``
(medallion) layer without copying: its Parquet tables already are the
landed source, so a copy would only double the storage.  ``jdbc_snapshot``
is the job that copies a database into bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import enrich, gold, marts, reports, snapshots
from platewise.plans import frames
from platewise.plans.concurrent import run_all
from platewise.plans.jobs import AUDITED_TABLES
from platewise.sources.lake import Lake
from platewise.sources.tables import ALL_TABLES, RawTables, read_table


def register_raw(lake: Lake, root: str, layer: str) -> None:
    """Register every raw table of ``root`` as ``layer.<table>`` (no copy)."""
    for name in ALL_TABLES:
        lake.register(layer, name, f"{root.rstrip('/')}/{name}.parquet")


def build_silver(lake: Lake, raw: RawTables) -> dict[str, DataFrame]:
    """Write the silver layer and return its stored tables.

    Four independent chains run concurrently: orders (current, then with
    commission, then enriched), order lines, members, monthly totals.
    Within a chain each table is built from the stored table before it.
    """
    lake.ensure_layer("silver")
    restaurants = enrich.restaurant_dimension(raw.restaurants, raw.restaurant_types, raw.cities)
    menu = enrich.meal_dimension(raw.meals, raw.meal_types, raw.serve_types)

    def orders_chain() -> dict[str, DataFrame]:
        orders = lake.publish(frames.orders(raw, whole=True), "silver", "orders")
        commission = lake.publish(enrich.orders_with_commission(orders, restaurants),
                                  "silver", "orders_with_commission")
        enriched = lake.define("silver", "orders_enriched", "orders_with_commission", enrich.ORDERS_ENRICHED_COLUMNS)
        return {"orders": orders, "orders_with_commission": commission, "orders_enriched": enriched}

    def lines_chain() -> dict[str, DataFrame]:
        lines = lake.publish(snapshots.current_order_details(raw.order_details), "silver", "order_details")
        enriched = lake.publish(enrich.enrich_order_details(lines, menu), "silver", "order_details_enriched")
        return {"order_details": lines, "order_details_enriched": enriched}

    def members_chain() -> dict[str, DataFrame]:
        members = lake.publish(frames.members(raw, whole=True), "silver", "members")
        enriched = lake.publish(enrich.enrich_members(members, raw.cities), "silver", "members_enriched")
        return {"members": members, "members_enriched": enriched}

    def totals_chain() -> dict[str, DataFrame]:
        totals = lake.publish(frames.member_totals(raw, whole=True), "silver", "member_totals")
        spending = lake.publish(enrich.member_spending(totals), "silver", "member_spending")
        return {"member_totals": totals, "member_spending": spending}

    out: dict[str, DataFrame] = {}
    for tables in run_all({"orders": orders_chain, "lines": lines_chain, "members": members_chain,
                           "totals": totals_chain}).values():
        out.update(tables)
    return out


GOLD_TABLES = ("revenue_by_cuisine", "revenue_by_restaurant", "revenue_by_city", "top_spenders",
               "spending_by_city")


def gold_frames(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    commission, spending = silver["orders_with_commission"], silver["member_spending"]
    return {
        "revenue_by_cuisine": gold.revenue_by_cuisine(commission, ordered=False),
        "revenue_by_restaurant": gold.revenue_by_restaurant(commission, ordered=False),
        "revenue_by_city": gold.revenue_by_city(commission, ordered=False),
        "top_spenders": gold.top_spenders(spending, ordered=False),
        "spending_by_city": gold.spending_by_city(spending, ordered=False),
    }


def publish_all(lake: Lake, layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish independent tables of one layer concurrently."""
    lake.ensure_layer(layer)
    return run_all({name: (lambda n=name, df=df: lake.publish(df, layer, n)) for name, df in tables.items()})


def publish_gold(lake: Lake, frames: dict[str, DataFrame]) -> DataFrame:
    """Publish the five gold tables into layer ``gold`` and list them."""
    publish_all(lake, "gold", {name: frames[name] for name in GOLD_TABLES})
    return lake.listing("gold", GOLD_TABLES)


def mart_frames(staging: dict[str, DataFrame], totals: DataFrame) -> dict[str, DataFrame]:
    orders, lines = staging["orders_enriched"], staging["order_details_enriched"]
    return {
        "revenue_by_restaurant": marts.revenue_by_restaurant(orders, ordered=False),
        "revenue_by_cuisine": marts.revenue_by_cuisine(orders, ordered=False),
        "revenue_by_city": marts.revenue_by_city(orders, ordered=False),
        "revenue_by_hour": marts.revenue_by_hour(orders, ordered=False),
        "revenue_by_meal_type": marts.revenue_by_meal_type(lines, ordered=False),
        "revenue_by_month": marts.revenue_by_month(orders, ordered=False),
        "member_budget_status": marts.member_budget_status(totals),
        "top_spenders": marts.top_spenders(totals, ordered=False),
        "overspend_risk_segments": marts.overspend_risk_segments(totals, ordered=False),
        "spending_by_city": marts.spending_by_city(totals, ordered=False),
    }


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the silver layer and list its tables with row counts."""
    lake = Lake(spark)
    built = build_silver(lake, RawTables(spark, root))
    return lake.listing("silver", sorted(built))


def layer_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five gold tables into the gold layer and list what was published."""
    raw, lake = RawTables(spark, root), Lake(spark)
    silver = publish_all(lake, "silver", {
        "orders_with_commission": frames.orders_commission(raw, frames.orders(raw, whole=True)),
        "member_spending": enrich.member_spending(frames.member_totals(raw, whole=True)),
    })
    return publish_gold(lake, gold_frames(silver))


def sql_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse path: raw tables, load audit, three enriched staging tables, ten marts."""
    lake = Lake(spark)
    register_raw(lake, root, "raw")
    raw = RawTables(spark, root)
    orders = frames.orders(raw, whole=True)
    lake.ensure_layer("audit")
    staged = publish_all(lake, "staging", {
        "orders_enriched": enrich.enrich_orders(
            orders, enrich.restaurant_dimension(raw.restaurants, raw.restaurant_types, raw.cities)),
        "order_details_enriched": enrich.enrich_order_details(
            snapshots.current_order_details(raw.order_details),
            enrich.meal_dimension(raw.meals, raw.meal_types, raw.serve_types)),
        "members_enriched": enrich.enrich_members(frames.members(raw, whole=True), raw.cities),
        "member_totals": frames.member_totals(raw, whole=True),
    })
    lake.publish(reports.row_counts([(t, read_table(spark, root, t)) for t in AUDITED_TABLES]),
                 "audit", "raw_row_counts")
    built = publish_all(lake, "mart", mart_frames(staged, staged["member_totals"]))
    return (lake.listing("audit", ["raw_row_counts"])
            .unionByName(lake.listing("staging", sorted(staged)))
            .unionByName(lake.listing("mart", sorted(built))))


TOP_REPORTS = {
    "top10_restaurants": ("revenue_by_restaurant", "total_revenue", marts.RESTAURANT_GROUP),
    "top10_spenders": ("top_spenders", "lifetime_expense", marts.MEMBER_GROUP),
}


def notebook_medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Medallion path: bronze sources, silver layer, five gold tables, top-ten reports."""
    lake = Lake(spark)
    register_raw(lake, root, "bronze")
    silver = build_silver(lake, RawTables(spark, root))
    publish_gold(lake, gold_frames(silver))
    publish_all(lake, "report", {name: reports.top_k(lake.table("gold", table), measure, keys, 10)
                                 for name, (table, measure, keys) in TOP_REPORTS.items()})
    return (lake.listing("silver", sorted(silver))
            .unionByName(lake.listing("gold", GOLD_TABLES))
            .unionByName(lake.listing("report", sorted(TOP_REPORTS))))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Both output families from one silver build: audit, silver, ten marts, five gold, top ten.

    The warehouse marts and the gold tables share the same deduplicated and
    enriched silver tables, so the raw exports are read and deduplicated once
    for all fifteen reports; marts and gold tables are then written
    concurrently from the stored silver layer.
    """
    lake = Lake(spark)
    register_raw(lake, root, "bronze")
    lake.ensure_layer("audit")
    lake.publish(reports.row_counts([(t, read_table(spark, root, t)) for t in AUDITED_TABLES]),
                 "audit", "raw_row_counts")
    silver = build_silver(lake, RawTables(spark, root))
    lake.ensure_layer("mart")
    lake.ensure_layer("gold")
    reports_out = mart_frames(silver, silver["member_totals"])
    run_all({f"mart.{n}": (lambda n=n, df=df: lake.publish(df, "mart", n)) for n, df in reports_out.items()}
            | {f"gold.{n}": (lambda n=n, df=df: lake.publish(df, "gold", n))
               for n, df in gold_frames(silver).items()})
    publish_all(lake, "report", {name: reports.top_k(lake.table("gold", table), measure, keys, 10)
                                 for name, (table, measure, keys) in TOP_REPORTS.items()})
    return (lake.listing("audit", ["raw_row_counts"])
            .unionByName(lake.listing("silver", sorted(silver)))
            .unionByName(lake.listing("mart", sorted(reports_out)))
            .unionByName(lake.listing("gold", GOLD_TABLES))
            .unionByName(lake.listing("report", sorted(TOP_REPORTS))))
