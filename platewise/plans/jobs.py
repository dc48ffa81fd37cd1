"""Runnable jobs: each takes a session and a raw folder and returns its result.

A job reads the raw tables of ``root`` (see :mod:`platewise.sources.tables`),
computes its table and, when the job's purpose is to produce a stored table,
publishes it as a new version in the lake and returns the stored table
(sorted as reported).  Check and report jobs return their DataFrame directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import (activity, enrich, forecast, gold, marts, patterns, people, profiles, quality, reports,
                                 settlement, snapshots, subtotals, totals)
from platewise.operators.conform import conform_meals
from platewise.plans import frames
from platewise.plans.concurrent import run_all
from platewise.session import shared_dir
from platewise.sources.lake import Lake
from platewise.sources.tables import RawTables


def _publish(spark: SparkSession, df: DataFrame, layer: str, table: str) -> DataFrame:
    return Lake(spark).publish(df, layer, table)


# --- silver -------------------------------------------------------------------

def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Newest export of orders, one row per order id, values as stored."""
    built = snapshots.current_orders(RawTables(spark, root).food_orders, whole=True)
    return _publish(spark, built, "silver", "orders_deduplicated")


def current_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Newest export of order lines, one row per line id."""
    return _publish(spark, frames.order_details(RawTables(spark, root)), "silver", "order_details_deduplicated")


def current_members(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded members, one row per member id, values as stored."""
    return frames.members(RawTables(spark, root), whole=True)


def current_member_totals(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded monthly totals, one row per member and month, values as stored."""
    return frames.member_totals(RawTables(spark, root), whole=True)


def silver_conform(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with the time of day padded to HH:mm:ss."""
    return _publish(spark, frames.orders(RawTables(spark, root), whole=True), "silver", "orders_conformed")


def meals_conformed(spark: SparkSession, root: str) -> DataFrame:
    """Menu rows with a clean Hot/Cold flag."""
    return conform_meals(RawTables(spark, root).meals)


def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with restaurant name, cuisine and city."""
    return _publish(spark, frames.orders_enriched(RawTables(spark, root)), "silver", "orders_enriched")


def order_details_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines with meal name, price, category and course."""
    return _publish(spark, frames.order_details_enriched(RawTables(spark, root)),
                    "silver", "order_details_enriched")


def members_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Members with their city name."""
    return _publish(spark, frames.members_enriched(RawTables(spark, root)), "silver", "members_enriched")


def orders_with_members(spark: SparkSession, root: str) -> DataFrame:
    """Enriched database orders joined to file-sourced members."""
    raw = RawTables(spark, root)
    return enrich.orders_with_members(frames.orders_enriched(raw), frames.members_enriched(raw))


def silver_order_commission(spark: SparkSession, root: str) -> DataFrame:
    """Enriched current orders with the commission earned on each."""
    return _publish(spark, frames.orders_commission(RawTables(spark, root)),
                    "silver", "orders_with_commission")


def silver_member_spending(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals with spending ratio and 0/1 overspending flag."""
    return _publish(spark, frames.member_spending(RawTables(spark, root)), "silver", "member_spending")


# --- checks -------------------------------------------------------------------

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated ids in the eight database tables (newest export for facts)."""
    raw = RawTables(spark, root)
    tables = [(n, raw.get(n)) for n in ("cities", "meal_types", "serve_types", "restaurant_types",
                                        "restaurants", "meals")]
    facts = run_all({"food_orders": lambda: snapshots.newest_export(raw.food_orders),
                     "order_details": lambda: snapshots.newest_export(raw.order_details)})
    tables += [("food_orders", facts["food_orders"]), ("order_details", facts["order_details"])]
    return quality.primary_key_report(tables)


NAME_COLUMNS = (("cities", "city"), ("meal_types", "meal_type"), ("serve_types", "serve_type"),
                ("restaurant_types", "restaurant_type"), ("restaurants", "restaurant_name"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the five required name columns."""
    raw = RawTables(spark, root)
    return quality.not_null_report([(t, raw.get(t), [c]) for t, c in NAME_COLUMNS])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References without a parent across the eight foreign keys.

    The current orders and lines each serve as child and parent, so they are
    deduplicated once and checkpointed (written to the shared checkpoint
    folder) instead of being deduplicated again for every check.
    """
    raw = RawTables(spark, root)
    shared_dir(spark)
    facts = run_all({
        name: (lambda t=table, c=columns: snapshots.once_per_key(
            snapshots.newest_export(raw.get(t)).select("id", *c), ["id"]).checkpoint())
        for name, table, columns in (("orders", "food_orders", ["restaurant_id"]),
                                     ("lines", "order_details", ["order_id", "meal_id"]))})
    orders, lines = facts["orders"], facts["lines"]
    restaurants, meals = raw.restaurants, raw.meals
    return quality.foreign_key_report([
        ("restaurants", restaurants, "restaurant_type_id", raw.restaurant_types),
        ("restaurants", restaurants, "city_id", raw.cities),
        ("meals", meals, "restaurant_id", restaurants),
        ("meals", meals, "serve_type_id", raw.serve_types),
        ("meals", meals, "meal_type_id", raw.meal_types),
        ("food_orders", orders, "restaurant_id", restaurants),
        ("order_details", lines, "order_id", orders),
        ("order_details", lines, "meal_id", meals),
    ])


# --- reports over exports --------------------------------------------------------

def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Orders inserted, deleted or updated between the two newest exports."""
    return reports.snapshot_changes(RawTables(spark, root).food_orders)


def late_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Current orders that reached the exports only after an export that missed them."""
    return reports.late_orders(RawTables(spark, root).food_orders)


def record_lookup(spark: SparkSession, root: str, order_id: int | None = None) -> DataFrame:
    """Every exported copy of one order; by default the most-exported order id."""
    orders = RawTables(spark, root).food_orders
    wanted = reports.most_exported_id(orders) if order_id is None else order_id
    return reports.record_lookup(orders, wanted)


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five restaurants with the smallest ids."""
    return reports.preview(RawTables(spark, root).restaurants, 5, "id")


AUDITED_TABLES = ("members", "monthly_member_totals", "food_orders", "order_details", "meals", "restaurants")


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored row counts of the six loaded raw tables."""
    raw = RawTables(spark, root)
    return reports.row_counts([(t, raw.get(t)) for t in AUDITED_TABLES])


# --- member totals ---------------------------------------------------------------

def rebuilt_member_totals(raw: RawTables) -> DataFrame:
    facts = run_all({"orders": lambda: frames.orders(raw), "lines": lambda: frames.order_details(raw)})
    return totals.rebuild_member_totals(facts["orders"], facts["lines"],
                                        frames.members(raw), raw.cities, raw.restaurants)


def member_totals_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Monthly member totals recomputed from current orders and lines."""
    return _publish(spark, rebuilt_member_totals(RawTables(spark, root)), "silver", "member_totals_rebuilt")


def member_spending_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per member and month, the change of expense and spending ratio since the month before."""
    return totals.spending_trend(frames.member_spending(RawTables(spark, root)))


def member_totals_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded vs recomputed monthly expense and order counts, with a status."""
    raw = RawTables(spark, root)
    return totals.reconcile_member_totals(frames.member_totals(raw), rebuilt_member_totals(raw))


# --- marts ----------------------------------------------------------------------

def _mart(spark: SparkSession, df: DataFrame, report: str) -> DataFrame:
    """Publish an unsorted mart; only the small stored result is sorted."""
    return marts.order(_publish(spark, df, "mart", report), report)


def mart_revenue_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and mean order value per restaurant name, cuisine and city."""
    raw = RawTables(spark, root)
    return _mart(spark, marts.revenue_by_restaurant(frames.orders_enriched(raw), ordered=False), "revenue_by_restaurant")


def mart_revenue_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and mean order value per cuisine."""
    raw = RawTables(spark, root)
    return _mart(spark, marts.revenue_by_cuisine(frames.orders_enriched(raw), ordered=False), "revenue_by_cuisine")


def mart_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per restaurant city."""
    raw = RawTables(spark, root)
    return _mart(spark, marts.revenue_by_city(frames.orders_enriched(raw), ordered=False), "revenue_by_city")


def mart_revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per hour of day.

    Uses no restaurant column, so it reads the conformed orders without the
    restaurant join (a left join never changes the order rows).
    """
    raw = RawTables(spark, root)
    return _mart(spark, marts.revenue_by_hour(frames.orders(raw), ordered=False), "revenue_by_hour")


def mart_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per calendar month (no restaurant join needed)."""
    raw = RawTables(spark, root)
    return _mart(spark, marts.revenue_by_month(frames.orders(raw), ordered=False), "revenue_by_month")


def mart_revenue_by_meal_type(spark: SparkSession, root: str) -> DataFrame:
    """Lines, menu-price revenue and mean price per food category and course."""
    raw = RawTables(spark, root)
    return _mart(spark, marts.revenue_by_meal_type(frames.order_details_enriched(raw), ordered=False), "revenue_by_meal_type")


def mart_member_budget_status(spark: SparkSession, root: str) -> DataFrame:
    """Per member and month: overspent flag and percent of budget used."""
    raw = RawTables(spark, root)
    return _publish(spark, marts.member_budget_status(frames.member_totals(raw)), "mart", "member_budget_status")


def mart_top_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Members ranked by lifetime spending with mean budget and months overspent."""
    raw = RawTables(spark, root)
    return _mart(spark, marts.top_spenders(frames.member_totals(raw), ordered=False), "top_spenders")


def mart_overspend_risk_segments(spark: SparkSession, root: str) -> DataFrame:
    """Members per number of overspent months."""
    raw = RawTables(spark, root)
    return _mart(spark, marts.overspend_risk_segments(frames.member_totals(raw), ordered=False), "overspend_risk_segments")


def mart_spending_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Member spending per city as written in the uploaded totals."""
    raw = RawTables(spark, root)
    return _mart(spark, marts.spending_by_city(frames.member_totals(raw), ordered=False), "spending_by_city")


# --- gold -----------------------------------------------------------------------

def _gold(spark: SparkSession, df: DataFrame, report: str) -> DataFrame:
    """Publish an unsorted gold table; only the stored result is sorted."""
    return gold.order(_publish(spark, df, "gold", report), report)


def gold_revenue_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, commission and mean order value per cuisine."""
    raw = RawTables(spark, root)
    return _gold(spark, gold.revenue_by_cuisine(frames.orders_commission(raw), ordered=False), "revenue_by_cuisine")


def gold_revenue_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, commission and mean order value per restaurant group."""
    raw = RawTables(spark, root)
    return _gold(spark, gold.revenue_by_restaurant(frames.orders_commission(raw), ordered=False), "revenue_by_restaurant")


def gold_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and commission per restaurant city."""
    raw = RawTables(spark, root)
    return _gold(spark, gold.revenue_by_city(frames.orders_commission(raw), ordered=False), "revenue_by_city")


def gold_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, commission and mean order value per calendar month."""
    raw = RawTables(spark, root)
    return _gold(spark, gold.revenue_by_month(frames.orders_commission(raw), ordered=False), "revenue_by_month")


def gold_top_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime spending, mean spending ratio and overspent months per member group."""
    raw = RawTables(spark, root)
    return _gold(spark, gold.top_spenders(frames.member_spending(raw), ordered=False), "top_spenders")


def gold_spending_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Spending, mean budget, mean spending ratio and overspent member-months per city."""
    raw = RawTables(spark, root)
    return _gold(spark, gold.spending_by_city(frames.member_spending(raw), ordered=False), "spending_by_city")


def top10_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """The ten restaurant groups with the most revenue."""
    raw = RawTables(spark, root)
    table = gold.revenue_by_restaurant(frames.orders_commission(raw))
    return reports.top_k(table, "total_revenue", marts.RESTAURANT_GROUP, 10)


def top10_spenders(spark: SparkSession, root: str) -> DataFrame:
    """The ten member groups with the highest lifetime spending."""
    raw = RawTables(spark, root)
    table = gold.top_spenders(frames.member_spending(raw))
    return reports.top_k(table, "lifetime_expense", marts.MEMBER_GROUP, 10)


# --- patterns -------------------------------------------------------------------

def cuisine_trends(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each cuisine from month to month, with its share and change."""
    return patterns.cuisine_trends(frames.orders_enriched(RawTables(spark, root)))


def overspend_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Cuisines ordered in months of overspending, compared with other months."""
    raw = RawTables(spark, root)
    status = marts.member_budget_status(frames.member_totals(raw))
    return patterns.overspend_by_cuisine(frames.orders_enriched(raw), status)


def meals_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """The five meals most often ordered with each meal."""
    raw = RawTables(spark, root)
    return patterns.meals_ordered_together(frames.order_details(raw), raw.meals)


def overspend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each member is to overspend in the month after the newest one."""
    return forecast.overspend_forecast(frames.member_totals(RawTables(spark, root)))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What each restaurant will earn in the month after the newest one."""
    raw = RawTables(spark, root)
    recent = forecast.recent_revenue(frames.orders(raw), raw.restaurants)
    return forecast.revenue_forecast(_publish(spark, recent, "silver", "recent_restaurant_revenue"))


def restaurant_settlement(spark: SparkSession, root: str) -> DataFrame:
    """What each restaurant is owed per month; orders that can't be settled go to ``silver.unsettled_orders``."""
    raw = RawTables(spark, root)
    orders = settlement.billable_orders(raw.food_orders, raw.restaurants)
    _publish(spark, settlement.set_aside(orders), "silver", "unsettled_orders")
    return _publish(spark, settlement.settlements(orders), "gold", "restaurant_settlement")


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and customers by city, cuisine and restaurant, with every subtotal."""
    return subtotals.revenue_subtotals(frames.orders_enriched(RawTables(spark, root)))


def active_members(spark: SparkSession, root: str) -> DataFrame:
    """Members active on each day and in the 7 and 30 days that end with it, from stored daily activity."""
    daily = activity.daily_activity(frames.orders(RawTables(spark, root)))
    return activity.active_members(_publish(spark, daily, "silver", "daily_activity"))


def member_order_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each member's stretches of regular ordering, and whether the last one goes on."""
    days = activity.orders_by_day(frames.orders(RawTables(spark, root)), "member_id")
    return activity.order_streaks(_publish(spark, days, "silver", "member_days"))


def unusual_restaurant_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a restaurant had far more or far fewer orders than usual."""
    days = activity.orders_by_day(frames.orders(RawTables(spark, root)), "restaurant_id")
    return activity.unusual_days(_publish(spark, days, "silver", "restaurant_days"))


# --- members --------------------------------------------------------------------

def spending_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Members sorted into four typical ways of spending."""
    averages = profiles.member_averages(frames.member_spending(RawTables(spark, root)))
    return profiles.spending_profiles(_publish(spark, averages, "silver", "member_averages"))


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Members who seem to be one person under several ids."""
    shared_dir(spark)  # for checkpoints
    return people.duplicate_members(frames.members(RawTables(spark, root)))
