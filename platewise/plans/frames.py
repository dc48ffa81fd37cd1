"""Silver frames derived from the raw tables, shared by every job.

These are lazy DataFrame definitions; jobs that fan out to many reports
write them once (see :mod:`platewise.plans.refresh`) and read the stored
tables back, so the raw exports are scanned and deduplicated once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.operators import enrich, snapshots
from platewise.operators.conform import conform_orders
from platewise.sources.tables import RawTables


def orders(raw: RawTables, whole: bool = False) -> DataFrame:
    """Current orders (newest export, one row per id) with padded times; ``whole`` if all columns are read."""
    return conform_orders(snapshots.current_orders(raw.food_orders, whole))


def order_details(raw: RawTables) -> DataFrame:
    return snapshots.current_order_details(raw.order_details)


def members(raw: RawTables, whole: bool = False) -> DataFrame:
    return snapshots.current_members(raw.members, whole)


def member_totals(raw: RawTables, whole: bool = False) -> DataFrame:
    return snapshots.current_member_totals(raw.monthly_member_totals, whole)


def restaurant_dimension(raw: RawTables) -> DataFrame:
    return enrich.restaurant_dimension(raw.restaurants, raw.restaurant_types, raw.cities)


def meal_dimension(raw: RawTables) -> DataFrame:
    return enrich.meal_dimension(raw.meals, raw.meal_types, raw.serve_types)


def orders_enriched(raw: RawTables, current: DataFrame | None = None) -> DataFrame:
    return enrich.enrich_orders(orders(raw) if current is None else current, restaurant_dimension(raw))


def orders_commission(raw: RawTables, current: DataFrame | None = None) -> DataFrame:
    return enrich.orders_with_commission(orders(raw) if current is None else current,
                                         restaurant_dimension(raw))


def order_details_enriched(raw: RawTables) -> DataFrame:
    return enrich.enrich_order_details(order_details(raw), meal_dimension(raw))


def members_enriched(raw: RawTables) -> DataFrame:
    return enrich.enrich_members(members(raw), raw.cities)


def member_spending(raw: RawTables) -> DataFrame:
    return enrich.member_spending(member_totals(raw))
