"""Enrichment joins: orders, order lines and members with their lookups.

Each dimension table is joined directly to the facts (order -> restaurant,
then the restaurant's cuisine and city).  All joins are left outer joins, so
no fact row is dropped or repeated (dimension ids are unique); an unmatched
fact keeps null dimension columns, including the dimension's own id.

No join carries a broadcast hint: the planner broadcasts a table only when
its size (file size at planning time, actual shuffle size under adaptive
execution) is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles
otherwise, with adaptive skew-join splitting for hot keys such as a
restaurant that takes a large share of all orders.  Joining each table on
its own keeps those size estimates exact: a pre-joined dimension would be
estimated as the product of its inputs and never broadcast, forcing a
shuffle of every order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS_ENRICHED_COLUMNS = (
    "order_id", "order_date", "order_hour", "member_id", "total_order",
    "restaurant_id", "restaurant_name", "restaurant_type", "restaurant_city",
)
MEMBER_COLUMNS = ("first_name", "surname", "sex", "email", "monthly_budget", "member_city")


@dataclass(frozen=True)
class RestaurantTables:
    """The tables that describe a restaurant: itself, its cuisine and its city."""

    restaurants: DataFrame
    restaurant_types: DataFrame
    cities: DataFrame


@dataclass(frozen=True)
class MealTables:
    """The tables that describe a meal: itself, its food category and its course."""

    meals: DataFrame
    meal_types: DataFrame
    serve_types: DataFrame


def restaurant_dimension(restaurants: DataFrame, restaurant_types: DataFrame,
                         cities: DataFrame) -> RestaurantTables:
    return RestaurantTables(restaurants, restaurant_types, cities)


def meal_dimension(meals: DataFrame, meal_types: DataFrame, serve_types: DataFrame) -> MealTables:
    return MealTables(meals, meal_types, serve_types)


def _attach_restaurants(orders: DataFrame, dim: RestaurantTables) -> DataFrame:
    shops = dim.restaurants.select(
        F.col("id").alias("_restaurant"), "restaurant_name", F.col("restaurant_type_id").alias("_type"),
        F.col("city_id").alias("_city"), "income_persentage")
    types = dim.restaurant_types.select(F.col("id").alias("_type"), "restaurant_type")
    places = dim.cities.select(F.col("id").alias("_city"), F.col("city").alias("restaurant_city"))
    joined = (orders.join(shops, orders["restaurant_id"] == shops["_restaurant"], "left")
              .join(types, "_type", "left")
              .join(places, "_city", "left"))
    return joined.drop("restaurant_id").withColumnRenamed("_restaurant", "restaurant_id")


def enrich_orders(orders: DataFrame, dim: RestaurantTables) -> DataFrame:
    """Current orders with restaurant name, cuisine and city (one row per order)."""
    return _attach_restaurants(orders, dim).select(*ORDERS_ENRICHED_COLUMNS)


def orders_with_commission(orders: DataFrame, dim: RestaurantTables) -> DataFrame:
    """Enriched orders plus ``commission_earned`` = total_order * income_persentage.

    The product is exact (DECIMAL(28,8)) and null when the total, the rate or
    the restaurant is missing.
    """
    joined = _attach_restaurants(orders, dim)
    return joined.select(
        *ORDERS_ENRICHED_COLUMNS,
        (F.col("total_order") * F.col("income_persentage")).alias("commission_earned"),
    )


def enrich_order_details(lines: DataFrame, dim: MealTables) -> DataFrame:
    """Current order lines with meal name, price, category and course (text as stored)."""
    menu = dim.meals.select(
        F.col("id").alias("_meal"), "meal_name", "price", "hot_cold",
        F.col("meal_type_id").alias("_kind"), F.col("serve_type_id").alias("_course"))
    kinds = dim.meal_types.select(F.col("id").alias("_kind"), "meal_type")
    courses = dim.serve_types.select(F.col("id").alias("_course"), "serve_type")
    joined = (lines.join(menu, lines["meal_id"] == menu["_meal"], "left")
              .join(kinds, "_kind", "left")
              .join(courses, "_course", "left"))
    return joined.select(
        "order_detail_id", "order_id", F.col("_meal").alias("meal_id"), "meal_name",
        "price", "hot_cold", "meal_type", "serve_type",
    )


def enrich_members(members: DataFrame, cities: DataFrame) -> DataFrame:
    """Members (one row per id) with their city name as ``member_city``."""
    places = cities.select(F.col("id").alias("city_id"), F.col("city").alias("member_city"))
    return members.join(places, "city_id", "left").select(
        "member_id", "first_name", "surname", "sex", "email", "monthly_budget", "member_city",
    )


def orders_with_members(orders_enriched: DataFrame, members_enriched: DataFrame) -> DataFrame:
    """Database orders joined to file-sourced members; every order kept once."""
    people = members_enriched.withColumnRenamed("member_id", "_member")
    joined = orders_enriched.join(people, orders_enriched["member_id"] == people["_member"], "left")
    return joined.select(*ORDERS_ENRICHED_COLUMNS, *MEMBER_COLUMNS)


def member_spending(totals: DataFrame) -> DataFrame:
    """Monthly totals plus ``spending_ratio`` (a fraction) and 0/1 ``is_overspending``.

    The ratio is expense / budget in DOUBLE, null when either is null or the
    budget is zero.  The flag is 1 only when both are present and the expense
    is strictly above the budget.
    """
    expense, budget = F.col("total_expense"), F.col("monthly_budget")
    return totals.select(
        "*",
        F.try_divide(expense.cast("double"), budget.cast("double")).alias("spending_ratio"),
        F.when(expense > budget, 1).otherwise(0).cast("int").alias("is_overspending"),
    )
