"""Settlements and revenue forecasts of restaurants, on orders made up for the test and on a month held out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from platewise.operators import forecast, settlement
from platewise.plans import frames
from platewise.sources.tables import RawTables

OLD, NEW = "exports/food_orders/food_orders_20240101T000000/a.csv", "exports/food_orders/food_orders_20240201T000000/a.csv"
JANUARY = dt.date(2024, 1, 9)
COLUMNS = "id bigint, order_date date, restaurant_id bigint, total_order decimal(18,2), export_file string"


def restaurants(spark, rows):
    return spark.createDataFrame([(i, rate and Decimal(rate)) for i, rate in rows], "id bigint, income_persentage decimal(9,6)")


def exported(spark, rows):
    return spark.createDataFrame([(i, day, r, total and Decimal(total), path) for i, day, r, total, path in rows], COLUMNS)


def test_corrected_and_deleted_orders_change_the_amount_due(spark):
    orders = exported(spark, [
        (1, JANUARY, 1, "100", OLD), (2, JANUARY, 1, "50", OLD), (3, JANUARY, 2, "10", OLD),
        (1, JANUARY, 1, "80", NEW), (1, JANUARY, 1, "80", NEW), (4, JANUARY, 1, "0.05", NEW),
        (5, None, 1, "9", NEW), (6, JANUARY, 1, None, NEW), (7, JANUARY, 9, "9", NEW), (8, JANUARY, 3, "9", NEW), (8, JANUARY, 3, "9", NEW)])
    judged = settlement.billable_orders(orders, restaurants(spark, [(1, "0.1"), (2, "0.2"), (3, None)]))
    rows = {r.restaurant_id: tuple(map(float, r[2:])) for r in settlement.settlements(judged).collect()}
    assert rows == {1: (2, 80.05, 8.01, 72.04, 135, -62.96), 2: (0, 0, 0, 0, 8, -8)}
    assert {tuple(r)[::4] for r in settlement.set_aside(judged).collect()} == {
        (5, "no_date"), (6, "no_total"), (7, "unknown_restaurant"), (8, "no_rate")}
    assert settlement.set_aside(judged).count() == 4


@pytest.mark.parametrize("exports, due", [([OLD], 90), ([OLD, NEW], 0), ([], None)])
def test_the_same_orders_again_leave_nothing_due(spark, exports, due):
    orders = exported(spark, [(1, JANUARY, 1, "100", path) for path in exports])
    rows = settlement.settlements(settlement.billable_orders(orders, restaurants(spark, [(1, "0.1")]))).collect()
    assert [r.amount_due for r in rows] == ([] if due is None else [due])


def test_steady_restaurants_keep_their_revenue(spark):
    months = spark.range(14).select(F.add_months(F.lit("2023-01-05").cast("date"), F.col("id").cast("int")).alias("order_date"))
    ids = spark.range(60).withColumnRenamed("id", "restaurant_id")
    orders = ids.join(months).withColumn("total_order", F.when(F.col("restaurant_id") % 2 == 0, 1000).otherwise(100_000))
    rows = forecast.revenue_forecast(forecast.recent_revenue(orders, restaurants(spark, [(i, None) for i in range(59)]))).collect()
    assert len(rows) == 59 and {r.forecast_month for r in rows} == {dt.date(2024, 3, 1)}
    assert all(abs(r.expected_revenue / (100_000 if r.restaurant_id % 2 else 1000) - 1) < 0.001 for r in rows)
    assert forecast.revenue_forecast(forecast.recent_revenue(orders.limit(0), restaurants(spark, [(1, None)]))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_better_than_repeating_the_month_before(spark, folder):
    raw = RawTables(spark, data_dir(folder))
    orders = frames.orders(raw).withColumn("month", F.trunc("order_date", "month"))
    newest = orders.agg(F.max("month")).first()[0]

    def revenue(month, name):
        return orders.where(F.col("month") == month).groupBy("restaurant_id").agg(F.sum("total_order").cast("double").alias(name))

    expected = forecast.revenue_forecast(forecast.recent_revenue(orders.where(F.col("month") < newest), raw.restaurants))
    both = expected.join(revenue(newest, "actual"), "restaurant_id", "left").join(
        revenue(F.add_months(F.lit(newest), -1), "before"), "restaurant_id", "left").fillna(0.0)
    errors = both.agg(F.sum(F.abs(F.col("actual") - F.col("expected_revenue"))), F.sum(F.abs(F.col("actual") - F.col("before")))).first()
    assert errors[0] <= errors[1], errors
