"""The overspending forecast on members that are made up for the test, and on a month held out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from platewise.operators.forecast import overspend_forecast
from platewise.plans import frames
from platewise.sources.tables import RawTables

COLUMNS = "member_id bigint, year int, month int, total_expense decimal(18,2), monthly_budget decimal(18,2)"


def test_steady_members_are_told_apart(spark):
    months = spark.range(12).select((F.col("id") + 1).cast("int").alias("month"))
    rows = spark.range(40).withColumnRenamed("id", "member_id").join(months).select(
        "member_id", F.lit(2024).alias("year"), "month", (F.col("member_id") % 2 * 200).alias("total_expense"),
        F.lit(100).alias("monthly_budget"))
    found = overspend_forecast(rows).collect()
    assert len(found) == 40 and {r.forecast_month for r in found} == {dt.date(2025, 1, 1)}
    assert all(r.overspend_probability > 0.8 if r.member_id % 2 else r.overspend_probability < 0.2 for r in found)


def test_no_worse_than_the_common_share_on_the_newest_month(spark):
    totals = frames.member_totals(RawTables(spark, data_dir("sf0.1"))).select(
        "*", (F.col("year") * 12 + F.col("month")).alias("at"),
        F.coalesce(F.col("total_expense") > F.col("monthly_budget"), F.lit(False)).cast("double").alias("over"))
    newest = totals.agg(F.max("at")).first()[0]
    earlier, last = totals.where(F.col("at") < newest), totals.where(F.col("at") == newest)
    share = earlier.agg(F.avg("over")).first()[0]
    errors = last.join(overspend_forecast(earlier), "member_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("over") - F.col("overspend_probability")) ** 2).alias("forecast"),
        F.avg((F.col("over") - share) ** 2).alias("common")).first()
    assert errors.n >= 100 and errors.forecast <= 1.02 * errors.common


def test_empty_and_null_input(spark):
    assert overspend_forecast(spark.createDataFrame([], COLUMNS)).collect() == []
    rows = overspend_forecast(spark.createDataFrame([(1, 2024, 12, None, None), (None, None, None, None, None)], COLUMNS))
    assert {(r.member_id, r.forecast_month, r.overspend_probability) for r in rows.collect()} == {
        (1, dt.date(2025, 1, 1), 0.0), (None, dt.date(2025, 1, 1), 0.0)}
