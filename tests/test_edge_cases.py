"""Hand-built rows for the rules that the test tables hit rarely or never."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from platewise.functions import csvtext
from platewise.functions.timeofday import pad_time_of_day
from platewise.operators import enrich, marts, patterns, quality, reports, snapshots, subtotals, totals as member_totals
from platewise.operators.conform import conform_meals

TOTALS_SCHEMA = ("member_id bigint, first_name string, surname string, sex string, email string, city string, "
                 "year int, month int, order_count bigint, meals_count bigint, monthly_budget decimal(18,2), "
                 "total_expense decimal(18,2), balance decimal(18,2), commission decimal(18,6)")
ORDERS_SCHEMA = ("id bigint, order_date date, order_hour string, member_id bigint, restaurant_id bigint, "
                 "total_order decimal(18,2), export_file string")


def totals(spark, rows):
    full = [(m, "A", "B", "F", "a@x", city, y, mo, 1, 1, budget, expense, None, None)
            for m, city, y, mo, expense, budget in rows]
    return spark.createDataFrame(full, TOTALS_SCHEMA)


def export_path(token: str) -> str:
    return f"exports/food_orders/food_orders_{token}/part-000.csv"


def test_budget_status_flag_and_percent(spark):
    rows = [(1, "c", 2024, 1, D("400"), D("400")), (2, "c", 2024, 1, D("500"), D("400")),
            (3, "c", 2024, 1, D("10"), D("0")), (4, "c", 2024, 1, None, D("400")),
            (5, "c", 2024, 1, D("10"), None)]
    out = {r.member_id: (r.is_overspending, r.pct_of_budget_used)
           for r in marts.member_budget_status(totals(spark, rows)).collect()}
    assert out == {1: (False, D("100.0")), 2: (True, D("125.0")), 3: (True, None),
                   4: (False, None), 5: (False, None)}


def test_percent_rounds_half_away_from_zero(spark):
    rows = [(1, "c", 2024, 1, D("1.00"), D("16.00"))]  # 6.25 %
    out = marts.member_budget_status(totals(spark, rows)).first()
    assert out.pct_of_budget_used == D("6.3")


def test_commission_is_exact(spark):
    orders = spark.createDataFrame([(1, None, None, 7, 5, D("80.00"))],
                                   "order_id bigint, order_date date, order_hour string, member_id bigint, "
                                   "restaurant_id bigint, total_order decimal(18,2)")
    shops = spark.createDataFrame([(5, "Shop", 1, D("0.075"), 1)],
                                  "id bigint, restaurant_name string, restaurant_type_id bigint, "
                                  "income_persentage decimal(9,6), city_id bigint")
    types = spark.createDataFrame([(1, "Grill")], "id bigint, restaurant_type string")
    cities = spark.createDataFrame([(1, "Town")], "id bigint, city string")
    out = enrich.orders_with_commission(orders, enrich.restaurant_dimension(shops, types, cities)).first()
    assert out.commission_earned == D("6.00")


def test_unknown_restaurant_keeps_order_with_null_dimension(spark):
    orders = spark.createDataFrame([(1, None, None, 7, 99, D("10.00")), (2, None, None, 7, None, D("5.00"))],
                                   "order_id bigint, order_date date, order_hour string, member_id bigint, "
                                   "restaurant_id bigint, total_order decimal(18,2)")
    shops = spark.createDataFrame([(5, "Shop", 1, D("0.075"), 1)],
                                  "id bigint, restaurant_name string, restaurant_type_id bigint, "
                                  "income_persentage decimal(9,6), city_id bigint")
    types = spark.createDataFrame([(1, "Grill")], "id bigint, restaurant_type string")
    cities = spark.createDataFrame([(1, "Town")], "id bigint, city string")
    rows = enrich.enrich_orders(orders, enrich.restaurant_dimension(shops, types, cities)).collect()
    assert len(rows) == 2
    for r in rows:
        assert (r.restaurant_id, r.restaurant_name, r.restaurant_type, r.restaurant_city) == (None,) * 4


def test_unknown_meal_forms_null_group(spark):
    lines = spark.createDataFrame([(1, 1, 42)], "order_detail_id bigint, order_id bigint, meal_id bigint")
    meals = spark.createDataFrame([(1, 1, 1, 1, "Hot", "Soup", D("3.00"))],
                                  "id bigint, restaurant_id bigint, serve_type_id bigint, meal_type_id bigint, "
                                  "hot_cold string, meal_name string, price decimal(18,2)")
    kinds = spark.createDataFrame([(1, "Vegan")], "id bigint, meal_type string")
    courses = spark.createDataFrame([(1, "Main")], "id bigint, serve_type string")
    enriched = enrich.enrich_order_details(lines, enrich.meal_dimension(meals, kinds, courses))
    row = marts.revenue_by_meal_type(enriched).first()
    assert (row.meal_type, row.serve_type, row.times_ordered, row.total_revenue) == (None, None, 1, None)


def test_repeated_export_rows_count_once_and_newest_export_wins(spark):
    old, new = export_path("20240101T021500"), export_path("20250701T021500")
    rows = [
        (1, dt.date(2024, 1, 5), "9:05:00", 7, 5, D("10.00"), old),
        (1, dt.date(2024, 1, 5), "9:05:00", 7, 5, D("12.00"), new),   # corrected total
        (1, dt.date(2024, 1, 5), "9:05:00", 7, 5, D("12.00"), new),   # exact copy
        (2, dt.date(2024, 1, 6), "10:00:00", 7, 5, D("20.00"), old),  # deleted later
        (3, None, None, None, None, None, new),
    ]
    current = snapshots.current_orders(spark.createDataFrame(rows, ORDERS_SCHEMA))
    got = sorted((r.order_id, r.total_order) for r in current.collect())
    assert got == [(1, D("12.00")), (3, None)]


def test_member_in_two_cities(spark):
    rows = [(1, "North", 2024, 1, D("500"), D("400")), (1, "South", 2024, 2, D("500"), D("400"))]
    data = totals(spark, rows)
    top = marts.top_spenders(data).collect()
    assert sorted((r.city, r.months_overspent) for r in top) == [("North", 1), ("South", 1)]
    segments = marts.overspend_risk_segments(data).collect()
    assert [(r.months_overspent, r.num_members) for r in segments] == [(2, 1)]


def test_time_padding_and_hour_buckets(spark):
    df = spark.createDataFrame([("9:05:00",), ("09:40:00",), (" 7:00:00 ",), ("24:00:00",), ("9:5:00",),
                                ("abc",), (None,)], "t string")
    got = [r.p for r in df.select(pad_time_of_day(F.col("t")).alias("p")).collect()]
    assert got == ["09:05:00", "09:40:00", "07:00:00", None, None, None, None]
    again = df.select(pad_time_of_day(pad_time_of_day(F.col("t"))).alias("p")).collect()
    assert [r.p for r in again] == got
    orders = spark.createDataFrame([(1, "9:05:00", D("1.00")), (2, "09:40:00", D("2.00"))],
                                   "order_id bigint, order_hour string, total_order decimal(18,2)")
    hours = marts.revenue_by_hour(orders.withColumn("order_hour", pad_time_of_day(F.col("order_hour"))))
    assert [(r.hour_of_day, r.total_orders) for r in hours.collect()] == [("09", 2)]


def test_hot_cold_flag(spark):
    meals = spark.createDataFrame([(1, "Hot"), (2, " cold "), (3, "HOT\t"), (4, "warm"), (5, None)],
                                  "id bigint, hot_cold string")
    for c in ("restaurant_id", "serve_type_id", "meal_type_id", "meal_name", "price"):
        meals = meals.withColumn(c, F.lit(None))
    got = {r.meal_id: r.hot_cold for r in conform_meals(meals).collect()}
    assert got == {1: "Hot", 2: "Cold", 3: "Hot", 4: None, 5: None}


def test_top_k_tie_at_tenth_place_takes_lower_key(spark):
    rows = [(f"r{i:02d}", D(100 - i)) for i in range(9)] + [("zeta", D("50")), ("alpha", D("50"))]
    df = spark.createDataFrame(rows, "name string, revenue decimal(18,2)").repartition(7)
    top = reports.top_k(df, "revenue", ["name"], 10).collect()
    assert len(top) == 10 and top[-1].name == "alpha"


def test_csv_fields(spark):
    # Lines made up for the test: quoting, NULL tokens, short and long rows.
    lines = ['1,"a,b",NULL\r', '2,,"say ""hi"""', '"3","",x,y', '4']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.f for r in df.select(csvtext.split_fields(F.col("line")).alias("f")).collect()]
    assert got == [["1", "a,b", None], ["2", None, 'say "hi"'], ["3", None, "x", "y"], ["4"]]


def test_quality_checks_find_planted_violations(spark):
    parents = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (3, None)], "id bigint, city string")
    keys = quality.key_violations(parents, "cities").collect()
    assert sorted((r.key_value, r.row_count) for r in keys if r.key_value is not None) == [(1, 2)]
    assert [r.row_count for r in keys if r.key_value is None] == [1]
    nulls = quality.null_counts(parents, "cities", ["city"]).first()
    assert nulls.null_count == 1
    children = spark.createDataFrame([(10, 1), (11, 9), (12, None), (13, 9)], "id bigint, city_id bigint")
    orphans = quality.orphans(children, "restaurants", "city_id", parents).collect()
    assert [(r.missing_id, r.row_count) for r in orphans] == [(9, 2)]


def test_snapshot_changes_and_single_export(spark):
    old, new = export_path("20240101T021500"), export_path("20250701T021500")
    rows = [(1, None, None, None, None, D("1.00"), old), (1, None, None, None, None, D("2.00"), new),
            (2, None, None, None, None, D("3.00"), old), (3, None, None, None, None, D("4.00"), new),
            (4, None, None, None, None, None, old), (4, None, None, None, None, None, new)]
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    got = sorted(tuple(r) for r in reports.snapshot_changes(df).collect())
    assert got == [(1, "updated", D("1.00"), D("2.00")), (2, "deleted", D("3.00"), None),
                   (3, "inserted", None, D("4.00"))]
    assert reports.snapshot_changes(df.where(F.col("export_file") == new)).count() == 0


def test_late_orders_count_missed_exports(spark):
    e1, e2, e3 = (export_path(t) for t in ("20240101T021500", "20240201T021500", "20240301T021500"))
    rows = [
        (1, dt.date(2023, 12, 20), None, None, None, None, e3),  # missed e1 and e2
        (2, dt.date(2024, 1, 15), None, None, None, None, e2),   # on time in e2
        (2, dt.date(2024, 1, 15), None, None, None, None, e3),
        (3, dt.date(2024, 1, 15), None, None, None, None, e3),   # missed e2 only
        (4, dt.date(2024, 2, 29), None, None, None, None, e3),   # after e2: on time
        (5, None, None, None, None, None, e3),
        (6, dt.date(2023, 12, 1), None, None, None, None, e1),   # deleted after e1
    ]
    out = reports.late_orders(spark.createDataFrame(rows, ORDERS_SCHEMA)).collect()
    assert sorted((r.order_id, r.missed_exports) for r in out) == [(1, 2), (3, 1)]
    assert all(r.first_exported_at == dt.datetime(2024, 3, 1, 2, 15) for r in out)


def test_spending_trend_uses_the_previous_calendar_month_only(spark):
    rows = [(1, "X", 2024, 12, D("50.00"), D("100.00")), (1, "X", 2025, 1, D("80.00"), D("100.00")),
            (1, "X", 2025, 3, D("90.00"), D("100.00")), (2, "Y", 2025, 1, D("10.00"), D("0.00")),
            (2, "Y", 2025, 2, D("30.00"), D("60.00")), (None, "Z", 2025, 1, D("5.00"), D("10.00")),
            (None, "Z", 2025, 2, D("7.00"), D("10.00")), (3, "W", None, 2, D("1.00"), D("2.00"))]
    spending = enrich.member_spending(snapshots.current_member_totals(totals(spark, rows)))
    out = {(r.member_id, r.year, r.month): r for r in member_totals.spending_trend(spending).collect()}
    assert len(out) == len(rows)
    assert out[(1, 2025, 1)].prev_total_expense == D("50.00") and out[(1, 2025, 1)].expense_change == D("30.00")
    assert abs(out[(1, 2025, 1)].spending_ratio_change - 0.3) < 1e-12
    assert out[(1, 2025, 3)].prev_total_expense is None and out[(1, 2025, 3)].expense_change is None
    assert out[(1, 2024, 12)].prev_total_expense is None
    feb = out[(2, 2025, 2)]
    assert feb.prev_total_expense == D("10.00") and feb.prev_spending_ratio is None
    assert feb.spending_ratio_change is None and feb.expense_change == D("20.00")
    assert out[(None, 2025, 2)].prev_total_expense is None and out[(3, None, 2)].expense_change is None


def test_distinct_keys_are_spread_over_all_partitions(spark):
    rows = spark.range(1000).selectExpr("id div 2 AS id", "'x' AS name")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for whole in (False, True):
        once = snapshots.once_per_key(rows, ["id"], whole)
        assert once.count() == 500
        assert once.rdd.getNumPartitions() == partitions
    repeated = quality.key_violations(rows, "numbers")
    assert repeated.count() == 500
    assert repeated.rdd.getNumPartitions() == partitions


def member_exchanges(df):
    """The keys of each shuffle by member."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("hashpartitioning(")[1].split(")")[0] for line in plan.splitlines() if "hashpartitioning(" in line]
    return [[k.split("#")[0].strip() for k in key.split(",")[:-1]] for key in keys if "member_id#" in key]


def test_subtotals_deal_out_orders_by_member(spark):
    orders = spark.createDataFrame([("Rome", "Thai", "A", 1, D("2.00")), ("Rome", "Thai", "B", 1, D("3.00"))],
                                   "restaurant_city string, restaurant_type string, restaurant_name string, "
                                   "member_id long, total_order decimal(18,2)")
    result = subtotals.revenue_subtotals(orders)
    assert ["member_id"] in member_exchanges(result)
    assert [*subtotals.GROUPS, "member_id"] not in member_exchanges(result)
    rows = {(r.level, r.restaurant_name): (r.total_orders, r.num_members, r.total_revenue) for r in result.collect()}
    assert rows["all", None] == rows["city", None] == (2, 1, D("5.00")) and rows["restaurant", "A"] == (1, 1, D("2.00"))


def test_rebuilt_totals_shuffle_orders_by_member_only(spark):
    orders = spark.createDataFrame([(1, dt.date(2025, 7, 1), 5, 1, D("2.00")), (2, dt.date(2025, 7, 9), 5, 1, D("3.00"))],
                                   "order_id long, order_date date, member_id long, restaurant_id long, total_order decimal(18,2)")
    lines = spark.createDataFrame([(1,), (1,), (2,), (None,)], "order_id long")
    members = spark.createDataFrame([(5, "Ann", "Lee", "F", "a@x", 1, D("4.00"))], "member_id long, first_name string, "
                                    "surname string, sex string, email string, city_id long, monthly_budget decimal(18,2)")
    result = member_totals.rebuild_member_totals(
        orders, lines, members, spark.createDataFrame([(1, "Rome")], "id long, city string"),
        spark.createDataFrame([(1, D("0.1"))], "id long, income_persentage decimal(9,6)"))
    assert all(keys == ["member_id"] for keys in member_exchanges(result))
    row, = result.collect()
    assert (row.order_count, row.meals_count, row.total_expense, row.balance) == (2, 3, D("5.00"), D("-1.00"))


def test_orders_are_dealt_out_before_their_meals_are_paired(spark):
    lines = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (1, 7), (2, 6), (2, 5), (3, 5), (3, 99), (None, 5), (None, 7)],
                                  "order_id long, meal_id long")
    result = patterns.meals_ordered_together(lines, spark.createDataFrame([(5,), (6,), (7,)], "id long"), companions=1)
    plan = result._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert dealt and all("hashpartitioning(order_id#" in line for line in dealt)
    assert sorted(tuple(row) for row in result.collect()) == [(5, 1, 6, 2, 2 / 3), (6, 1, 5, 2, 1.0), (7, 1, 5, 1, 1.0)]
