"""Merges of landed files and whole-layer refreshes; the landed lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from platewise.plans import frames, landed, loads, oracle, refresh
from platewise.sources.tables import ALL_TABLES, RawTables

FIRST, SECOND = dt.datetime(2025, 7, 1, 9), dt.datetime(2025, 7, 2, 9)
MEMBERS = "landing/members/members.csv"
TOTALS = "landing/monthly_member_totals/totals.csv"
LINES = "file_path string, landed_at timestamp_ntz, line_no bigint, line string"
HEADER = "id,first_name,surname,sex,email,city_id,monthly_budget"


def write_table(spark, folder, name, rows):
    """Rows given as dicts, in the columns that table ``name`` has."""
    schema = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").schema
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema) \
        .write.parquet(f"{folder}/{name}.parquet")


def staged(path, landed_at, *lines):
    return [{"file_path": path, "landed_at": landed_at, "line_no": i, "line": x} for i, x in enumerate(lines, 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    ann = {"id": 1, "first_name": "Ann", "surname": "Lee", "sex": "F", "email": "a@x", "city_id": 1,
           "monthly_budget": D("100.00")}
    write_table(spark, root, "members", [ann, ann, ann | {"id": 2, "first_name": "Bo"}])
    july = {"member_id": 1, "year": 2025, "month": 7, "city": "Rome", "order_count": 1, "total_expense": D("5.00")}
    write_table(spark, root, "monthly_member_totals", [july, july, july | {"month": 6}])
    write_table(spark, root, "staged_lines", [
        *staged(MEMBERS, FIRST, HEADER, "1,Ann,Lee,F,a@x,1,100.00", "1,Ann,Lee,F,a@x,2,100.00", "3,Cy,Poe,M,c@x,1,7.00"),
        *staged(MEMBERS, SECOND, HEADER, "1,Ann,Lee,F,a@x,1,100.00", "not,a,member"),
        *staged(TOTALS, FIRST, "member_id,first_name", "1,Ann,Lee,F,a@x,Rome,2025,7,2,2,100.00,9.00,91.00,1.00",
                "2,Bo,Lee,F,a@x,Rome,2025,7,1,1,100.00,3.00,97.00,1.00", "1,short"),
    ])
    return root


def test_loading_again_adds_only_new_file_versions(spark, tmp_path):
    def load(*lines):
        folder = str(tmp_path / "raw")
        spark.createDataFrame(list(lines), LINES).write.mode("overwrite").parquet(f"{folder}/staged_lines.parquet")
        spark.catalog.refreshByPath(folder)
        returned = loads.csv_skip_bad_rows(spark, folder).collect()
        stored = spark.table("raw.orders_landed").where(F.col("stage") == folder).collect()
        return sorted(r.order_id for r in returned), sorted(r.order_id for r in stored)

    old = ("landing/orders/a.csv", FIRST, 1, "7,2025-07-01,12:00:00,1,2,9.50")
    bad = ("landing/orders/a.csv", FIRST, 2, "8,someday,12:00:00,1,2,9.50")
    new = ("landing/orders/a.csv", SECOND, 1, "9,2025-07-01,12:00:00,1,2,9.50")
    assert load(old, bad) == ([7], [7])
    assert load(old, bad) == ([7], [7])
    assert load(old, bad, new) == ([9], [7, 9])


def test_members_upsert(spark, folder):
    rows = loads.members_upsert(spark, folder).collect()
    assert sorted((r.member_id, r.first_name, r.city_id) for r in rows) == [(1, "Ann", 1), (2, "Bo", 1), (3, "Cy", 1)]
    bad = spark.table("quarantine.members_lines").collect()
    assert [(r.landed_at, r.line_no) for r in bad] == [(SECOND, 3)]


def test_member_totals_upsert(spark, folder):
    rows = loads.member_totals_upsert(spark, folder).collect()
    assert sorted((r.member_id, r.month, r.total_expense) for r in rows) == [
        (1, 6, D("5.00")), (1, 7, D("9.00")), (2, 7, D("3.00"))]
    assert [r.line for r in spark.table("quarantine.member_totals_lines").collect()] == ["1,short"]


def test_member_history_keeps_overwritten_states(spark, folder):
    rows = loads.member_history(spark, folder).collect()
    assert sorted(((r.member_id, r.city_id, r.valid_from, r.valid_to, r.is_current) for r in rows), key=repr) == sorted([
        (1, 1, None, FIRST, False), (1, 2, FIRST, SECOND, False), (1, 1, SECOND, None, True),
        (2, 1, None, None, True), (3, 1, FIRST, None, True)], key=repr)


def test_current_states_are_the_merged_members(spark):
    root = data_dir("odd")
    current = loads.member_history(spark, root).where("is_current").select(*loads.MEMBER_COLUMNS)
    merged = loads.members_upsert(spark, root)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


# Stored tables and the reference SQL that gives their rows.
SILVER = {"orders": "silver_conform", "orders_with_commission": "silver_order_commission",
          "orders_enriched": "orders_enriched", "order_details": "current_order_details",
          "order_details_enriched": "order_details_enriched", "members": "current_members",
          "members_enriched": "members_enriched", "member_totals": "current_member_totals",
          "member_spending": "silver_member_spending"}
STAGING = ("orders_enriched", "order_details_enriched", "members_enriched", "member_totals")
MARTS = ("revenue_by_restaurant", "revenue_by_cuisine", "revenue_by_city", "revenue_by_hour", "revenue_by_meal_type",
         "revenue_by_month", "member_budget_status", "top_spenders", "overspend_risk_segments", "spending_by_city")
GOLD = {("gold", n): f"gold_{n}" for n in ("revenue_by_cuisine", "revenue_by_restaurant", "revenue_by_city",
                                           "top_spenders", "spending_by_city")}
SILVER_LAYER = {("silver", n): job for n, job in SILVER.items()}
MART_LAYER = {("mart", n): f"mart_{n}" for n in MARTS}
TOP = {("report", n): n for n in ("top10_restaurants", "top10_spenders")}
AUDIT = {("audit", "raw_row_counts"): "row_count_audit"}


@pytest.mark.parametrize("job, tables", [
    (refresh.layer_publish, GOLD),
    (refresh.silver_build, SILVER_LAYER),
    (refresh.sql_warehouse_refresh, AUDIT | {("staging", n): SILVER[n] for n in STAGING} | MART_LAYER),
    (refresh.notebook_medallion_refresh, SILVER_LAYER | GOLD | TOP),
    (refresh.full_refresh, AUDIT | SILVER_LAYER | MART_LAYER | GOLD | TOP),
])
def test_refresh_lists_every_table_with_its_rows(spark, job, tables):
    root = data_dir("odd")
    con = duckdb.connect()
    for table in ALL_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    expected = {key: con.execute(f"SELECT count(*) FROM ({oracle.ORACLE_SQL[name]})").fetchone()[0]
                for key, name in tables.items()}
    rows = job(spark, root).collect()
    assert {(r.layer, r.table_name): r.row_count for r in rows} == expected and len(rows) == len(expected)


def test_landed_data_reaches_every_report(spark):
    root = data_dir("odd")
    moved = landed.landed_data_refresh(spark, root).collect()
    merged = loads.orders_upsert(spark, root)
    current = frames.orders(RawTables(spark, root))
    for report in ("revenue_by_cuisine", "revenue_by_city", "revenue_by_hour", "revenue_by_month"):
        rows = [r for r in moved if r.report == report]
        assert sum(r.count_after or 0 for r in rows) == merged.count()
        assert sum(r.count_before or 0 for r in rows) == current.count()
    months = {str(r.order_month): (r.total_orders, r.total_revenue)
              for r in spark.table("mart.revenue_by_month").collect() if r.order_month}
    assert months == {r.group_value: (r.count_after, r.amount_after)
                      for r in moved if r.report == "revenue_by_month" and r.group_value and r.count_after}
