"""Landed-file loading, CSV export round trip, seed-load rules, the lake and the streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D
from platewise.operators import enrich
from platewise.sources import stage
from platewise.sources.export import export_snapshot, read_snapshot
from platewise.sources.lake import Lake

LANDED = dt.datetime(2025, 7, 3, 15, 0)


def lines_frame(spark, files):
    """Stage lines from {path: [line, ...]} (landed at one instant)."""
    rows = [(path, LANDED, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp_ntz, line_no bigint, line string")


# Eight order lines made up for the test: plain, NULL tokens, empty fields, quoted empty,
# quoted values, a bad number, a short row and a long row.
EIGHT = [
    "1,2025-07-03,12:00:00,5,7,10.50\r",
    "2,2025-07-03,NULL,NULL,7,NULL\r",
    "3,2025-07-03,,,,\r",
    '4,"",9:15:00,5,7,""\r',
    '5,"2025-07-03","13:00:00","5","7","12.00"\r',
    "6,2025-07-03,12:00:00,5,7,abc\r",
    "7,2025-07-03,12:00:00\r",
    "8,2025-07-03,12:00:00,5,7,1.00,extra\r",
]


def test_tolerant_load_keeps_five_and_rejects_three(spark):
    parsed = stage.parse_order_lines(lines_frame(spark, {"landing/orders/a.csv": EIGHT}))
    good, bad = stage.good_orders(parsed), stage.bad_lines(parsed)
    assert good.count() == 5 and len(good.collect()) == 5
    assert bad.count() == 3 and len(bad.collect()) == 3
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {6: "bad_value", 7: "field_count", 8: "field_count"}
    by_id = {r.order_id: r for r in good.collect()}
    assert by_id[4].order_hour == "09:15:00" and by_id[4].order_date is None
    assert by_id[1].total_order == D("10.50")


def test_quoted_comma_inside_number_is_bad(spark):
    line = '5,"2025-07-03","13:00:00","5","7","1,000"'
    parsed = stage.parse_order_lines(lines_frame(spark, {"landing/orders/a.csv": [line]})).first()
    assert parsed.reason == "bad_value"


def test_carriage_returns_inside_values_are_not_line_ends(spark):
    # Lines made up for the test: a CR inside the id, two final CRs, a CR inside quotes.
    files = {"landing/orders/a.csv": ["1\r,2025-07-01,12:00:00,5,7,1.00", "2,2025-07-01,12:00:00,5,7,1.00\r\r",
                                      "3,2025-07-01,12:00:00,5,7,1.00\r"]}
    parsed = {r.line_no: r for r in stage.parse_order_lines(lines_frame(spark, files)).collect()}
    assert parsed[1].reason == "bad_value" and parsed[2].reason == "bad_value"
    assert parsed[3].reason is None and parsed[3].total_order == D("1.00")
    members = {"landing/members/m.csv": ["id,first_name,surname,sex,email,city_id,monthly_budget",
                                         '10,"A\rB",Lee,F,a@x,3,500.0']}
    row = stage.parse_member_lines(lines_frame(spark, members)).first()
    assert row.first_name == "A\rB" and row.reason is None


def test_header_lines_are_skipped_and_first_line_marks(spark):
    files = {"landing/orders/h.csv": [stage.ORDERS_HEADER + "\r", "9,2025-07-01,08:00:00,1,2,3.00\r", ""]}
    parsed = stage.parse_order_lines(lines_frame(spark, files)).collect()
    assert [(r.order_id, r.reason) for r in parsed] == [(9, None)]


def test_strict_load_is_all_or_nothing_per_file(spark):
    files = {
        "landing/orders/good.csv": [stage.ORDERS_HEADER, "1,2025-07-01,8:00:00,1,2,3.00"],
        "landing/orders/bad.csv": [stage.ORDERS_HEADER, "2,2025-07-01,08:00:00,1,2,3.00", "3,x,08:00:00,1,2,3"],
        "landing/orders/noheader.csv": ["4,2025-07-01,08:00:00,1,2,3.00"],
    }
    rows, rejected = stage.strict_order_files(lines_frame(spark, files))
    assert [(r.order_id, r.order_hour) for r in rows.collect()] == [(1, "08:00:00")]
    assert [(r.file_path, r.bad_lines) for r in rejected.collect()] == [("landing/orders/bad.csv", 1)]


def test_member_lines_by_position(spark):
    files = {"landing/members/m.csv": [
        "id,first_name,surname,sex,email,city_id,monthly_budget\r",
        '10,Ann,"Lee, ""Jr""",F,a@x,3,500.0\r',
        "11,Bob,Ray,M,b@x,abc,600\r",
        "12,Cy\r",
    ]}
    rows = {r.line_no: r for r in stage.parse_member_lines(lines_frame(spark, files)).collect()}
    assert rows[2].surname == 'Lee, "Jr"' and rows[2].monthly_budget == D("500.00") and rows[2].reason is None
    assert rows[3].city_id is None and rows[3].reason == "bad_value"
    assert rows[4].email is None and rows[4].reason == "field_count"
    assert set(rows) == {2, 3, 4}


def test_manifest_counts_newest_version_bytes(spark):
    df = spark.createDataFrame(
        [("landing/orders/x.csv", dt.datetime(2025, 7, 1), 1, "ab"),
         ("landing/orders/x.csv", dt.datetime(2025, 7, 2), 1, "é"),
         ("landing/orders/x.csv", dt.datetime(2025, 7, 2), 2, "c\r")],
        "file_path string, landed_at timestamp_ntz, line_no bigint, line string")
    out = stage.manifest(df).collect()
    assert [(r.landed_at, r.line_count, r.size_bytes) for r in out] == [(dt.datetime(2025, 7, 2), 2, 6)]


def test_export_round_trip(spark, tmp_path):
    # Text values made up for the test: commas, quotes, spaces, empty and null.
    rows = [(1, "a,b", D("1.50"), dt.date(2024, 1, 2)), (2, 'say "hi" ', None, None),
            (3, "", D("0.00"), dt.date(2025, 7, 1)), (4, None, D("-2.25"), None),
            (5, "a\nb", None, None), (6, "a\rb", None, None), (7, "a\r\nb\n", None, None)]
    schema = "id bigint, name string, price decimal(18,2), day date"
    df = spark.createDataFrame(rows, schema)
    at = dt.datetime(2025, 7, 1, 2, 15, tzinfo=dt.timezone.utc)
    folder, written = export_snapshot(df, str(tmp_path), "things", at)
    assert written == 7 and folder.endswith("things/things_20250701T021500")
    back = read_snapshot(spark, folder, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    try:
        export_snapshot(df, str(tmp_path), "things", at)
        raise AssertionError("an existing export folder must not be overwritten")
    except Exception as err:
        assert "already exists" in str(err).lower() or "path_already_exists" in str(err).lower()


def test_lake_publish_keeps_old_versions(spark, tmp_path):
    lake = Lake(spark, root=str(tmp_path / "lake"))
    first = lake.publish(spark.range(3), "gold", "numbers")
    assert first.count() == 3
    second = lake.publish(spark.range(5), "gold", "numbers")
    assert second.count() == 5 and lake.table("gold", "numbers").count() == 5
    versions = os.listdir(tmp_path / "lake" / "gold" / "numbers")
    assert len(versions) == 2
    listing = lake.listing("gold", ["numbers"]).collect()
    assert [(r.layer, r.table_name, r.row_count) for r in listing] == [("gold", "numbers", 5)]


def _land(stage_dir: str, rel: str, text: str, when: dt.datetime) -> None:
    path = os.path.join(stage_dir, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_a_lake_keeps_as_many_of_its_own_versions_as_told(spark, tmp_path):
    root = str(tmp_path / "lake")
    Lake(spark, root).publish(spark.range(1), "kept_layer", "numbers")
    lake = Lake(spark, root, keep=2)
    for n in (2, 3, 4):
        stored = lake.publish(spark.range(n), "kept_layer", "numbers")
    versions = [spark.read.parquet(str(p)).count() for p in (tmp_path / "lake/kept_layer/numbers").iterdir()]
    assert sorted(versions) == [1, 3, 4]
    assert stored.count() == lake.table("kept_layer", "numbers").count() == 4


def test_a_defined_view_follows_its_table_and_gives_way_to_one(spark, tmp_path):
    lake = Lake(spark, root=str(tmp_path))
    lake.publish(spark.range(2).selectExpr("id", "id * 2 AS x"), "gold", "base")
    view = lake.define("gold", "narrow", "base", ["x"])
    assert sorted(r.x for r in view.collect()) == [0, 2]
    lake.publish(spark.range(3).selectExpr("id", "id * 2 AS x"), "gold", "base")
    assert lake.table("gold", "narrow").count() == 3
    lake.publish(spark.range(5), "gold", "narrow")
    assert lake.table("gold", "narrow").columns == ["id"]
    assert lake.define("gold", "narrow", "base", ["x"]).columns == ["x"]


def test_read_stage_numbers_lines(spark, tmp_path):
    stage_dir = str(tmp_path / "stage")
    _land(stage_dir, "landing/orders/a.csv", "\r\nx,y\r\nz\r\n", dt.datetime(2025, 7, 1, 8))
    rows = stage.read_stage(spark, stage_dir).orderBy("line_no").collect()
    assert [(r.file_path, r.line_no, r.line, r.is_first) for r in rows] == [
        ("landing/orders/a.csv", 1, "\r", False), ("landing/orders/a.csv", 2, "x,y\r", True),
        ("landing/orders/a.csv", 3, "z\r", False)]
    assert rows[0].landed_at == dt.datetime(2025, 7, 1, 8)


def test_read_stage_numbers_lines_across_file_splits(spark, tmp_path):
    stage_dir = str(tmp_path / "stage")
    body = "\n\r\n" + "".join(f"{i},2025-07-01,9:00:00,{i % 7},{i % 3},{i}.50\r\n" if i % 5 else "\n"
                              for i in range(1, 400)) + "last-without-newline"
    _land(stage_dir, "landing/orders/big.csv", body, dt.datetime(2025, 7, 1, 8))
    _land(stage_dir, "landing/orders/small.csv", "id\nx\n\n", dt.datetime(2025, 7, 2, 8))
    _land(stage_dir, "landing/orders/empty.csv", "", dt.datetime(2025, 7, 3, 8))
    _land(stage_dir, "landing/orders/blank_tail.csv", "id\r\n\r\n", dt.datetime(2025, 7, 4, 8))
    whole = stage.lines_of_files(spark.read.format("text").option("wholetext", "true")
                                 .option("recursiveFileLookup", "true").load(stage_dir), stage_dir)
    key = ["file_path", "line_no"]
    expected = [tuple(r) for r in whole.orderBy(key).collect()]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        split = stage.read_stage(spark, stage_dir)
        assert split.rdd.getNumPartitions() > 10
        got = [tuple(r) for r in split.select(*whole.columns).orderBy(key).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == len(expected) > 400
    assert got == expected


ORDERS = ("order_id bigint, order_date date, order_hour string, member_id bigint, restaurant_id bigint, "
          "total_order decimal(18,2)")


def _restaurants(spark):
    return enrich.RestaurantTables(
        spark.createDataFrame([(1, "Uno", 1, 1, D("0.10")), (2, "Due", 2, 1, D("0.20"))],
                              "id int, restaurant_name string, restaurant_type_id int, city_id int, "
                              "income_persentage decimal(10,6)"),
        spark.createDataFrame([(1, "Pizza"), (2, "Grill")], "id int, restaurant_type string"),
        spark.createDataFrame([(1, "Rome")], "id int, city string"))


def test_loads_from_a_stage_folder(spark, tmp_path):
    stage_dir = str(tmp_path / "stage")
    _land(stage_dir, "landing/orders/a.csv", "1,2025-07-01,9:00:00,1,2,3.00\r\n2,x,9:00:00,1,2,3.00\r\n",
          dt.datetime(2025, 7, 1, 9))
    _land(stage_dir, "landing/members/m.csv", "id,first_name,surname,sex,email,city_id,monthly_budget\n"
          "5,Ann,Lee,F,a@x,NULL,500.0\n", dt.datetime(2025, 7, 1, 9))
    good, bad = stage.load_order_files(spark, stage_dir)
    assert [(r.order_id, r.order_hour, r.line_no) for r in good.collect()] == [(1, "09:00:00", 1)]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(2, "bad_value")]
    members = stage.load_member_files(spark, stage_dir).collect()
    assert [(r.id, r.city_id, r.monthly_budget) for r in members] == [(5, None, D("500.00"))]
    inferred = stage.read_csv_inferred(spark, f"{stage_dir}/landing/members")
    assert dict(inferred.dtypes)["id"] == "int" and inferred.first().city_id is None


def test_concurrent_publishes_of_one_table(spark, tmp_path):
    from platewise.plans.concurrent import run_all
    lake = Lake(spark, root=str(tmp_path / "lake"))
    lake.ensure_layer("gold")
    own = run_all({str(i): (lambda i=i: lake.publish(spark.range(i + 1), "gold", "same")) for i in range(6)})
    assert [own[str(i)].count() for i in range(6)] == [1, 2, 3, 4, 5, 6]
    assert lake.table("gold", "same").count() in range(1, 7)
    assert len(os.listdir(tmp_path / "lake" / "gold" / "same")) == 6


def test_inferred_member_load_types(spark):
    header = ",".join(stage.MEMBER_FIELDS)
    files = {"landing/members/a.csv": [header + "\r", "1,Ann,Lee,F,a@x,3,500.0\r", "2,Bo,Ray,M,,NULL,600\r"],
             "landing/members/b.csv": [header, "3,Cy,Doe,F,c@x,4,700.5"]}
    lines = lines_frame(spark, files)
    names = stage.header_columns(lines)
    assert names == list(stage.MEMBER_FIELDS)
    out = stage.inferred_csv(lines, names)
    types = dict(out.dtypes)
    assert (types["id"], types["city_id"], types["monthly_budget"], types["email"]) == \
        ("bigint", "bigint", "double", "string")
    rows = sorted((r.id, r.city_id, r.monthly_budget, r.email) for r in out.collect())
    assert rows == [(1, 3, 500.0, "a@x"), (2, None, 600.0, None), (3, 4, 700.5, "c@x")]


def test_inferred_load_keeps_every_column(spark):
    """A column that few headers have, blank and repeated names, other cases and names with odd signs."""
    files = {"m/a.csv": ["id,name", "1,Ann"], "m/b.csv": ["id,name", "2,Bo"], "m/c.csv": ["ID,phone,name", "3,555,Cy"],
             "m/d.csv": ["id,name,", "4,Di,last"], "m/e.csv": ["id,id,file_path,`a.b`", "5,6,x,7.5"]}
    out = stage.inferred_csv(lines_frame(spark, files))
    assert sorted(out.columns) == sorted(["id", "name", "phone", "column_3", "id_2", "file_path_3", "`a.b`", "file_path", "line_no"])
    rows = {r["id"]: r for r in out.collect()}
    assert [rows[i]["name"] for i in range(1, 6)] == ["Ann", "Bo", "Cy", "Di", None]
    assert (rows[3]["phone"], rows[4]["column_3"], rows[5]["id_2"], rows[5]["file_path_3"], rows[5]["`a.b`"]) == (555, "last", 6, "x", 7.5)
    assert rows[5]["file_path"] == "m/e.csv"
