"""Jobs over landed files: validated loads, quarantine, manifests and upserts.

The stage arrives as the ``staged_lines`` table of the raw folder (the text
of every landed file version).  Loads that read "the stage as it is now" use
each path's newest version; upserts apply every version in landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import budgets, history, snapshots
from platewise.operators.upsert import upsert
from platewise.plans import frames
from platewise.plans.concurrent import run_all
from platewise.sources import stage
from platewise.sources.lake import Lake
from platewise.sources.tables import RawTables


def _stage_now(raw: RawTables, folder: str) -> DataFrame:
    return stage.newest_versions(stage.in_folder(raw.staged_lines, folder))


def _all_versions(raw: RawTables, folder: str) -> DataFrame:
    return stage.in_folder(raw.staged_lines, folder)


def _not_yet_loaded(lake: Lake, rows: DataFrame) -> DataFrame:
    """The rows of file versions that the raw orders table doesn't have."""
    if not lake.spark.catalog.tableExists("raw.orders_landed"):
        return rows
    version = ["stage", *stage.VERSION]
    return rows.join(lake.table("raw", "orders_landed").select(*version).distinct(), version, "left_anti")


def csv_skip_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged new-order files, setting bad lines aside.

    Appends the good rows of file versions that are new to the raw orders
    table, so that earlier loads stay and loading twice adds nothing.  Also
    stores the bad lines and a per-file count of loaded and rejected lines.
    Returns the good rows of all files that are in the stage now.
    """
    parsed = stage.parse_order_lines(_stage_now(RawTables(spark, root), stage.ORDERS_FOLDER))
    good = parsed.where(F.col("reason").isNull()).select(
        F.lit(root.rstrip("/")).alias("stage"), *stage.LINE_ID, *stage.ORDER_ROW)
    lake = Lake(spark)
    for layer in ("quarantine", "audit", "raw"):
        lake.ensure_layer(layer)
    run_all({
        "bad": lambda: lake.publish(stage.bad_lines(parsed), "quarantine", "orders_lines"),
        "counts": lambda: lake.publish(stage.load_counts(parsed), "audit", "orders_load_counts"),
        "good": lambda: lake.append(_not_yet_loaded(lake, good), "raw", "orders_landed"),
    })
    return stage.good_orders(parsed)


def landing_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landed order file: lines loaded and lines set aside by the tolerant load."""
    parsed = stage.parse_order_lines(_stage_now(RawTables(spark, root), stage.ORDERS_FOLDER))
    return stage.load_counts(parsed)


def order_drop_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Staged new-order lines that cannot be loaded, with the reason."""
    parsed = stage.parse_order_lines(_stage_now(RawTables(spark, root), stage.ORDERS_FOLDER))
    return stage.bad_lines(parsed)


def csv_typed(spark: SparkSession, root: str) -> DataFrame:
    """Staged member files by position with a fixed schema; unparsable values null."""
    parsed = stage.parse_member_lines(_stage_now(RawTables(spark, root), stage.MEMBERS_FOLDER))
    rows = parsed.select(*stage.MEMBER_ROW, "file_path", "line_no")
    return Lake(spark).publish(rows, "raw", "members_landed")


def csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Staged member files read by header with column types inferred from values."""
    return stage.inferred_csv(_stage_now(RawTables(spark, root), stage.MEMBERS_FOLDER))


def csv_strict_rename(spark: SparkSession, root: str) -> DataFrame:
    """Headed new-order files bound by column name, each file loaded whole or not at all.

    Writes the loaded rows and the list of rejected files; returns the rows.
    """
    rows, rejected = stage.strict_order_files(_stage_now(RawTables(spark, root), stage.ORDERS_FOLDER))
    lake = Lake(spark)
    for layer in ("quarantine", "raw"):
        lake.ensure_layer(layer)
    stored = run_all({
        "rejected": lambda: lake.publish(rejected, "quarantine", "orders_rejected_files"),
        "rows": lambda: lake.publish(rows, "raw", "orders_landed_strict"),
    })
    return stored["rows"]


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Files waiting in the stage with their size and arrival time."""
    return stage.manifest(RawTables(spark, root).staged_lines)


# --- upserts --------------------------------------------------------------------

def _merge(lake: Lake, parsed: DataFrame, current: DataFrame, keys: list[str], columns: tuple[str, ...],
           bad_table: str, table: str) -> DataFrame:
    """Merge the good lines into ``current``, store the result in silver and the bad lines in quarantine."""
    for layer in ("quarantine", "silver", "staging"):
        lake.ensure_layer(layer)
    # Stored, so that the lines are split and typed once for all that is made from them.
    parsed = lake.publish(parsed, "staging", bad_table)
    merged = upsert(current, parsed.where(F.col("reason").isNull()), keys, columns)
    stored = run_all({
        "bad": lambda: lake.publish(stage.bad_lines(parsed), "quarantine", bad_table),
        "merged": lambda: lake.publish(merged, "silver", table),
    })
    return stored["merged"]


def merge_orders(lake: Lake, raw: RawTables, current: DataFrame | None = None) -> DataFrame:
    """Current orders (or the given ones) merged with every landed version of the order files."""
    parsed = stage.parse_order_lines(_all_versions(raw, stage.ORDERS_FOLDER))
    current = frames.orders(raw, whole=True) if current is None else current
    return _merge(lake, parsed, current, ["order_id"], stage.ORDER_ROW, "orders_upsert_lines", "orders_merged")


MEMBER_COLUMNS = ("member_id", "first_name", "surname", "sex", "email", "city_id", "monthly_budget")


def landed_members(raw: RawTables) -> DataFrame:
    """Parsed member lines of every landed version, with a ``reason`` where a line is bad."""
    return stage.parse_member_lines(_all_versions(raw, stage.MEMBERS_FOLDER)).withColumnRenamed("id", "member_id")


def merge_members(lake: Lake, raw: RawTables) -> DataFrame:
    """Uploaded members merged with every landed version of the member files."""
    return _merge(lake, landed_members(raw), frames.members(raw, whole=True), ["member_id"], MEMBER_COLUMNS,
                  "members_lines", "members_merged")


def merge_member_totals(lake: Lake, raw: RawTables, current: DataFrame | None = None) -> DataFrame:
    """Uploaded monthly totals (or the given ones) merged with every landed version of their files."""
    parsed = stage.parse_total_lines(_all_versions(raw, stage.TOTALS_FOLDER))
    current = frames.member_totals(raw, whole=True) if current is None else current
    return _merge(lake, parsed, current, list(snapshots.MEMBER_TOTALS_KEY), stage.TOTALS_FIELDS,
                  "member_totals_lines", "member_totals_merged")


def orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current orders merged by id with every good landed order line."""
    return merge_orders(Lake(spark), RawTables(spark, root))


def members_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Members merged by id with every good landed member line."""
    return merge_members(Lake(spark), RawTables(spark, root))


def member_totals_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals merged by member and month with every good landed totals line."""
    return merge_member_totals(Lake(spark), RawTables(spark, root))


def member_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each member with the time it held, also of overwritten member files."""
    raw, lake = RawTables(spark, root), Lake(spark)
    parsed = landed_members(raw)
    for layer in ("quarantine", "silver"):
        lake.ensure_layer(layer)
    states = history.member_states(frames.members(raw, whole=True), parsed.where(F.col("reason").isNull()))
    stored = run_all({
        "bad": lambda: lake.publish(stage.bad_lines(parsed), "quarantine", "members_lines"),
        "states": lambda: lake.publish(states, "silver", "member_history"),
    })
    return stored["states"]


def historic_budget_status(spark: SparkSession, root: str) -> DataFrame:
    """Each member's monthly spending against the budget that applied when the month ended."""
    return budgets.historic_budget_status(orders_upsert(spark, root), member_history(spark, root))
