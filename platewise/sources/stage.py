"""Landed CSV files: listing, version selection and typed, validated loading.

The stage is modelled as a table of text lines: ``file_path`` (relative to
the stage root), ``landed_at`` (when that version of the file landed),
``line_no`` (1-based) and ``line`` (without its newline).  A *version* is
all lines of one (file_path, landed_at).  :func:`read_stage` builds this
table from a folder of files; tables delivered as lines are used directly.

Loading is validated line by line with the expressions of
:mod:`platewise.functions.csvtext`, so a line is good or bad the same way
whether a query counts rows or collects them.  Per-version facts (newest
version of a path, a file's first line, a file's bad-line count) are small
aggregations joined back, never windows over a whole file, so a very large
file does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.functions import csvtext as csv
from platewise.functions.timeofday import pad_time_of_day

ORDERS_FOLDER = "landing/orders/"
MEMBERS_FOLDER = "landing/members/"
TOTALS_FOLDER = "landing/monthly_member_totals/"

# Header line of headed new-order files.
ORDERS_HEADER = "id,date,hour,member_id,restaurant_id,total_order"
ORDER_FIELDS = ("id", "date", "hour", "member_id", "restaurant_id", "total_order")
MEMBER_FIELDS = ("id", "first_name", "surname", "sex", "email", "city_id", "monthly_budget")
TOTALS_FIELDS = ("member_id", "first_name", "surname", "sex", "email", "city", "year", "month",
                 "order_count", "meals_count", "monthly_budget", "total_expense", "balance",
                 "commission")

VERSION = ("file_path", "landed_at")
LINE_ID = ("file_path", "landed_at", "line_no")


# --- reading a folder of files ------------------------------------------------

def read_stage(spark: SparkSession, stage_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Lines of every file under ``stage_dir``, or of ``paths`` there (file_path relative to it).

    Files are read line by line and stay splittable, so a large file is
    spread over many tasks.  Line numbers are still exact: each file block
    (split) is read in order within one task, so a line's position in its
    block comes from a per-task row id, and a running sum of line counts
    over the blocks of a file (one row per block) gives each block's first
    line number.  Only ``\\n`` ends a line, as in the whole-file reading of
    :func:`lines_of_files`; a final CR stays in the line.  ``landed_at`` is
    the file's modification time; ``is_first`` marks the first non-empty
    line of each file.
    """
    root = stage_dir.rstrip("/") + "/"
    relative = F.regexp_replace(F.col("_metadata.file_path"),
                                r"^.*?" + _quote_regex(_strip_scheme(root)), "")
    raw = (spark.read.format("text").option("lineSep", "\n")
           .option("recursiveFileLookup", "true").load(paths or stage_dir))
    lines = raw.select(
        relative.alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("line"),
    )
    version_block = [*VERSION, "_block"]
    blocks = lines.groupBy(*version_block).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_rid").alias("_rid0"),
        F.min(F.when(csv.strip_cr(F.col("line")) != "", F.col("_rid"))).alias("_text_rid"),
    )
    earlier = (Window.partitionBy(*VERSION).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    first_text = F.col("_before") + F.col("_text_rid") - F.col("_rid0") + 1
    blocks = blocks.withColumn(
        "_first", F.min(first_text).over(Window.partitionBy(*VERSION))
    ).select(*version_block, "_before", "_rid0", "_first")
    line_no = (F.col("_before") + F.col("_rid") - F.col("_rid0") + 1).cast("bigint")
    return (lines.join(blocks, version_block, "inner")
            .select("file_path", "landed_at", line_no.alias("line_no"), "line",
                    F.coalesce(line_no == F.col("_first"), F.lit(False)).alias("is_first")))


def lines_of_files(files: DataFrame, stage_dir: str) -> DataFrame:
    """Explode whole-file text rows (batch or streaming) into stage lines.

    Besides the four stage columns this adds ``is_first`` (the line is the
    first non-empty line of its file), computed inside the file's row, so
    streaming queries need no aggregation to find a file's header.
    """
    root = stage_dir.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    relative = F.regexp_replace(path, r"^.*?" + _quote_regex(_strip_scheme(root)), "")
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = F.when(F.col("value") != "", F.split(body, "\n", -1)).otherwise(F.array().cast("array<string>"))
    files = files.select(
        relative.alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        lines.alias("lines"),
    ).withColumn("_first", F.array_position(F.transform("lines", lambda x: csv.strip_cr(x) != ""), True))
    exploded = files.select("file_path", "landed_at", "_first", F.posexplode("lines").alias("pos", "line"))
    return exploded.select("file_path", "landed_at", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                           "line", ((F.col("pos") + 1) == F.col("_first")).alias("is_first"))


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if ":" in path.split("/", 1)[0] else path.lstrip("/")


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


# --- versions -----------------------------------------------------------------

def in_folder(lines: DataFrame, folder: str) -> DataFrame:
    return lines.where(F.col("file_path").startswith(folder))


def _pick_versions(lines: DataFrame, pick) -> DataFrame:
    chosen = lines.groupBy("file_path").agg(pick("landed_at").alias("landed_at"))
    return lines.join(chosen, list(VERSION), "left_semi")


def newest_versions(lines: DataFrame) -> DataFrame:
    """Only the newest version of each path (what the stage holds now)."""
    return _pick_versions(lines, F.max)


def manifest(lines: DataFrame) -> DataFrame:
    """file_path, landed_at, line_count, size_bytes of each path's newest version."""
    current = newest_versions(lines)
    return current.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"),
    )


# --- splitting ----------------------------------------------------------------

def split_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines with ``text`` (no final CR), ``fields`` and ``n_fields``."""
    text = csv.strip_cr(F.col("line"))
    out = lines.withColumn("text", text).where(F.col("text") != "")
    fields = csv.split_fields(F.col("line"))
    return out.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def mark_first_lines(split: DataFrame) -> DataFrame:
    """Adds ``is_first``: the line is the first non-empty line of its version.

    Lines read from files already carry the flag; otherwise the first line
    number per version is aggregated and joined back.
    """
    if "is_first" in split.columns:
        return split
    firsts = split.groupBy(*VERSION).agg(F.min("line_no").alias("_first_no"))
    return (split.join(firsts, list(VERSION), "left")
            .withColumn("is_first", F.col("line_no") == F.col("_first_no")).drop("_first_no"))


# --- new-order lines ------------------------------------------------------------

def _order_values(get) -> dict[str, Column]:
    return {
        "order_id": csv.parse_long(get("id")),
        "order_date": csv.parse_date(get("date")),
        "order_hour": pad_time_of_day(get("hour")),
        "member_id": csv.parse_long(get("member_id")),
        "restaurant_id": csv.parse_long(get("restaurant_id")),
        "total_order": csv.parse_cents(get("total_order")),
    }


def _order_reason(get, values: dict[str, Column], n_fields: Column) -> Column:
    raw = {"order_id": "id", "order_date": "date", "order_hour": "hour", "member_id": "member_id",
           "restaurant_id": "restaurant_id", "total_order": "total_order"}
    bad_value = F.lit(False)
    for out, src in raw.items():
        bad_value = bad_value | csv.unparsed(get(src), values[out])
    return (F.when(n_fields != len(ORDER_FIELDS), "field_count")
            .when(get("id").isNull(), "null_id")
            .when(bad_value, "bad_value"))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Typed new-order lines by position, header lines skipped, with a ``reason``.

    ``reason`` is null for a good line, else ``field_count`` (not six
    fields), ``null_id`` or ``bad_value`` (a present value that does not
    parse: integer ids, ``yyyy-MM-dd`` date, ``H:mm:ss``/``HH:mm:ss`` time
    with hour 0-23, total with at most two decimals).
    """
    split = split_lines(lines).where(F.col("text") != ORDERS_HEADER)

    def get(name: str) -> Column:
        return csv.field(F.col("fields"), ORDER_FIELDS.index(name))

    values = _order_values(get)
    return split.select(*LINE_ID, "line", *[v.alias(k) for k, v in values.items()],
                        _order_reason(get, values, F.col("n_fields")).alias("reason"))


ORDER_ROW = ("order_id", "order_date", "order_hour", "member_id", "restaurant_id", "total_order")


def good_orders(parsed: DataFrame) -> DataFrame:
    """Loadable order rows: the six order columns plus file_path and line_no."""
    return parsed.where(F.col("reason").isNull()).select(*ORDER_ROW, "file_path", "line_no")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: file_path, landed_at, line_no, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*LINE_ID, "line", "reason")


def load_counts(parsed: DataFrame) -> DataFrame:
    """Per file version: rows loaded and lines rejected."""
    return parsed.groupBy(*VERSION).agg(
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )


def strict_order_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headed order files bound by header name, loaded whole or not at all.

    Returns (rows, rejected files).  Only versions whose first line is the
    order header load; each data field is found by its header name, with
    ``date`` and ``hour`` becoming ``order_date`` and ``order_hour``.  One
    bad data line keeps its whole file out; such files are listed with
    their number of bad lines.
    """
    split = mark_first_lines(split_lines(lines))
    headers = (split.where(F.col("is_first") & (F.col("text") == ORDERS_HEADER))
               .select(*VERSION, F.col("fields").alias("header")))
    body = (split.join(headers, list(VERSION), "inner")
            .where(~F.col("is_first") & (F.col("text") != ORDERS_HEADER)))

    def get(name: str) -> Column:
        return F.get(F.col("fields"), F.array_position(F.col("header"), name).cast("int") - 1)

    values = _order_values(get)
    parsed = body.select(*LINE_ID, *[v.alias(k) for k, v in values.items()],
                         _order_reason(get, values, F.col("n_fields")).alias("reason"))
    per_file = parsed.groupBy(*VERSION).agg(F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
    rejected = per_file.where(F.col("bad_lines") > 0)
    rows = parsed.join(rejected, list(VERSION), "left_anti")
    return rows.select(*ORDER_ROW, "file_path", "line_no"), rejected


# --- member and monthly-total lines ----------------------------------------------

MEMBER_ROW = ("id", "first_name", "surname", "sex", "email", "city_id", "monthly_budget")


def parse_member_lines(lines: DataFrame) -> DataFrame:
    """Member lines after each version's header, by position, with a ``reason``.

    Values: the first seven fields (missing ones null, extra ignored); an
    id, city_id or budget that does not parse is null.  ``reason`` marks a
    line that a strict load refuses: not seven fields, no integer id, or a
    present city_id/budget that does not parse.
    """
    split = mark_first_lines(split_lines(lines)).where(~F.col("is_first"))

    def get(name: str) -> Column:
        return csv.field(F.col("fields"), MEMBER_FIELDS.index(name))

    typed = {
        "id": csv.parse_long(get("id")),
        "first_name": get("first_name"),
        "surname": get("surname"),
        "sex": get("sex"),
        "email": get("email"),
        "city_id": csv.parse_long(get("city_id")),
        "monthly_budget": csv.parse_decimal(get("monthly_budget"), 18, 2),
    }
    reason = (F.when(F.col("n_fields") != len(MEMBER_FIELDS), "field_count")
              .when(typed["id"].isNull(), "bad_id")
              .when(csv.unparsed(get("city_id"), typed["city_id"])
                    | csv.unparsed(get("monthly_budget"), typed["monthly_budget"]), "bad_value"))
    return split.select(*LINE_ID, "line", *[v.alias(k) for k, v in typed.items()],
                        reason.alias("reason"))


TOTALS_TYPES = {
    "member_id": "long", "first_name": None, "surname": None, "sex": None, "email": None,
    "city": None, "year": "int", "month": "int", "order_count": "long", "meals_count": "long",
    "monthly_budget": (18, 2), "total_expense": (18, 2), "balance": (18, 2), "commission": (18, 6),
}


def parse_total_lines(lines: DataFrame) -> DataFrame:
    """Monthly-total lines after each version's header, typed, with a ``reason``.

    Good lines have fourteen fields in the table's order, integer
    member_id, year and month, and every other number parseable or null.
    """
    split = mark_first_lines(split_lines(lines)).where(~F.col("is_first"))
    typed, bad = {}, F.lit(False)
    for i, (name, kind) in enumerate(TOTALS_TYPES.items()):
        raw = csv.field(F.col("fields"), i)
        if kind is None:
            value = raw
        elif kind == "long":
            value = csv.parse_long(raw)
        elif kind == "int":
            value = csv.parse_int(raw)
        else:
            value = csv.parse_decimal(raw, *kind)
        typed[name] = value
        if kind is not None:
            bad = bad | csv.unparsed(raw, value)
    key_missing = typed["member_id"].isNull() | typed["year"].isNull() | typed["month"].isNull()
    reason = (F.when(F.col("n_fields") != len(TOTALS_FIELDS), "field_count")
              .when(key_missing, "bad_key")
              .when(bad, "bad_value"))
    return split.select(*LINE_ID, "line", *[v.alias(k) for k, v in typed.items()],
                        reason.alias("reason"))


# --- typed loads with an inferred schema ------------------------------------------

def infer_types(values: DataFrame, columns) -> dict[str, str]:
    """Spark type per text column: bigint, decimal(38,0), double, date or string.

    One aggregation checks every column at once (a single pass); only the
    one-row summary reaches the driver.
    """
    checks = []
    for c in columns:
        v = F.col(c)
        checks += [
            F.bool_and(v.isNull() | v.rlike(csv.INTEGER_PATTERN)).alias(f"{c}__int"),
            F.bool_and(v.isNull() | v.try_cast("bigint").isNotNull()).alias(f"{c}__fits"),
            F.bool_and(v.isNull() | v.try_cast("decimal(38,0)").isNotNull()).alias(f"{c}__wide"),
            F.bool_and(v.isNull() | v.rlike(csv.DECIMAL_PATTERN)).alias(f"{c}__num"),
            F.bool_and(v.isNull() | v.rlike(csv.DATE_PATTERN)).alias(f"{c}__date"),
            F.count(v).alias(f"{c}__n"),
        ]
    summary = values.agg(*checks).first()
    types = {}
    for c in columns:
        if not summary[f"{c}__n"]:
            types[c] = "string"
        elif summary[f"{c}__int"]:
            # Ids too large for BIGINT keep all their digits.
            types[c] = "bigint" if summary[f"{c}__fits"] else "decimal(38,0)" if summary[f"{c}__wide"] else "string"
        elif summary[f"{c}__num"]:
            types[c] = "double"
        elif summary[f"{c}__date"]:
            types[c] = "date"
        else:
            types[c] = "string"
    return types


def inferred_csv(lines: DataFrame, header: list[str] | None = None) -> DataFrame:
    """Data lines (after each version's header) typed by inference per column.

    ``header`` names the columns wanted, all that any header has by default (see
    ``header_columns``); each file version's own first line tells where they are,
    and a column it lacks is null.  Integer-only columns become BIGINT (DECIMAL
    or text where too large), numeric ones DOUBLE, ``yyyy-MM-dd`` ones DATE and the
    rest stay text, as a header-and-infer CSV read would give.
    """
    header = header_columns(lines) if header is None else header
    split = mark_first_lines(split_lines(lines))
    named = split.where("is_first").select("file_path", "landed_at", F.transform(_column_names(), F.lower).alias("names"))
    rows = split.where(~F.col("is_first")).join(named, ["file_path", "landed_at"])
    # Plain names while the types are found: those in the files may hold any character.
    plain = {f"value_{i}": c for i, c in enumerate(header)}
    place = lambda c: F.array_position("names", F.lower(F.lit(c))).cast("int")
    raw = rows.select(*LINE_ID, *[F.when(place(c) > 0, F.get("fields", place(c) - 1)).alias(p) for p, c in plain.items()])
    types = infer_types(raw, plain)
    return raw.select(*[F.col(p).try_cast(types[p]).alias(c) for p, c in plain.items()], "file_path", "line_no")


def _column_names() -> Column:
    """A column name for each of a header's ``fields``.

    A blank one is named by its place, and one that is there already, or that the
    rows have besides the file's columns, gets its place as an ending.
    """
    taken = F.array(F.lit("file_path"), F.lit("line_no"))

    def name(field: Column, place: Column) -> Column:
        earlier = F.concat(taken, F.transform(F.slice("fields", F.lit(1), place), lambda f: F.lower(F.trim(f))))
        number = (place + 1).cast("string")
        return (F.when(F.coalesce(F.trim(field), F.lit("")) == "", F.concat(F.lit("column_"), number))
                .when(F.coalesce(F.array_contains(earlier, F.lower(F.trim(field))), F.lit(False)), F.concat(F.trim(field), F.lit("_"), number))
                .otherwise(F.trim(field)))

    return F.transform("fields", name)


def header_columns(lines: DataFrame) -> list[str]:
    """Every column that a header of the files has, in the order of their places; case doesn't tell names apart."""
    headers = mark_first_lines(split_lines(lines)).where(F.col("is_first"))
    columns = (headers.select(F.posexplode(_column_names()).alias("place", "name"))
               .groupBy(F.lower("name")).agg(F.min("place").alias("place"), F.mode("name", True).alias("name")))
    return [row["name"] for row in columns.orderBy("place", "name").collect()]


# --- loads straight from a stage folder ----------------------------------------------

def load_order_files(spark: SparkSession, stage_dir: str) -> tuple[DataFrame, DataFrame]:
    """Tolerant load of the order files in a stage folder: (good rows, quarantined lines)."""
    parsed = parse_order_lines(in_folder(read_stage(spark, stage_dir), ORDERS_FOLDER))
    return good_orders(parsed), bad_lines(parsed)


def load_member_files(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Member files of a stage folder by position, unparsable values null."""
    parsed = parse_member_lines(in_folder(read_stage(spark, stage_dir), MEMBERS_FOLDER))
    return parsed.select(*MEMBER_ROW, "file_path", "line_no")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files read by header name with Spark's type inference.

    Inference reads the data once more before the load; prefer a fixed
    schema for large or recurring loads.
    """
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("escape", '"').option("nullValue", "NULL").csv(path))
