"""Full snapshot exports of tables as headed CSV.

Each run writes ``<root>/<table>/<table>_<UTC yyyyMMddTHHmmss>/`` and fails if
that folder exists, so an export never overwrites an earlier one.  Text is
written as is (no trimming), quoted only when needed with doubled quotes,
and nulls as empty fields; reading an export back by header with the
table's schema gives exactly its rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.functions.snapshots import run_token

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def export_folder(root: str, table: str, at: _dt.datetime) -> str:
    return f"{root.rstrip('/')}/{table}/{table}_{run_token(at)}"


def export_snapshot(df: DataFrame, root: str, table: str, at: _dt.datetime) -> tuple[str, int]:
    """Write one table's snapshot; returns its folder and the rows written."""
    folder = export_folder(root, table, at)
    seen = Observation(f"export_{table}_{run_token(at)}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
        .options(**CSV_OPTIONS).csv(folder)
    return folder, int(seen.get["rows"])


# Reading: an unquoted empty field is null and a quoted empty field ("") is
# empty text.  The reader's null token is set to a character that never
# occurs in the data, so only truly empty fields become null.
READ_NULL_TOKEN = "\u0000"


def read_snapshot(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export back by header with the table's schema; text may hold line breaks."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", READ_NULL_TOKEN)
            .option("enforceSchema", "false").option("mode", "FAILFAST").option("multiLine", "true").csv(folder))
