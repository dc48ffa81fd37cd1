"""Raw tables of the food-ordering platform.

A raw folder holds one Parquet dataset per table, named ``<table>.parquet``.
The lookups and menus come from the operational database, orders and order
lines as full timestamped exports of it, members and monthly totals as
uploaded files, and ``staged_lines`` as the raw text of files that landed in
the object store after the last export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOOKUPS = ("cities", "restaurant_types", "meal_types", "serve_types")
DATABASE_TABLES = LOOKUPS + ("restaurants", "meals", "food_orders", "order_details")
FILE_TABLES = ("members", "monthly_member_totals")
ALL_TABLES = DATABASE_TABLES + FILE_TABLES + ("staged_lines",)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from a raw folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Named access to the raw tables of one folder: ``raw.food_orders`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
