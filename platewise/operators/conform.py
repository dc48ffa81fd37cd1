"""Silver conforming: clean types and values without dropping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.timeofday import pad_time_of_day


def conform_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``order_hour`` rewritten as ``HH:mm:ss`` (null if unreadable).

    Padding matters for the hourly report, which groups on the first two
    characters of the time.  Applying it twice changes nothing.
    """
    return orders.withColumn("order_hour", pad_time_of_day(F.col("order_hour")))


def conform_meals(meals: DataFrame) -> DataFrame:
    """Menu rows keyed ``meal_id`` with ``hot_cold`` reduced to ``Hot``/``Cold``/null.

    The flag is compared after trimming white space and ignoring case.
    """
    flag = F.lower(F.regexp_replace(F.col("hot_cold"), r"^[ \t\r\n\f]+|[ \t\r\n\f]+\z", ""))
    return meals.select(
        F.col("id").alias("meal_id"), "restaurant_id", "serve_type_id", "meal_type_id",
        F.when(flag == "hot", "Hot").when(flag == "cold", "Cold").alias("hot_cold"),
        "meal_name", "price",
    )
