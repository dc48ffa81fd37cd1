"""When members order and restaurants sell: activity over any span of days, streaks and unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_activity(orders: DataFrame) -> DataFrame:
    """Who was active on each day, as bit maps: activity_date, bucket, members.

    A member's id is a bit in the map of its bucket.  Maps of several days can be
    merged, so they answer any span of days exactly.
    """
    known = orders.where(F.col("order_date").isNotNull() & F.col("member_id").isNotNull())
    return known.groupBy(F.col("order_date").alias("activity_date"), F.bitmap_bucket_number("member_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("member_id")).alias("members"))


def active_members(daily: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each calendar day, the distinct members active in the spans of days that end with it.

    Each bucket gets a row for every day that one of its active days can reach,
    so that the maps of a span are neighbours in its window.  Days on which the
    longest span holds nobody are left out.
    """
    longest = max(spans)
    buckets = daily.groupBy("bucket").agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("own_last"))
    end = F.least(F.date_add("own_last", longest - 1), F.col("newest"))
    calendar = buckets.join(_newest(daily, "activity_date")).select("bucket", F.explode(F.sequence("first", end)).alias("activity_date"))
    days = calendar.join(daily, ["bucket", "activity_date"], "left")
    in_time = Window.partitionBy("bucket").orderBy(F.unix_date("activity_date"))
    counted = days.select("activity_date", *[
        F.bitmap_count(F.bitmap_or_agg("members").over(in_time.rangeBetween(1 - span, 0))).alias(_active(span)) for span in spans])
    summed = counted.groupBy("activity_date").agg(*[F.sum(_active(span)).alias(_active(span)) for span in spans])
    return summed.where(F.col(_active(longest)) > 0)


def _active(span: int) -> str:
    return f"active_{span}_day" + ("s" if span > 1 else "")


def _newest(days: DataFrame, date: str) -> DataFrame:
    """The newest date of all, as one row to be sent to every task."""
    return F.broadcast(days.agg(F.max(date).alias("newest")))


def orders_by_day(orders: DataFrame, who: str) -> DataFrame:
    """Orders of each ``who`` (a column of ids) on each day that has any; rows without id or date are left out."""
    known = orders.where(F.col("order_date").isNotNull() & F.col(who).isNotNull())
    return known.groupBy(who, "order_date").agg(F.count(F.lit(1)).alias("order_count"))


def order_streaks(member_days: DataFrame, days: int = 30) -> DataFrame:
    """Each member's longest possible runs of order dates with gaps of at most ``days`` days.

    A streak is open if the newest order of all is within reach of its end.
    ``member_days`` has a row for each member and date (see ``orders_by_day``), so
    a member with very many orders has no more rows than there are dates.
    """
    in_time = Window.partitionBy("member_id").orderBy("order_date")
    gap = F.datediff("order_date", F.lag("order_date").over(in_time))
    begins = member_days.withColumn("begins", F.when(gap <= days, 0).otherwise(1))
    streaks = begins.withColumn("streak", F.sum("begins").over(in_time)).groupBy("member_id", "streak").agg(
        F.min("order_date").alias("streak_start"), F.max("order_date").alias("streak_end"),
        F.sum("order_count").alias("order_count"), F.count(F.lit(1)).alias("order_days"))
    return streaks.join(_newest(member_days, "order_date")).select(
        "member_id", "streak_start", "streak_end", "order_count", "order_days",
        (F.datediff("newest", "streak_end") <= days).alias("is_open"))


def unusual_days(restaurant_days: DataFrame, weeks: int = 8, factor: int = 3) -> DataFrame:
    """Days on which a restaurant had far more or fewer orders than on that weekday before.

    The calendar of a restaurant runs from its first order to the newest order of
    all; days without orders count as zero.  A day is unusual if it differs from
    the median of the same weekday in the ``weeks`` weeks before by more than
    ``factor`` times their median deviation (1 at least) and that median isn't zero.
    """
    spans = restaurant_days.groupBy("restaurant_id").agg(F.min("order_date").alias("first"))
    calendar = spans.join(_newest(restaurant_days, "order_date")).select(
        "restaurant_id", F.explode(F.sequence("first", "newest")).alias("order_date"))
    days = calendar.join(restaurant_days, ["restaurant_id", "order_date"], "left").fillna(0, ["order_count"])
    before = Window.partitionBy("restaurant_id", F.dayofweek("order_date")).orderBy("order_date").rowsBetween(-weeks, -1)
    judged = (days.withColumn("earlier", F.collect_list("order_count").over(before)).where(F.size("earlier") == weeks)
              .withColumn("typical_orders", _median(F.col("earlier")))
              .withColumn("usual_deviation", F.greatest(F.lit(1.0), _median(F.transform("earlier", lambda n: F.abs(n - F.col("typical_orders")))))))
    return judged.where((F.col("typical_orders") > 0)
                        & (F.abs(F.col("order_count") - F.col("typical_orders")) > factor * F.col("usual_deviation"))
                        ).select("restaurant_id", "order_date", "order_count", "typical_orders", "usual_deviation")


def _median(values: Column) -> Column:
    """The middle of an array without nulls, or the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))).cast("double") / 2
