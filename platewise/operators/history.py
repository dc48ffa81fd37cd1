"""The states that a member went through, from uploads that overwrite each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("first_name", "surname", "sex", "email", "city_id", "monthly_budget")


def member_states(members: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per member and distinct consecutive state, with the time it held.

    ``members`` gives each member's first state, from an unknown time on
    (null ``valid_from``); ``landed`` the later ones by ``landed_at``.  Of
    several lines for a member at one time the highest ``line_no`` counts, then
    the greatest ``file_path``.  A state equal to the one before it is no change.
    """
    state = F.struct(*STATE)
    first = members.select("member_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), state.alias("state"))
    later = landed.groupBy("member_id", F.col("landed_at").alias("valid_from")).agg(
        F.max_by(state, F.struct("line_no", "file_path")).alias("state"))
    in_time = Window.partitionBy("member_id").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag("state").over(in_time)
    changes = (first.unionByName(later)
               .withColumn("is_change", before.isNull() | ~before.eqNullSafe(F.col("state")))
               .where("is_change"))
    until = F.lead("valid_from").over(in_time)
    return changes.select("member_id", *[F.col(f"state.{c}").alias(c) for c in STATE], "valid_from",
                          until.alias("valid_to"), until.isNull().alias("is_current"))
