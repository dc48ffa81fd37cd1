"""Typical ways of spending, learned from all members."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILES = 4
# Cells of the map per standard deviation, and how far it reaches to either side.
CELLS, REACH = 40, 4
ROUNDS = 100


def member_averages(member_spending: DataFrame) -> DataFrame:
    """Mean monthly expense and spending ratio of each member; null where no month has a value."""
    mean = F.try_divide(F.sum("total_expense").cast("double"), F.count("total_expense").cast("double"))
    return member_spending.groupBy("member_id").agg(mean.alias("avg_expense"), F.avg("spending_ratio").alias("avg_spending_ratio"))


def spending_profiles(members: DataFrame) -> DataFrame:
    """``members`` (see ``member_averages``) sorted into profiles 1 to 4 of members who spend alike.

    Both means are compared by their order of magnitude, in standard deviations,
    so neither the currency nor the unit matters.  Members are counted on a map of
    these two scales, whose size doesn't grow with the table; the profiles are the
    centres of that map (k-means), begun from its quarters, and so don't depend on
    the order of rows.  A member without one of the means has no profile.
    """
    scales = [_magnitude("avg_expense"), _magnitude("avg_spending_ratio")]
    known = F.col("avg_expense").isNotNull() & F.col("avg_spending_ratio").isNotNull()
    spread = members.where(known).agg(*[f(s) for s in scales for f in (F.mean, F.stddev_pop)]).first()
    cells = [_cell(scale, spread[2 * i], spread[2 * i + 1]) for i, scale in enumerate(scales)]
    counts = members.where(known).groupBy(cells[0].alias("x"), cells[1].alias("y")).count().orderBy("x", "y").collect()
    if not counts:
        return members.withColumn("profile", F.lit(None).cast("int"))
    points = np.array([(r.x, r.y) for r in counts], float)
    centres = _centres(points, np.array([r["count"] for r in counts], float))
    distances = F.array(*[F.pow(cells[0] - float(x), 2) + F.pow(cells[1] - float(y), 2) for x, y in centres])
    nearest = F.array_position(distances, F.array_min(distances)).cast("int")
    return members.withColumn("profile", F.when(known, nearest))


def _magnitude(name: str) -> Column:
    """A scale on which equal steps are equal factors; null for values of zero or less."""
    return F.log(F.when(F.col(name) > 0, F.col(name)))


def _cell(scale: Column, mean: float | None, deviation: float | None) -> Column:
    """Place on the map; what lies beyond its ends, or has no magnitude, is at the end."""
    places = F.round((scale - (mean or 0.0)) / (deviation or 1.0) * CELLS)
    return F.coalesce(F.greatest(F.lit(-REACH * CELLS), F.least(F.lit(REACH * CELLS), places)), F.lit(-REACH * CELLS)).cast("int")


def _centres(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Four centres of weighted points, such that each is the mean of the points nearest to it."""
    centres = np.array([(x, y) for x in _quartiles(points[:, 0], weights) for y in _quartiles(points[:, 1], weights)])
    for _ in range(ROUNDS):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([np.average(points[nearest == k], axis=0, weights=weights[nearest == k]) if (nearest == k).any() else centres[k]
                          for k in range(PROFILES)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return centres


def _quartiles(values: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    share = np.cumsum(weights[order]) / weights.sum()
    return tuple(values[order][np.searchsorted(share, q)] for q in (0.25, 0.75))
