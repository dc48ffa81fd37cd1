"""Time-of-day normalisation.

Order times are stored as text.  Some early hours lack the leading zero
(``9:05:00``), which would split an hourly report into ``9:`` and ``09``
buckets.  :func:`pad_time_of_day` rewrites every valid time to ``HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:mm:ss or HH:mm:ss, surrounded by optional white space (space, tab, CR, LF, form feed).
_TIME = r"^[ \t\r\n\f]*(\d{1,2}):([0-5]\d):([0-5]\d)[ \t\r\n\f]*\z"


def pad_time_of_day(text: Column) -> Column:
    """``HH:mm:ss`` for a valid ``H:mm:ss``/``HH:mm:ss`` (hour 0-23), else null.

    Idempotent: a padded value maps to itself.
    """
    hour = F.regexp_extract(text, _TIME, 1)
    padded = F.concat_ws(
        ":",
        F.lpad(hour, 2, "0"),
        F.regexp_extract(text, _TIME, 2),
        F.regexp_extract(text, _TIME, 3),
    )
    return F.when(text.rlike(_TIME) & (hour.cast("int") <= 23), padded)


def hour_of_day(padded: Column) -> Column:
    """The two-character hour of a padded time, null when the time is null."""
    return F.substring(padded, 1, 2)
