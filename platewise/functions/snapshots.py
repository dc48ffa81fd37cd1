"""Export-instant expressions.

Every full export of an operational table lands under a folder named
``<table>_<UTC yyyyMMddTHHmmss>``; the row's ``export_file`` keeps that path.
The token is fixed-width, so comparing tokens as text orders exports in time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The yyyyMMddTHHmmss token of an export folder, e.g. food_orders_20240101T021500/.
_TOKEN = r"_(\d{8}T\d{6})/"
_PARTS = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$"


def export_token(export_file: Column) -> Column:
    """The ``yyyyMMddTHHmmss`` token of an export path (empty text when absent).

    An empty token sorts before every real one, so a path without a token
    is only ever "newest" when no export carries one.
    """
    return F.regexp_extract(export_file, _TOKEN, 1)


def token_instant(token: Column) -> Column:
    """``timestamp_ntz`` of a ``yyyyMMddTHHmmss`` token (UTC wall clock)."""
    part = [F.regexp_extract(token, _PARTS, i).cast("int") for i in range(1, 7)]
    return F.try_make_timestamp_ntz(*part)


def run_token(at) -> str:
    """The ``yyyyMMddTHHmmss`` token of a Python UTC datetime."""
    return at.strftime("%Y%m%dT%H%M%S")
