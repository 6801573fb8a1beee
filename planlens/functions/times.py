"""Times without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value) -> Column:
    """A date, datetime or text as TIMESTAMP_NTZ, whatever the zones of Python and the session.

    Spark takes a Python datetime for an instant in Python's zone; text has none.
    """
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")
