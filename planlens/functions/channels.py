"""Channel expansion: GT, MT and ALL report rows from channel-split metrics.

Rules, per report row:

* GT and MT take that channel's value; ALL takes GT + MT.
* The export distribution plan (channel ``EXP``) is added once to each of
  the three rows, so it is never double counted in ALL.
* Channel-less metrics repeat the same value in all three rows: never sum
  the ``channel`` column of a mart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlens.config import CHANNELS, REPORT_CHANNELS


def report_channels() -> Column:
    """Array of the report channels, to explode each metric row into."""
    return F.array(*[F.lit(c) for c in REPORT_CHANNELS])


def feeds_report_channel(source: Column, report: Column) -> Column:
    """Whether a metric row with channel ``source`` counts in report row ``report``."""
    return (
        source.isNull()
        | (source == F.lit("EXP"))
        | (source == report)
        | ((report == F.lit("ALL")) & source.isin(*CHANNELS))
    )


def channel_pick(gt: Column, mt: Column, channel: Column) -> Column:
    """GT/MT/ALL value from two per-channel columns, NULL as 0."""
    g, m = F.coalesce(gt, F.lit(0.0)), F.coalesce(mt, F.lit(0.0))
    return F.when(channel == "GT", g).when(channel == "MT", m).otherwise(g + m)
