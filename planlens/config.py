"""Tenant settings shared by every layer."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Tenant:
    """Country ids and window lengths of one planning tenant.

    ``local_country`` products take the local distribution plan by channel;
    ``export_country`` products take the export plan, reported as channel
    ``EXP`` and added to every channel in the marts.
    """

    local_country: str = "120001"
    export_country: str = "120002"
    long_window: int = 13
    short_window: int = 5
    # Quantities are read in this type and summed exactly, then reported as doubles.
    quantity_type: str = "decimal(18,4)"

    @property
    def quantity_scale(self) -> int:
        """Digits after the decimal point of ``quantity_type``."""
        m = re.fullmatch(r"\s*decimal\(\s*\d+\s*,\s*(\d+)\s*\)\s*", self.quantity_type, re.IGNORECASE)
        if not m:
            raise ValueError(f"quantity_type must be decimal(p,s), got {self.quantity_type!r}")
        return int(m.group(1))

    def units_sql(self, expr: str) -> str:
        """SQL for a quantity as an exact whole number of 10^-scale units (BIGINT).

        The metric engine sums units: long sums run in generated code with
        fixed-width aggregation buffers, where sums of wide decimals do not,
        and stay exact (ANSI mode raises on overflow rather than wrapping).
        """
        return f"CAST(CAST({expr} AS {self.quantity_type}) * {10 ** self.quantity_scale} AS BIGINT)"

    def units_to_double_sql(self, expr: str) -> str:
        """SQL turning a sum of units back into a quantity, as a double.

        Gives the same double as casting the exact decimal sum (both are the
        correctly rounded value of the same number).
        """
        return f"(CAST({expr} AS DOUBLE) / {10 ** self.quantity_scale}.0D)"


DEFAULT_TENANT = Tenant()

# Sales channels of the marts: general trade, modern trade and both.
CHANNELS = ("GT", "MT")
REPORT_CHANNELS = ("GT", "MT", "ALL")
