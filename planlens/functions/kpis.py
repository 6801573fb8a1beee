"""The twelve service-level, gap and stock-cover ratios.

Each ratio is 0 when any measure in its guard is 0; it is neither rounded
nor capped, and a negative zero is reported as 0. The gap ratios K1 and K3
divide by the distribution plan, as the planning team reads every gap
against it. Stock cover is in days of a six-day trading week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output name, formula over the measure columns, and the measures whose zero
# makes the ratio 0.
KPI_SPECS = [
    ("persen_salfo_vs_stm_gap", "(stm - salfo) / fdis_plan * 100", ["fdis_plan"]),
    ("persen_sl_salfo", "stm / salfo * 100", ["stm", "salfo"]),
    ("persen_fdos_vs_sta_gap", "(sta - fdos_plan) / fdis_plan * 100", ["fdis_plan"]),
    ("persen_sl_fdos", "sta / fdos_plan * 100", ["fdos_plan", "sta"]),
    ("persen_fdos_upd_vs_sta", "sta / fdos_upd * 100", ["fdos_upd", "sta"]),
    ("persen_fdis_vs_std_gap", "(std - fdis_plan) / fdis_plan * 100", ["fdis_plan"]),
    ("persen_sl_fdis", "std / fdis_plan * 100", ["fdis_plan", "std"]),
    ("persen_fdis_upd_vs_std", "std / fdis_upd * 100", ["fdis_upd", "std"]),
    ("persen_fdis_conf_vs_std", "std / fdis_conf * 100", ["std", "fdis_conf"]),
    ("persen_fdis_plan_vs_fdis_conf", "fdis_conf / fdis_plan * 100", ["fdis_conf", "fdis_plan"]),
    ("scd_ibn", "stock_ibn / avg5sta * 6", ["stock_ibn", "avg5sta"]),
    ("scd_subdist", "stock_subdist / avg5stm * 6", ["stock_subdist", "avg5stm"]),
]

KPI_COLUMNS = [name for name, _, _ in KPI_SPECS]


def kpi_sql(name: str) -> str:
    """One KPI as a SQL expression over the measure columns (double inputs)."""
    for kname, formula, guard in KPI_SPECS:
        if kname == name:
            zero = " OR ".join(f"{g} = 0" for g in guard)
            # Adding 0 turns a negative zero into 0 and leaves every other number as it is.
            return f"CASE WHEN {zero} THEN 0.0D ELSE CAST({formula} AS DOUBLE) + 0.0D END"
    raise KeyError(name)


def kpi(name: str) -> Column:
    """One KPI as a Column over the measure columns of the current row."""
    return F.expr(kpi_sql(name))


def with_kpis(df: DataFrame) -> DataFrame:
    """Append the twelve KPI columns computed from the row's own measures."""
    return df.selectExpr("*", *[f"{kpi_sql(name)} AS {name}" for name in KPI_COLUMNS])
