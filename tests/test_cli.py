"""The command-line runner."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from planlens.__main__ import available_jobs, main


def test_jobs_are_discovered():
    found = available_jobs()
    assert {"monthly_mart", "trend_mart", "trend_salfo", "hierarchy_rollup", "audit_not_null",
            "build_key_table", "weeks_per_period"} <= set(found)
    # Helpers that take other arguments are not jobs.
    assert not {"build_monthly_mart", "build_weekly_mart", "_raw", "_one_period"} & set(found)


def test_run_writes_result_and_never_replaces_an_existing_path(spark, sf001, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "weeks")
    assert main(["weeks_per_period", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "fiscal_weeks.parquet")) \
        .select("year", "period").distinct().count()
    with pytest.raises(AnalysisException):
        main(["weeks_per_period", sf001, "--output", out])
    assert main(["--list"]) == 0
    assert "monthly_mart" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["no_such_job", sf001, "--show", "1"])
