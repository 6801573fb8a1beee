"""Publishing, late-row refresh, full rebuild, stream ingest and mart tests."""

import os
import subprocess
import sys
import tempfile
from datetime import datetime, timedelta

from compare import assert_same, duck
from pyspark.sql import functions as F

from planlens.operators import metrics
from planlens.operators.fiscal import period_window
from planlens.plans import jobs, marts, refresh
from planlens.session import publication_root, work_root
from planlens.sources.publish import (
    Layout,
    newest_publication,
    publish,
    read_parts,
    read_published,
    write_table,
)
from planlens.sources.raw import RawTables
from planlens.sources.staging_sql import SELLOUT_STREAM_INGEST_SQL
from planlens.streaming.sellout_ingest import ingest_available

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _assert_is_mart(rows, spark, data_dir, build=marts.monthly_mart):
    """``rows`` are those of the mart built in one go, without publishing."""
    raw = RawTables(spark, data_dir)
    want = build(metrics.anchored_facts(raw), raw.products, raw.hierarchy_names, raw.fiscal_weeks)
    rows = rows.select(*want.columns)
    assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()


def published_location(spark, root, name):
    return newest_publication(spark, root, name).parts[0].location


def test_publish_round_trip_and_pruning(spark, sf01):
    out = jobs.publish_marts(spark, sf01)
    _assert_is_mart(out, spark, sf01)
    root = publication_root(spark, sf01)
    one = read_published(spark, root, "monthly_mart").where("year = 2025 AND period = 6 AND channel = 'ALL'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    pruning = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "(year" in pruning and "(period" in pruning
    assert one.count() > 0


def test_mart_jobs_publish_partitioned_marts(spark, sf001):
    root = publication_root(spark, sf001)
    monthly = jobs.monthly_mart(spark, sf001)
    location = published_location(spark, root, "monthly_mart").replace("file:", "")
    assert any(d.startswith("year=") for d in os.listdir(location))
    assert monthly.count() == spark.read.parquet(location).count() > 0
    trend_rows = jobs.trend_mart(spark, sf001)
    location = published_location(spark, root, "trend_mart").replace("file:", "")
    assert any(d.startswith("metric=") for d in os.listdir(location))
    assert {r.metric for r in trend_rows.select("metric").distinct().collect()} <= set(jobs.trend.TREND_METRICS)


def test_publication_switches_only_after_all_writes(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    first = spark.range(3).withColumn("k", F.lit(1))
    publish(spark, root, {"t": (first, Layout(partition_by=("k",)))}, run_id="a")
    loc_a = published_location(spark, root, "t")
    broken = spark.range(3).withColumn("k", F.expr("raise_error('stop')"))
    try:
        publish(spark, root, {"u": (first, Layout()), "t": (broken, Layout())}, run_id="b")
    except Exception:
        pass
    # The failed run published nothing: readers still see run a.
    assert published_location(spark, root, "t") == loc_a
    assert read_published(spark, root, "t").count() == 3


def test_late_row_refresh_equals_full_build(spark, sf01):
    refreshed = jobs.late_row_refresh(spark, sf01)
    full = jobs.monthly_mart(spark, sf01).select(*jobs.LATE_REFRESH_COLUMNS)
    assert refreshed.exceptAll(full).count() == 0
    assert full.exceptAll(refreshed).count() == 0


def test_refresh_writes_only_late_periods(spark, sf01):
    raw = RawTables(spark, sf01)
    root = tempfile.mkdtemp(prefix="late-")
    cutoff = refresh.newest_arrival(raw) - timedelta(days=21)
    old = refresh.publish_as_of(spark, raw, root, cutoff)
    new = refresh.refresh_marts(spark, raw, root)
    touched = {tuple(r) for r in refresh.touched_periods(raw, cutoff, period_window(raw.fiscal_weeks)).collect()}
    assert 0 < len(touched) < 48
    for name, build in (("monthly_mart", marts.monthly_mart), ("weekly_mart", marts.weekly_mart)):
        kept, written = new[name].parts
        assert kept.location == old[name].parts[0].location and set(written.periods) == touched
        _assert_is_mart(read_parts(spark, new[name].parts), spark, sf01, build)
    # A second refresh finds nothing new.
    assert refresh.refresh_marts(spark, raw, root) == new
    assert all(refresh.restated_figures(spark, p, p).isEmpty() for p in new.values())


def test_restatement_lists_every_changed_figure(spark, sf001):
    since = datetime(2026, 6, 1)
    raw = RawTables(spark, sf001)
    known = RawTables(spark, sf001, refresh.feeds_loaded_until(raw, since))
    key = ["year", "period", "channel", "pcode", "country_id"]
    want = set()
    for name, build in (("monthly_mart", marts.monthly_mart), ("weekly_mart", marts.weekly_mart)):
        sides = []
        for tables in (known, raw):
            mart = build(metrics.anchored_facts(tables), tables.products, tables.hierarchy_names, tables.fiscal_weeks)
            sides.append({
                (*(r[k] for k in key), m): r[m]
                for r in mart.select(*key, *refresh.FEED_MEASURES[name]).collect() for m in refresh.FEED_MEASURES[name]
            })
        old, new = sides
        want |= {(name[:-5], *k, old.get(k, 0), v) for k, v in new.items() if old.get(k, 0) != v}
    got = jobs.restatement_report(spark, sf001, since).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


SESSION = """
import sys
from pyspark.sql import SparkSession
from planlens.plans import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
"""


def test_reports_are_served_from_another_applications_mart(sf001, tmp_path):
    def application(code):
        command = [sys.executable, "-c", SESSION + code, str(tmp_path), sf001]
        return subprocess.run(command, check=True, capture_output=True, text=True, timeout=600, cwd=ROOT).stdout.split()

    application("jobs.monthly_mart(spark, sys.argv[2])")
    files = application("""
for report in (jobs.sales_growth, jobs.hierarchy_rollup, jobs.sales_cover_slice):
    df = report(spark, sys.argv[2])
    assert df.count() > 0
    print(*df.inputFiles())
""")
    assert any("monthly_mart" in f for f in files)
    assert {f.split("/")[-1] for f in files if "monthly_mart" not in f} <= {"fiscal_weeks.parquet"}


def test_stream_ingest_survives_restart(spark, sf01):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    feed = RawTables(spark, sf01).sellout_feed
    # Land the feed as three arrival-ordered files.
    cuts = feed.approxQuantile("line_id", [0.33, 0.66], 0.0)
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    for i, (lo, hi) in enumerate(bounds):
        part = feed
        if lo is not None:
            part = part.where(F.col("line_id") > lo)
        if hi is not None:
            part = part.where(F.col("line_id") <= hi)
        part.coalesce(1).write.parquet(os.path.join(landing, f"batch={i}"))
    files = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")
    )
    src = os.path.join(base, "src")
    os.makedirs(src)
    # First run sees two files, then "stops".
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f) + f"-{files.index(f)}.parquet"))
    target, ckpt = os.path.join(base, "staged"), os.path.join(base, "ckpt")
    ingest_available(spark, src, target, ckpt, max_files_per_trigger=1)
    # The restart resumes from the checkpoint once the last file has landed.
    os.link(files[2], os.path.join(src, os.path.basename(files[2]) + "-2.parquet"))
    out = ingest_available(spark, src, target, ckpt, max_files_per_trigger=1)
    out_again = ingest_available(spark, src, target, ckpt)
    assert out_again.count() == out.count()
    assert_same(out, duck(sf01), SELLOUT_STREAM_INGEST_SQL)


def test_mart_tests_report_duplicate_listings(spark, sf01):
    rows = {(r.mart, r.test, r.columns): r.failures for r in jobs.mart_tests(spark, sf01).collect()}
    key = ("monthly_mart", "unique_combination_of_columns", "year,period,channel,pcode,country_id")
    assert rows.get(key, 0) > 0
    assert all(v > 0 for v in rows.values())
    assert ("trend_mart", "accepted_values", "metric") not in rows


def test_rebuild_all_layers_is_resumable(spark, sf01):
    first = {r.layer: r.rows for r in jobs.rebuild_all_layers(spark, sf01, run_id="fixed").collect()}
    again = {r.layer: r.rows for r in jobs.rebuild_all_layers(spark, sf01, run_id="fixed").collect()}
    assert first == again
    assert first["monthly_mart"] == jobs.monthly_mart(spark, sf01).count()
    published = f"{work_root(spark, 'layers')}/published"
    rebuilt = read_published(spark, published.replace("file:", ""), "monthly_mart")
    _assert_is_mart(rebuilt, spark, sf01)
    weekly = read_published(spark, published.replace("file:", ""), "weekly_mart")
    _assert_is_mart(weekly, spark, sf01, marts.weekly_mart)


def test_resumed_write_keeps_stopped_attempts_and_reuses_finished_ones(spark):
    from planlens.sources.publish import finished_attempt, write_once

    folder = os.path.join(tempfile.mkdtemp(prefix="attempts-"), "run=r1")
    stopped = os.path.join(folder, "attempt=stopped")
    os.makedirs(stopped)
    with open(os.path.join(stopped, "part-00000.parquet"), "wb") as f:
        f.write(b"partial")  # made-up leftover of a stopped write
    assert finished_attempt(spark, folder) is None
    first = write_once(spark, folder, lambda: spark.range(5), Layout())
    assert os.path.exists(os.path.join(stopped, "part-00000.parquet"))
    assert spark.read.parquet(first).count() == 5
    calls = []
    again = write_once(spark, folder, lambda: calls.append(1) or spark.range(7), Layout())
    assert again == first and not calls


def test_writing_a_table_computes_each_row_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).selectExpr("id % 4 AS k", "id").mapInArrow(counted, "k long, id long")
    path = write_table(rows, str(tmp_path / "t"), Layout(partition_by=("k",), spread_by=("id",), slices=3))
    assert seen.value == 1000
    assert spark.read.parquet(path).count() == 1000
    assert all(1 <= len(list((tmp_path / "t" / f"k={k}").glob("*.parquet"))) <= 3 for k in range(4))


def test_columns_added_after_sorting_keep_the_order_of_rows(spark, tmp_path):
    layout = Layout(partition_by=("k",), sort_by=("v",), complete=lambda rows: rows.selectExpr("v", "v * 2 AS twice", "k"))
    write_table(spark.range(200).selectExpr("id % 2 AS k", "id * 37 % 200 AS v"), str(tmp_path / "t"), layout)
    for file in (tmp_path / "t").glob("k=*/*.parquet"):
        rows = [(r.v, r.twice) for r in spark.read.parquet(str(file)).coalesce(1).collect()]
        assert rows == sorted((v, 2 * v) for v, _ in rows) and len(rows) == 100
