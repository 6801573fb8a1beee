"""Publishing tables for selective reads, atomically.

Each run writes every table to a new location; only after all writes
succeed does it append its tables to a small publication log, as one file.
Readers resolve a table through the log's newest entry, so they see the old
publication or the new one, never a mix, and a stopped run leaves the
previous publication readable. A publication may take over fiscal periods
that an earlier one wrote, so a refresh writes only what changed and both
versions stay readable. Tables are partitioned on the columns
reports filter on and sorted within files on the next ones, so parquet
row-group statistics skip the rest (the role indexes play in a database).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.functions.times import wall_clock
from planlens.session import new_run_id

LOG = "_publications"


@dataclass
class Layout:
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    # Rows of one partition value are dealt by these columns to up to ``slices`` tasks and files.
    spread_by: Sequence[str] = field(default_factory=tuple)
    slices: int = 8
    # Adds columns that follow from the row's others, once rows lie where they are written.
    complete: Callable[[DataFrame], DataFrame] | None = None


def write_table(df: DataFrame, path: str, layout: Layout) -> str:
    """Write ``df`` as parquet with the given layout to a new location."""
    out = df
    if layout.partition_by:
        # A directory gets at most ``slices`` files, however many tasks write. Ranges would
        # give fewer, but finding their bounds computes every row once more than writing does.
        spread = [F.pmod(F.hash(*layout.spread_by), F.lit(layout.slices))] if layout.spread_by else []
        out = out.repartition(*layout.partition_by, *spread)
    if layout.sort_by or layout.partition_by:
        out = out.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    if layout.complete:
        out = layout.complete(out)
    writer = out.write
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    writer.parquet(path)
    return path


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first finished write attempt (one holding ``_SUCCESS``) under ``folder``, if any."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    # Paths are returned in the caller's form (not file-system qualified).
    attempts = sorted(f"{folder.rstrip('/')}/{st.getPath().getName()}" for st in fs.listStatus(p)
                      if st.isDirectory() and st.getPath().getName().startswith("attempt="))
    for attempt in attempts:
        if path_exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
    return None


def write_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame], layout: Layout) -> str:
    """Write ``build()`` to a new attempt folder under ``folder`` unless an earlier attempt finished.

    Returns the finished attempt's path. A stopped attempt is neither reused
    nor deleted: nothing written before this call is ever removed.
    """
    done = finished_attempt(spark, folder)
    if done is not None:
        return done
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"
    write_table(build(), path, layout)
    return path


@dataclass(frozen=True)
class Part:
    """Written rows that a publication uses: a whole location, or some fiscal periods of it."""

    location: str
    periods: tuple[tuple[int, int], ...] | None = None


@dataclass(frozen=True)
class Publication:
    """One version of a table. ``loaded_until`` is the newest feed arrival it counts, if that was recorded."""

    name: str
    run_id: str
    parts: tuple[Part, ...]
    loaded_until: datetime | None = None


_LOG_SCHEMA = (
    "name string, run_id string, published_at timestamp, loaded_until timestamp_ntz,"
    " parts array<struct<location string, periods array<struct<year int, period int>>>>"
)


def publish(spark: SparkSession, root: str, tables: Mapping[str, tuple[DataFrame, Layout]],
            run_id: str | None = None, kept: Mapping[str, Sequence[Part]] | None = None,
            loaded_until: datetime | None = None) -> dict[str, Publication]:
    """Write every table under the run's own location, then switch readers to it.

    Passing the ``run_id`` of a stopped run resumes it: tables it finished
    are kept, the others are written again in fresh attempt folders.
    ``kept`` names, for tables partitioned by fiscal period, what they take
    over from earlier publications beside the periods written now.
    """
    run_id = run_id or new_run_id()
    root = root.rstrip("/")
    done = {}
    for name, (df, layout) in tables.items():
        location = write_once(spark, f"{root}/{name}/run={run_id}", lambda df=df: df, layout)
        parts = (Part(location),)
        if kept is not None:
            written = written_periods(spark, location)
            parts = (*kept[name], *([Part(location, written)] if written else []))
        done[name] = Publication(name, run_id, parts, loaded_until)
    now = datetime.now(timezone.utc)
    rows = [(p.name, p.run_id, now, p.loaded_until, [(x.location, x.periods) for x in p.parts]) for p in done.values()]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")
    return done


def newest_publication(spark: SparkSession, root: str, name: str, dated: bool = False,
                       loaded_until: datetime | None = None) -> Publication | None:
    """The newest publication of ``name`` under ``root``, by whichever application, or None.

    ``dated`` asks for one that recorded up to which arrival it is current,
    ``loaded_until`` for one that is current up to exactly that.
    """
    path = f"{root.rstrip('/')}/{LOG}"
    if not path_exists(spark, path):
        return None
    log = spark.read.schema(_LOG_SCHEMA).parquet(path).where(F.col("name") == name)
    if dated:
        log = log.where("loaded_until IS NOT NULL")
    if loaded_until is not None:
        log = log.where(F.col("loaded_until") == wall_clock(loaded_until))
    row = log.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    if row is None:
        return None
    parts = (
        Part(p["location"], None if p["periods"] is None else tuple((x["year"], x["period"]) for x in p["periods"]))
        for p in row["parts"]
    )
    return Publication(name, row["run_id"], tuple(parts), row["loaded_until"])


def read_parts(spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
    """The rows of ``parts``; only folders of the wanted periods are listed and read."""
    frames = []
    for part in parts:
        if part.periods is None:
            frames.append(spark.read.parquet(part.location))
        else:
            folders = [f"{part.location}/year={year}/period={period}" for year, period in part.periods]
            frames.append(spark.read.option("basePath", part.location).parquet(*folders))
    return reduce(DataFrame.unionByName, frames)


def only_periods(spark: SparkSession, parts: Sequence[Part], wanted: Callable[[tuple[int, int]], bool]) -> list[Part]:
    """``parts`` cut to the fiscal periods that ``wanted`` accepts."""
    found = []
    for part in parts:
        periods = part.periods if part.periods is not None else written_periods(spark, part.location)
        if periods := tuple(filter(wanted, periods)):
            found.append(Part(part.location, periods))
    return found


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest publication of ``name``."""
    found = newest_publication(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"{name} has not been published under {root}")
    return read_parts(spark, found.parts)


def written_periods(spark: SparkSession, location: str) -> tuple[tuple[int, int], ...]:
    """The fiscal periods that have a folder of their own in ``location``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{location}/year=*/period=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in fs.globStatus(pattern) or []]
    return tuple(sorted((int(f.getParent().getName()[5:]), int(f.getName()[7:])) for f in folders))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_parquet_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``<name>.parquet`` tables directly inside ``folder``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            names.append(name[: -len(".parquet")])
    return sorted(names)
