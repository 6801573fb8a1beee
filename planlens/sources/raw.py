"""Reading raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planlens.sources.schemas import PLANNING_TABLES, RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table. Columns and types must match the declared schema."""
    table = spark.read.parquet(table_path(data_dir, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return table
    found = dict(table.dtypes)
    wrong = [
        f"{f.name} is {found.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
        for f in schema
        if found.get(f.name) != f.dataType.simpleString()
    ]
    if wrong:
        raise ValueError(f"{name} does not have its declared columns: {'; '.join(wrong)}")
    return table.select(schema.names)


class RawTables:
    """Lazy accessor for the raw tables of one data folder.

    ``overrides`` replaces chosen tables (for example a feed cut at an
    arrival time). Each table is resolved once; every consumer still gets its own filters and
    column choices pushed into its parquet scan by Catalyst.
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]


def load_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All twelve planning tables of a folder, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in PLANNING_TABLES}
