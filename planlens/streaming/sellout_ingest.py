"""Stream ingest of the sell-out feed into the staged sell-out table.

The feed lands as parquet files; Structured Streaming picks them up in
arrival order with the declared schema, stages each row (integer year and
week, channel from the feed) and appends it to a parquet table through the
file sink. The sink's commit log and the query checkpoint make the append
exactly-once: after a stop, a restart with the same checkpoint resumes
where the last committed batch ended, so no row is lost and none is
written twice (re-sent lines stay as the separate rows they are).
The transformation is stateless, so no watermark or state store is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planlens.sources.schemas import RAW_SCHEMAS
from planlens.sources.staging import text_to_int

STAGED_COLUMNS = ["line_id", "loaded_at", "year", "week", "distributor_id", "pcode", "qty", "channel"]


def stage_with_ids(feed: DataFrame) -> DataFrame:
    """Staged sell-out rows keeping the feed's line id and arrival time."""
    return feed.select(
        "line_id",
        "loaded_at",
        text_to_int("year").alias("year"),
        text_to_int("week").alias("week"),
        "distributor_id",
        "pcode",
        F.col("qty").cast("decimal(18,4)").alias("qty"),
        F.col("feed").alias("channel"),
    )


def staged_sellout_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of staged sell-out rows read from ``source`` files."""
    reader = spark.readStream.schema(RAW_SCHEMAS["sellout_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stage_with_ids(reader.parquet(source))


def start_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the ingest; processes what has landed, then stops."""
    stream = staged_sellout_stream(spark, source, max_files_per_trigger)
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )


def ingest_available(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest until the landed files are processed and return the staged table."""
    query = start_ingest(spark, source, target, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(target).select(*STAGED_COLUMNS)
