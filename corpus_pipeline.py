"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table. All but the last
return documents with the columns they got; ``run`` writes every result as
Parquet and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.llm.line_dedup import drop_shared_lines
from planlens.llm.mixing import cycled_weights, mix_sources
from planlens.llm.ngram_join import with_clusters
from planlens.llm.packing import pack_documents
from planlens.llm.quality_classifier import quality_score
from planlens.llm.queries import word_count
from planlens.llm.storage import sized, stored


def _bundled(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but the text in one struct, so that none clashes with those an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _unbundled(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col(c) if c == "text" else F.col("others").getField(c).alias(c) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than bad. Null and empty texts go."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return docs.where(quality_score(docs, labels) >= 0.5)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that stand in three or more of them. Null texts become empty ones."""
    kept = _unbundled(drop_shared_lines(_bundled(docs)), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate class: that of the smallest id, with null ids last.

    Texts without words are in no class with others; rows that agree in id and text are one.
    """
    clustered = with_clusters(_bundled(docs))
    rows = clustered.groupBy("cluster", "row_key", "doc_id").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "n")
    first = rows.groupBy("cluster").agg(F.min(order).alias("first"), F.count("*").alias("keys"))
    first = first.select(F.col("cluster").alias("of_cluster"), F.col("first.row_key").alias("first_key"), "first.n", "keys")
    first = stored(first.where("keys > 1 OR n > 1"), "first-rows")
    found = clustered.join(sized(first), F.col("cluster") == F.col("of_cluster"), "left")
    single = _unbundled(found.where("first_key IS NULL OR (row_key = first_key AND n = 1)"), docs.columns)
    repeated = first.where("n > 1").select("first_key")
    if repeated.isEmpty():
        return single
    # Rows that agree in id and text may differ elsewhere; the smallest stays.
    same = clustered.join(sized(repeated), F.col("row_key") == F.col("first_key"), "left_semi")
    least = same.groupBy("row_key").agg(F.min(F.struct("text", "others")).alias("least")).select("least.*")
    return single.unionByName(_unbundled(least, docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: one and a half times the corpus, in weighted sources.

    Null sources form one source; texts without words count nothing.
    """
    counted = _bundled(docs).withColumn("source", F.col("others.source")).withColumn("size", word_count(F.col("text")))
    taken = mix_sources(counted, cycled_weights(docs, (3, 1, 2)), share=1.5, most_epochs=2)
    return _unbundled(taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("epochs")))), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2,048 words; copies of a document never share one."""
    return pack_documents(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("cluster"))
    )


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate join", one_of_each),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
