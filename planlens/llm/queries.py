"""The training-data operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.llm.contamination import find_passages
from planlens.llm.line_dedup import BLANKS, drop_shared_lines
from planlens.llm.mixing import cycled_weights, mix_sources
from planlens.llm.nearest_vectors import top_matches
from planlens.llm.ngram_join import near_duplicates, with_clusters
from planlens.llm.outliers import quality_rules
from planlens.llm.packing import pack_documents
from planlens.llm.quality_classifier import quality_score
from planlens.llm.repeated_passages import remove_repeats
from planlens.llm.token_alignment import align_tokens, link_counts, link_scores
from planlens.llm.toxicity import toxicity_score


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]++")), F.lit(0)).cast("long")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line de-duplication of all documents: line counts and the hash of the kept text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of each document, for one and a half times the corpus in weighted sources."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, cycled_weights(docs, (3, 1, 2)), share=1.5, most_epochs=2)
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size")).alias("taken")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 35-word passages that stand elsewhere too: word counts and the kept text's hash."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = remove_repeats(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, at a shingle similarity of 0.8."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 words from all documents; near duplicates never share a sequence."""
    docs = with_clusters(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return pack_documents(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), "cluster"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules and robust outliers over all documents."""
    return quality_rules(_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))


def _judged(docs: DataFrame, labels: DataFrame, score: Callable[..., Column], folds: int, fold: int) -> DataFrame:
    """Scores of all documents, learnt without the labels of one fold of ids."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold
    scores = docs.select("doc_id", held_out.alias("held_out"), score(docs, labels.where(~held_out)).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; labels of every third id hash are held out."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    return _judged(docs, labels, toxicity_score, folds=3, fold=1)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; labels of every fourth id hash are held out."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    return _judged(docs, labels, quality_score, folds=4, fold=2)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word phrases of the benchmark, and the items they come from."""
    found = find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_links(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document.

    ``tokenizers`` is the folder with their files, by default the one that
    TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, data_dir, "documents")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    groups = aligned.select(
        "row",
        F.col("id").alias("doc_id"),
        F.size("first").cast("long").alias("n_a"),
        F.size("second").cast("long").alias("n_b"),
        F.col("n_groups").cast("long").alias("n_groups"),
        F.length("moves").cast("long").alias("n_links"),
        "groups_sha256",
    )
    return groups.join(link_scores(aligned, link_counts(aligned)), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
