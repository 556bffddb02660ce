"""Predefined jobs that each apply one operator to a directory's entire ``documents`` table.

Each job returns a short summary per document rather than its text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.classifier import QualityModel, fit_quality_model
from airshed.llm.documents import (
    split_lines,
    null_to_empty,
    materialize_with_cleanup,
    words,
)
from airshed.llm.license_notices import NOTICES
from airshed.llm.licenses import scan_licenses
from airshed.llm.line_dedup import drop_repeated_lines
from airshed.llm.mixing import Mixture, mix_sources
from airshed.llm.quality_rules import evaluate_quality
from airshed.llm.segmentation import sample_segmentations
from airshed.llm.simhash import find_near_duplicate_groups
from airshed.llm.substring_dedup import drop_repeated_passages
from airshed.llm.vocabulary import load_vocabulary
from airshed.operators.sequences import with_global_row_number
from airshed.sources.inputs import repartition_small_input

# Standard mixture: round-robin source weights, size relative to the corpus, and maximum repeats.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_REPEATS = 2

# Short license phrases, as (label, text) pairs, for which every occurrence is reported.
BASE_PHRASES = (
    ("mit", "[under the MIT License]"),
    ("apache-2", "[Apache License, Version 2]"),
    ("cc-by-nc", "[CC BY-NC]"),
)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning by its first column if its files cannot keep all cores busy."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return repartition_small_input(df, data_dir, table, df.columns[0])


def is_held_out() -> Column:
    """Return true for the third of ids held out from training, and false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier for ``labels.quality`` on the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with ``SOURCE_WEIGHTS`` assigned round-robin in name order, nulls last."""
    sort_key = F.struct(F.col("source").isNull(), "source").alias("order")
    sources = materialize_with_cleanup(docs.select("source").distinct()).select(
        "source", sort_key
    )
    weight_idx = (F.col("number") - 1) % len(SOURCE_WEIGHTS)
    weight = F.lit(list(SOURCE_WEIGHTS))[weight_idx].alias("weight")
    weights = with_global_row_number(sources, "order", "number").select(
        "source", weight
    )
    return mix_sources(docs, weights, MIX_VOLUME, MAX_REPEATS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mixture samples from each document."""
    doc_plans = build_standard_mixture(read_table(spark, data_dir)).documents
    return doc_plans.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_table(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and report the positions of base phrase matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    matches = F.col("licenses")
    base_matches = F.filter(matches, lambda match: match["notice"] < len(BASE_PHRASES))
    return scan_licenses(read_table(spark, data_dir), (*BASE_PHRASES, *NOTICES)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the ``labels`` table."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct tokenizations of each document and check that they round-trip."""
    samples = sample_segmentations(read_table(spark, data_dir), load_vocabulary())
    return samples.withColumn("n_tokens", F.size("ids").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that occur in earlier documents."""
    n_lines = F.size(split_lines("text")).cast("long").alias("n_lines")
    docs = read_table(spark, data_dir).select("doc_id", "text", n_lines)
    return drop_repeated_lines(docs, count_as="n_dropped").select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur in earlier documents."""
    docs = drop_repeated_passages(read_table(spark, data_dir), spans_as="spans")
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.select(
        "doc_id", words("text").alias("kept"), n_removed.alias("n_removed")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )
