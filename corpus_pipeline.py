"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages but the last preserve their input columns, including any extra ones. Every stage returns
empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.documents import materialize_with_cleanup, get_unused_column_name
from airshed.llm.line_dedup import drop_repeated_lines
from airshed.llm.mixing import resample_documents
from airshed.llm.queries import train_quality_model, read_table, build_standard_mixture
from airshed.llm.segmentation import sample_segmentations
from airshed.llm.simhash import drop_near_duplicates
from airshed.llm.vocabulary import load_vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text (null counts as empty), so duplicate rows get the same result.
    """
    return docs.filter(train_quality_model(spark, sf_dir).score() >= 0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and update ``n_chars``.

    Rows are kept even if all their lines are removed. Null texts stay null, and null ids sort last.
    """
    removed_count_col = get_unused_column_name(docs, "_lost")
    n_chars = F.when(F.col(removed_count_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        drop_repeated_lines(docs, count_as=removed_count_col)
        .withColumn("n_chars", n_chars)
        .drop(removed_count_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null ids sort last.

    Duplicate rows share a cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mixture, returning each row zero to two times.

    A null source is treated as its own source. Null and empty texts are never sampled.
    """
    return resample_documents(docs, build_standard_mixture(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sampled sequences of piece ids for every row, each verified by round-trip decoding.

    Duplicate rows get the same samples. Null and empty texts get a single empty sequence.
    """
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir))
    return docs
