"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, data_dir)``. All but the last preserve the columns of ``docs`` and
keep ``n_chars`` consistent with the text. See each operator for how it handles nulls, duplicates
and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm import queries
from authlens.llm.documents import WORD_PATTERN
from authlens.llm.line_chunks import deduplicate_lines
from authlens.llm.mixing import build_mixed_documents
from authlens.llm.quality import fit_quality_model, filter_by_quality
from authlens.llm.simhash import drop_near_duplicates
from authlens.llm.steps import step_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier trained on the labelled data in ``data_dir``."""
    labels = queries.read_training_labels(spark, data_dir, "quality")
    model = fit_quality_model(queries.read(spark, data_dir, "documents"), labels)
    return filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that lose all their words as a result."""
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    cleaned_df = deduplicate_lines(docs).filter(should_keep)
    updated_df = cleaned_df.select(
        F.col("document").withField("text", F.col("text")).alias("row")
    )
    return _recompute_n_chars(updated_df.select("row.*"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source's documents to match the target source weights."""
    return _recompute_n_chars(build_mixed_documents(docs, queries.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return the segments with their token ids."""
    return queries.build_packed_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each to Parquet in shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = step_table(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
