"""Entry points that run each corpus operator on a data directory with production parameters.

The directory contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id,
quality, toxic) and ``embeddings.parquet`` (vec_id, embedding, label). Every query takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.documents import assign_fold
from authlens.llm.embedding_duplicates import find_embedding_duplicates
from authlens.llm.language_model import fit_language_model, score_documents
from authlens.llm.line_chunks import deduplicate_lines
from authlens.llm.mixing import mix_sources
from authlens.llm.nearest_neighbours import find_nearest_neighbours
from authlens.llm.packing import pack_documents
from authlens.llm.quality import fit_quality_model, score_quality
from authlens.llm.repeated_strings import remove_repeated_strings
from authlens.llm.simhash import find_near_duplicate_groups
from authlens.llm.toxicity import fit_toxicity_model, score_toxicity
from authlens.session import apply_default_settings

# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOXICITY_THRESHOLD, QUALITY_THRESHOLD = 0.5, 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the default session settings and read a Parquet table from ``data_dir``."""
    apply_default_settings(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one label column, excluding the held-out fold (one fifth of the ids)."""
    labels = read(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(held_out_fold).alias("held_out")


def _with_prediction(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out(5, 0), "score", predicted, *extra_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its significant passages."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "evidence", "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's estimated probability of being high quality."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _with_prediction(score_quality(docs, model), QUALITY_THRESHOLD)


def build_packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    leading_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return chunks.select(
        *leading_cols, "sequence_id", "offset", "row_id", "relevance", "ids"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    return build_packed_sequences(
        read(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every vector whose id is divisible by 50."""
    return find_nearest_neighbours(
        read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents."""
    return remove_repeated_strings(
        read(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate links and group (same label, cosine similarity >= 0.93)."""
    return find_embedding_duplicates(
        read(spark, data_dir, "embeddings"), threshold=0.93
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized weighted mix."""
    mix = mix_sources(
        read(spark, data_dir, "documents"), SOURCE_WEIGHTS, carry=["doc_id"]
    )
    return mix.select("document.doc_id", "size", "source_size", "target", "taken")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    deduplicated = deduplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("document.doc_id", "*").drop("document")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of the corpus's seven folds."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance <= 4)."""
    docs = read(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
