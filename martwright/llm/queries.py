"""Queries over the ``documents``, ``labels`` and ``pages`` tables in a data folder. Large output values are hashed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from martwright.llm.bpe import encode_documents
from martwright.llm.documents import is_held_out, read_table
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.html_text import extract_main_text
from martwright.llm.language import identify_languages, learn_profiles
from martwright.llm.mixing import mix_sources
from martwright.llm.simhash import group_by_simhash
from martwright.llm.suffix_dedup import remove_repeats
from martwright.llm.token_counts import longest_prefix_within, prefix_token_counts
from martwright.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from martwright.llm.toxicity_training import train_toxicity_model

TOKEN_LIMIT = 2048


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping first occurrences, and summarize removals per document."""
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the documents that are not held out."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "margin"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the labels that are not held out."""
    docs = read_table(spark, data_dir)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mixing schedule that covers the whole corpus with equal source weights, upsampling smaller sources."""
    return mix_sources(read_table(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_documents(read_table(spark, data_dir), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds ``TOKEN_LIMIT``, and how many characters fit."""
    docs = read_table(spark, data_dir)
    docs_with_size = docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    return prefix_token_counts(docs_with_size, keep=["doc_id", "n_bytes"]).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = group_by_simhash(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
