"""Build a balanced, deduplicated and tokenized training corpus from raw documents.

Each stage is materialized as Parquet, so losing an executor recomputes at most part of one stage. All stages except
the last preserve arbitrary input columns and return an empty output for an empty input. Stages that select documents
do so by ID: they drop rows with a null ID and keep one row per ID.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from martwright.llm.bpe import encode_documents
from martwright.llm.documents import deduplicate_by_doc_id, read_table
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.language import filter_by_language, learn_profiles, learn_thresholds
from martwright.llm.mixing import PLACEMENT_COLUMNS, order_by_mix_plan, mix_sources
from martwright.llm.simhash import group_by_simhash
from martwright.session import get_session
from martwright.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in ``lang`` (if it has any)."""
    profiles = learn_profiles(docs)
    return filter_by_language(
        docs, profiles, thresholds=learn_thresholds(docs, profiles)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ID. Null and empty texts compare equal."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_doc_ids(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of SimHash near-duplicates. Texts without words form one cluster."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_doc_ids(
        docs, group_by_simhash(docs).filter(col("doc_id") != col("component_id"))
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with equal weights, adding ``mix_position`` and ``mix_uses`` and sorting by position.

    Every prefix is as balanced as the source sizes allow: once a source is exhausted, the others fill the remaining
    positions. Repeating each text ``mix_uses`` times gives every source the same number of blocks without storing
    duplicates. Null sources and null or empty texts are mixed like any others.
    """
    docs = deduplicate_by_doc_id(docs)
    return order_by_mix_plan(docs, mix_sources(docs), with_placement=True)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and decoded text hash. Null and empty texts have no tokens.

    The mix position and use count columns are preserved if present.
    """
    placement_columns = [name for name in PLACEMENT_COLUMNS if name in docs.columns]
    return encode_documents(docs, with_decoded=True, carried=placement_columns).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *placement_columns,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", balance_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the corpus sorted by mix position."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs.orderBy("mix_position")


def _exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on the excluded IDs, materialized first so Spark knows their size and can broadcast them if small."""
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training corpus."
    )
    parser.add_argument("input", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
