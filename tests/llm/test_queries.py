"""Validate queries on the sample tables against reference SQL, the ``tokenizers`` library and held-out labels."""

import hashlib
import html
import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martwright.llm import definitions, queries
from martwright.llm.vocabulary import DEFAULT_FILE
from tests.llm.support import collect_by_doc_id


def table(data_dir, name="documents"):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (queries.exact_copies, definitions.EXACT_DUPLICATES_SQL),
    ],
    ids=["repeated_passages", "exact_copies"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    with duckdb.connect() as connection:
        connection.register("documents", table(small_dir))
        assert sorted(map(tuple, query(spark, small_dir).collect())) == sorted(
            connection.sql(sql).fetchall()
        )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    result = collect_by_doc_id(queries.document_languages(spark, medium_dir))
    docs = table(medium_dir).to_pylist()
    assert all(
        result[doc["doc_id"]].held_out == (zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2)
        for doc in docs
    )
    correct = [
        result[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if result[doc["doc_id"]].held_out
    ]
    assert sum(correct) / len(correct) > 0.98


def test_toxicity_recall_and_precision_on_held_out_documents(spark, medium_dir):
    result = collect_by_doc_id(queries.document_toxicity(spark, medium_dir))
    labels = table(medium_dir, "labels").to_pylist()
    pairs = [
        (result[row["doc_id"]].predicted, row["toxic"])
        for row in labels
        if result[row["doc_id"]].held_out
    ]
    true_pos = pairs.count((1, 1))
    assert (
        true_pos / (true_pos + pairs.count((0, 1))) >= 0.8
        and true_pos / (true_pos + pairs.count((1, 0))) >= 0.8
    )


def test_token_queries_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    round_trips = collect_by_doc_id(queries.token_round_trip(spark, small_dir))
    budgets = collect_by_doc_id(queries.token_budgets(spark, small_dir))
    for doc in table(small_dir).to_pylist():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert round_trips[doc["doc_id"]][1:] == (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(decoded),
        )
        assert budgets[doc["doc_id"]][1:4] == (
            len(doc["text"].encode()),
            len(ids),
            len(ids) > 2048,
        )


def test_page_texts_match_article_content(spark, small_dir):
    result = {
        row.page_id: row for row in queries.page_texts(spark, small_dir).collect()
    }
    for page in table(small_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert result[page["page_id"]][1:] == (page["url"], text, len(text))
