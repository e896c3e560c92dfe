"""Per-stage and end-to-end tests for the corpus pipeline."""

import base64
import random
import string
from collections import Counter

import pytest

import corpus_pipeline
from martwright.llm.documents import read_table
from martwright.llm.mixing import BLOCK_CHARS
from tests.llm.support import documents, generate_text, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)
LONG_TEXT = generate_text(1, 40_000)
EDGE_CASE_DOCS = [
    (1, None, "xx", None),
    (2, "", None, None),
    (3, "12 34", "xx", None),
    (4, "kalo miten", None, "a"),
    (4, "kalo miten", None, "a"),
    (5, "KALO miten", "xx", "a"),
    (None, "rusha pedor", "xx", "a"),
    (6, LONG_TEXT, "xx", "b"),
    (7, LONG_TEXT + " vinu", "xx", "c"),
]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [4, 4, 5, None, 6, 7]),
        ("exact_dedup", [2, 3, 5, 6, 7]),
        ("simhash_near_dedup", [1, 3, 4, 6]),
        ("mix_sources", [1, 2, 3, 4, 5, 6, 7]),
        ("bpe_encode", [row[0] for row in EDGE_CASE_DOCS]),
    ],
)
def test_stage_handles_edge_case_rows(spark, stage, kept):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    result = STAGES[stage](spark, docs, "unused")
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept)
    added_cols = ["mix_position", "mix_uses"] if stage == "mix_sources" else []
    projected = [row[: len(docs.columns)] for row in rows]
    assert stage == "bpe_encode" or (
        result.columns == docs.columns + added_cols
        and set(projected) <= set(docs.collect())
    )


def test_drops_unknown_languages_and_gibberish_but_keeps_real_texts(spark, medium_dir):
    # The Finnish and Polish sentences, base64 strings and random letters are synthetic test data.
    rng = random.Random(0)
    noise_texts = [
        "Huomenna lähdemme aikaisin järvelle kalastamaan, jos sää pysyy kauniina ja tuuli tyyntyy yöksi.",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby zobaczyć zachód słońca.",
        *(
            base64.b64encode(rng.randbytes(size)).decode()
            for size in (100, 2000, 100_000)
        ),
        *(
            "".join(rng.choices(string.ascii_lowercase + "    ", k=size))
            for size in (100, 2000, 100_000)
        ),
    ]
    real_docs = read_table(spark, medium_dir).select("doc_id", "text", "lang", "source")
    noise_docs = documents(
        spark, [(-1, text, label) for text in noise_texts for label in (None, "en")]
    )
    filtered_docs = STAGES["language_id"](spark, real_docs.union(noise_docs), "unused")
    assert sorted(filtered_docs.select("doc_id").collect()) == sorted(
        real_docs.select("doc_id").collect()
    )


def test_mixing_keeps_all_documents_and_interleaves_until_a_source_is_exhausted(spark):
    docs = documents(
        spark, [(n, "x" * BLOCK_CHARS, "xx", "a" if n < 3 else "b") for n in range(10)]
    )
    rows = STAGES["mix_sources"](spark, docs, "unused").collect()
    assert sorted(row.doc_id for row in rows) == list(range(10))
    assert "".join(row.source for row in rows) == "abababbbbb"


def test_empty_table_passes_every_stage(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_filters_deduplicates_and_tokenizes(spark, tmp_path):
    rows = [
        (n, generate_text(n, 3000), "xx", "small" if n < 4 else "large")
        for n in range(20)
    ]
    rows += [
        (20, rows[0][1].upper(), "xx", "small"),
        (21, rows[1][1] + " ka", "xx", "small"),
    ]
    rows += [(22, "?!", "xx", "small")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_ids = {row.doc_id for row in result}
    assert doc_ids == set(range(1, 21))
    assert all(row.n_tokens == len(row.ids) > 3000 for row in result) and len(
        result
    ) == len(doc_ids)


def test_mixing_determines_order_and_use_counts_of_tokenized_documents(spark, tmp_path):
    rows = [
        (n, generate_text(n, 1000)[:BLOCK_CHARS], None, "a" if n < 2 else "b")
        for n in range(8)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert "".join(rows[row.doc_id][3] for row in result) == "ababbbbb"
    assert [row.mix_position for row in result] == [
        index * BLOCK_CHARS for index in range(8)
    ]
    assert [row.mix_uses for row in result] == [3, 1, 3, 1, 1, 1, 1, 1]


def test_tokenization_preserves_mix_columns_for_long_and_short_texts(spark):
    docs = documents(spark, [LONG_TEXT, "kalo miten", None])
    mixed = docs.selectExpr(
        "*", "doc_id * 10 AS mix_position", "doc_id + 1.5D AS mix_uses"
    )
    encoded = STAGES["bpe_encode"](spark, mixed, "unused").select(
        "doc_id", "mix_position", "mix_uses"
    )
    assert sorted(encoded.collect()) == [(0, 0, 1.5), (1, 10, 2.5), (2, 20, 3.5)]
