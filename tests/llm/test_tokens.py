"""Tests for encoding, decoding and prefix token counts, using the ``tokenizers`` library as the reference."""

import json
import os
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.bpe import Codec, decode_documents, encode_documents, leaves
from martwright.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from martwright.llm.vocabulary import BOUNDARY, DEFAULT_FILE, Vocabulary
from martwright.operators.frames import create_small_df
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

ACCENT = "\N{COMBINING ACUTE ACCENT}"
EDGE_CASE_FRAGMENTS = [
    *"aab e  \n'rels!<|>1İΣé中😀\0\x1c\x85\xa0",
    "<|endoftext|>",
    "<|startoftext|>",
    "'re",
    "the",
    f"e{ACCENT}",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=[DEFAULT_FILE, "byte_bpe_50k.json"])
def kit(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    vocabulary = Vocabulary(path.read_text(encoding="utf-8"))
    reference_tokenizer = Tokenizer.from_file(str(path))
    return SimpleNamespace(
        path=str(path),
        composes=vocabulary.is_word_level,
        codec=Codec(vocabulary),
        counter=PrefixCounter(vocabulary),
        encode=lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
        decode=lambda ids: reference_tokenizer.decode(ids, skip_special_tokens=False),
    )


def encode_by_tree_merge(codec, text, leaf_bytes):
    encoded_leaves = [
        codec.encode(leaf) for leaf in leaves(codec.stream(text), leaf_bytes)
    ]
    return [token for token in codec.join(encoded_leaves) if token != BOUNDARY]


@settings(max_examples=300, deadline=None)
@given(text=edge_case_texts | st.text(), leaf_bytes=st.integers(1, 40))
def test_tree_merge_matches_reference_for_any_leaf_size(kit, text, leaf_bytes):
    ids = encode_by_tree_merge(kit.codec, text, leaf_bytes)
    assert ids == kit.encode(text) and kit.counter.counts(text)[-1] == len(ids)
    assert kit.codec.decode(pa.array([ids], pa.list_(pa.int32()))) == [kit.decode(ids)]


@pytest.mark.parametrize(
    "unit", ["a", "ha", "!", "中", generate_text(1, 40).replace(" ", "")], ids=len
)
def test_tree_merge_handles_cascading_retokenization_in_unspaced_text(kit, unit):
    text = (unit * 3001)[:3001]
    assert encode_by_tree_merge(kit.codec, text, 301) == kit.encode(text)
    assert kit.counter.counts(text)[::250].tolist() == [
        len(kit.encode(text[:end])) for end in range(0, 3001, 250)
    ]


def test_character_classification_matches_reference(kit):
    code_points = [
        *range(0x500),
        *range(0x2000, 0x2100),
        *range(0x3000, sys.maxunicode, 499),
    ]
    for character in (
        chr(code_point)
        for code_point in code_points
        if not 0xD800 <= code_point < 0xE000
    ):
        text = f"A{character}b !{character}? 1{character}"
        assert encode_by_tree_merge(kit.codec, text, 99) == kit.encode(text)
        assert kit.counter.counts(text)[-1] == len(kit.encode(text))


@settings(max_examples=300, deadline=None)
@given(text=edge_case_texts)
def test_prefix_token_counts_match_reference(kit, text):
    ends = (
        end + (kit.composes and text.startswith(ACCENT, end))
        for end in range(len(text) + 1)
    )
    assert kit.counter.counts(text).tolist() == [
        len(kit.encode(text[:end])) for end in ends
    ]


def test_encodes_edge_case_rows(spark, kit):
    long_text = generate_text(2, 20_000) + "<|endoftext|>"
    unspaced_text = generate_text(3, 400).replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (3, "Short."),
        (4, long_text),
        (4, long_text),
        (4, unspaced_text),
        (None, unspaced_text),
        (5, " " * 2000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    encoded = encode_documents(
        docs, kit.path, with_decoded=True, leaf_bytes=500
    ).collect()
    expected = [
        (doc_id, kit.encode(text), kit.decode(kit.encode(text)))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, encoded), key=str) == sorted(expected, key=str)
    assert kit.composes or {row.decoded for row in encoded} == {
        text or "" for _, text in rows
    }


def test_decodes_edge_case_token_ids(spark, kit):
    partial_char_ids = kit.encode("😀中")[:-1]
    rows = [
        (1, None, "old"),
        (2, [], "old"),
        (3, [500, None, -4, 10**7, 600], "old"),
        (None, partial_char_ids, "old"),
    ]
    ids_df = create_small_df(
        spark, rows, "doc_id long, ids array<int>, decoded string"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in decode_documents(ids_df, kit.path, ["doc_id", "decoded"]).collect()
    ]
    assert decoded == ["", "", kit.decode([500, 600]), kit.decode(partial_char_ids)]


def test_token_budget_queries_use_prefix_counts(spark, kit):
    rows = [
        (1, None),
        (2, ""),
        (3, "the internationalization of it"),
        (3, "a b"),
        (3, "a b"),
        (None, generate_text(4, 50_000)),
    ]
    counts_df = prefix_token_counts(
        with_conflicting_columns(documents(spark, rows, 1)),
        kit.path,
        ["text", "n_tokens"],
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    results = counts_df.select(
        "text", "n_tokens", tokens_in_prefix(9), longest_prefix_within(2)
    ).collect()
    assert len(results) == len(rows)
    for text, total_tokens, prefix_tokens, max_prefix_length in results:
        text = text or ""
        assert (total_tokens, prefix_tokens) == (
            len(kit.encode(text)),
            len(kit.encode(text[:9])),
        )
        assert max_prefix_length == max(
            end
            for end in range(len(text[:200]) + 1)
            if len(kit.encode(text[:end])) <= 2
        )


def test_loads_tokenizer_from_uri(spark, kit):
    assert encode_documents(
        documents(spark, ["A tent"]), Path(kit.path).as_uri()
    ).first().ids == kit.encode("A tent")


def test_empty_tables(spark):
    encoded_df = encode_documents(documents(spark, []))
    assert (
        decode_documents(encoded_df).collect()
        == prefix_token_counts(documents(spark, [])).collect()
        == []
    )


def test_rejects_unsupported_tokenizers(kit):
    spec = json.loads(Path(kit.path).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(spec | {"normalizer": {"type": "NFKC"}}))
