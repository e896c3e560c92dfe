"""Tests for language identification using rank-order n-gram profiles."""

from collections import Counter

import pytest

from martwright.llm.language import (
    PROFILE_SIZE,
    LanguageProfiles,
    gram_counts,
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "north": ("sk", "ør", "en", "vi", "stra"),
    "south": ("la", "ción", "en", "que", "ño"),
}


def code(ngram):
    return sum(
        ord(character) << 21 * (2 - position)
        for position, character in enumerate(ngram)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    edge_cases = [
        (None, None, "north"),
        (7, "zzz", None),
        (8, "123", "digits"),
        rows[0],
    ]
    return learn_profiles(with_conflicting_columns(documents(spark, rows + edge_cases)))


def test_gram_counts_match_brute_force():
    normalised = " the cat s été 中文 the "
    expected = Counter(
        normalised[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(normalised) - size + 1)
    )
    del expected[" "]
    actual = dict(zip(*gram_counts("The cat's 12 ÉTÉ,\n中文 -- the")))
    assert actual == {code(ngram): count for ngram, count in expected.items()}


def test_uses_out_of_place_distance_and_breaks_ties_by_name():
    ranked = {
        "second": [code("b"), code("c"), code("a")],
        "first": [code("c"), code("b"), code("a")],
        "far": [],
    }
    # "aa" has six n-grams. The most frequent is two ranks off, and the other five are missing from the profiles.
    assert LanguageProfiles(ranked).nearest("aa") == (
        "first",
        (PROFILE_SIZE - 2) / (6 * PROFILE_SIZE),
        0,
    )


def test_unseen_and_edge_case_texts(spark, profiles):
    north, south = (
        generate_text(99, 12, syllables) for syllables in SYLLABLES.values()
    )
    mostly_south = (
        generate_text(1, 2000, SYLLABLES["north"])
        + " "
        + generate_text(1, 100_000, SYLLABLES["south"])
    )
    rows = [
        (1, north, "south"),
        (2, south),
        (2, south),
        (None, mostly_south),
        (3, None),
        (4, ""),
        (5, "12 %!"),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)),
        profiles,
        ["doc_id", "score", "_text"],
    )
    assert predictions.columns == ["doc_id", "_text", "lang_pred", "score", "margin"]
    assert "Exchange" not in get_executed_plan(predictions)
    results = predictions.collect()
    assert [row.lang_pred for row in results] == [
        "north",
        "south",
        "south",
        "south",
        "und",
        "und",
        "und",
    ]
    assert all(
        0 <= row.margin <= row.score <= 1
        and (row.score == 0) == (row.lang_pred == "und")
        for row in results
    )


def test_filter_keeps_target_languages_and_preserves_columns(spark, profiles):
    texts = [
        generate_text(9, 12, SYLLABLES["north"]),
        generate_text(9, 12, SYLLABLES["south"]),
        "слова другого алфавита",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    assert filter_by_language(docs, profiles).collect() == docs.collect()[:2]
    assert [
        row.doc_id for row in filter_by_language(docs, profiles, ["south"]).collect()
    ] == [1]


def test_empty_tables(spark, profiles):
    assert profiles.languages == ["north", "south"]
    assert identify_languages(documents(spark, []), profiles).collect() == []
    assert learn_profiles(documents(spark, [])).nearest("word") == ("und", 0, 0)


def test_filter_without_labels_keeps_all_texts_containing_letters(spark):
    docs = documents(spark, ["some words", "中", "12 34", "", None])
    assert sorted(
        row.doc_id for row in filter_by_language(docs, learn_profiles(docs)).collect()
    ) == [0, 1]
    assert filter_by_language(docs, learn_profiles(docs), ["en"]).isEmpty()


def test_filter_preserves_columns_unsupported_by_arrow(spark):
    docs = documents(spark, [(1, "some words", "en")]).selectExpr(
        "*", "INTERVAL '1' YEAR AS `kept.for`"
    )
    assert filter_by_language(docs, learn_profiles(docs)).selectExpr(
        "int(`kept.for`)"
    ).collect() == [(1,)]
