"""Tests for toxicity scoring. All insults and remarks are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.lexicon import Lexicon, allowed_edits
from martwright.llm.toxicity import (
    FUZZY_MATCH_FACTOR,
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
)
from martwright.llm.toxicity_training import train_toxicity_model
from martwright.operators.frames import create_small_df
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(word, term):
    row = list(range(len(term) + 1))
    for word_char in word:
        prev_row, row = row, [row[0] + 1]
        for i, term_char in enumerate(term):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char != word_char),
                )
            )
    return row[-1]


@given(
    st.sets(st.text("ab", min_size=1, max_size=11), max_size=8),
    st.text("abc", max_size=12),
)
def test_automaton_matches_brute_force(terms, word):
    distances = ((term, edit_distance(word, term)) for term in terms)
    expected = [
        (term, edits) for term, edits in distances if edits <= allowed_edits(term)
    ]
    assert sorted(Lexicon(terms).matches(word)) == sorted(expected)


def test_stems_match_exact_prefixes_only():
    lexicon = Lexicon(["gronk*", "gronkles"])
    assert lexicon.matches("gronklez") == [("gronk*", 0), ("gronkles", 1)]
    assert lexicon.matches("grankles") == [("gronkles", 1)]
    assert lexicon.matches("agronk") == []


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "what a stupd thing to write",
        "Go away, IMBECILLE",
        "you 1d10t",
        "what an a$$hole",
        'He said "hello" and you, moron, said "bye".',
        "It's your fault, you moron, and that's that",
    ],
)
def test_flags_abusive_text(text):
    assert ToxicityModel().assess(text)[0] >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        'The post read "you stupid idiot, you moron, you loser" and was removed.',
        "The review ends with “only an imbecile would buy this”.",
        "> you moron\nPlease keep it civil.",
        "The word idiot comes from Greek.",
        "You are not stupid.",
        "The scrum met in the studio.",
    ],
)
def test_does_not_flag_quotations_or_benign_words(text):
    assert ToxicityModel().assess(text)[0] < TOXICITY_THRESHOLD


def test_targeted_and_repeated_abuse_scores_higher():
    scores = [
        ToxicityModel().assess(text)[0]
        for text in ("an idiott", "an idiot", "you idiot", "you stupid idiot")
    ]
    assert scores == sorted(set(scores))


def test_scores_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "moron"), (3, "moron")]
    rows += [(None, generate_text(1, 100_000) + " idoit morron"), (4, "a" * 99999)]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), keep=["doc_id", "score"]
    )
    assert scored_df.columns == [
        "doc_id",
        "score",
        "hits",
    ] and "Exchange" not in get_executed_plan(scored_df)
    results = scored_df.collect()
    assert [row.score for row in results] == pytest.approx([0, 0, 0.8, 0.8, 0.6, 0])
    assert [tuple(hit)[:4] for hit in results[4].hits] == [("morron", "moron", 1, True)]
    assert score_toxicity(documents(spark, [])).collect() == []


def test_training_learns_terms_stems_and_benign_near_matches(spark):
    insults = ["zibbertosh", "gronk" + "{}", "", "", "", "closer"]
    texts = [
        f"{generate_text(n, 30)} {insults[n % 6].format(generate_text(n, 1))}"
        for n in range(180)
    ] + [None, ""]
    labels = [(n, int(n % 6 < 2)) for n in range(182)] + [(0, 0), (None, 1), (2, None)]
    model = train_toxicity_model(
        with_conflicting_columns(documents(spark, texts)),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    expected = {
        "zibbertosh": True,
        "zibertosch": True,
        "gronkful": True,
        "loser": True,
        "closer": False,
        "": False,
    }
    assert {
        word: model.assess(f"{generate_text(999, 200)} {word}")[0] >= TOXICITY_THRESHOLD
        for word in expected
    } == expected


@pytest.mark.parametrize("uses", [1, 120])
def test_benign_near_match_does_not_exempt_other_misspellings(spark, uses):
    endings = ["moron"] * 30 + ["morn"] * uses + [""] * (150 - uses)
    docs = documents(
        spark, [f"{generate_text(n, 30)} {ending}" for n, ending in enumerate(endings)]
    )
    model = train_toxicity_model(
        docs,
        create_small_df(spark, [(n, int(n < 30)) for n in range(180)], LABELS_SCHEMA),
    )
    expected = {"you morron": True, "m0rron": True, "morn": False, "m0rn": False}
    assert {
        text: model.assess(text)[0] >= TOXICITY_THRESHOLD for text in expected
    } == expected
    assert (
        model.assess("morron")[1][0].strength
        == model.weights["moron"] * FUZZY_MATCH_FACTOR
    )


def test_flags_typo_inside_learned_stem(spark):
    endings = ["gronkles", "gronkish", "gronkery"] * 10 + ["grankish"] * 10 + [""] * 80
    docs = documents(
        spark, [f"{generate_text(n, 30)} {ending}" for n, ending in enumerate(endings)]
    )
    model = train_toxicity_model(
        docs,
        create_small_df(spark, [(n, int(n < 30)) for n in range(120)], LABELS_SCHEMA),
    )
    expected = {
        "gronkful": True,
        "grnkles": True,
        "gromkish": True,
        "groonkery": True,
        "grankish": False,
    }
    assert {
        word: model.assess(word)[0] >= TOXICITY_THRESHOLD for word in expected
    } == expected
    assert model.weights["gronkles"] == model.weights["gronk*"]


def test_training_without_informative_labels_returns_default_model(spark):
    assert (
        train_toxicity_model(
            documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
        )
        == ToxicityModel()
    )
    model = train_toxicity_model(
        documents(spark, ["one", "two"]),
        create_small_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA),
    )
    assert model == ToxicityModel()
