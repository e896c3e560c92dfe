"""Helpers for building and inspecting small document DataFrames. All text is synthetic."""

import random

from martwright.operators.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score margin count row data ids kept spans slot start size number fingerprint component component_id
    keep_id suspect n_tokens prefix_tokens hits decoded toxic _text""".split()


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from texts (with IDs from 0) or (doc_id, text[, lang[, source]]) tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ten", "ru", "sha", "pe", "dor", "vi", "nu"),
):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
