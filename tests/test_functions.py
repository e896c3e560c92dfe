"""Test column expressions against hand-computed values and Python references. Malformed inputs are synthetic."""

import hashlib
import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from martwright.functions import amounts, dates, keys, parsing
from martwright.operators.frames import create_small_df
from martwright.session import overridden
from tests import support

UNPARSEABLE_NUMBERS = dict.fromkeys(
    [None, "", ".", "-", "$5", "NaN", "1e3", "1.2.3", "\t3", "3\n", "７", "1000000000"]
)
UNPARSEABLE_TIMESTAMPS = dict.fromkeys(
    [None, "", "today", "2026-02-30", "2026-1-5", "2026-01-05Z", "0000-01-01"]
    + ["2026-01-05 24:00:00", "2026-01-05 10:00"]
)


def apply_to_strings(spark, function, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return {
        row["text"]: row["value"]
        for row in support.collect_dicts(df.withColumn("value", function(col("text"))))
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.parse_money,
            {
                " 12.3 ": 12.3,
                "1.005": 1.01,
                "-1.005": -1.01,
                ".5": 0.5,
                "+5.": 5.0,
                "999999999.995": 1e9,
            }
            | {"0.004" + "9" * 60: 0.0, "0" * 60 + "7": 7.0}
            | UNPARSEABLE_NUMBERS,
        ),
        (
            parsing.parse_count,
            {
                "3.0": 3,
                " 3 ": 3,
                "2.99999999999999999999": 2,
                "-2.9": -2,
                ".9": 0,
                "-.9": 0,
                "999999999": 999999999,
            }
            | UNPARSEABLE_NUMBERS,
        ),
        (
            parsing.parse_number,
            {"0.15": 0.15, " -1 ": -1.0, "15": 15.0} | UNPARSEABLE_NUMBERS,
        ),
        (
            parsing.repair_price,
            {
                "$1,299.00 USD": 1299.0,
                "-5.00": 5.0,
                "(12.30)": 12.3,
                "12,30": 1230.0,
                "12.305": 12.31,
            }
            | dict.fromkeys([None, "", "N/A", "12.30.1", "see invoice."]),
        ),
        (
            parsing.parse_instant,
            {
                " 2026-01-05 ": datetime(2026, 1, 5),
                "2026-01-05 10:00:00": datetime(2026, 1, 5, 10),
                "2026-01-05T23:30:00-08:00": datetime(2026, 1, 6, 7, 30),
                "2026-01-05T10:00:00.1234569Z": datetime(2026, 1, 5, 10, 0, 0, 123456),
            }
            | UNPARSEABLE_TIMESTAMPS,
        ),
        (
            parsing.parse_day,
            {
                "2026-01-05T23:30:00-08:00": date(2026, 1, 5),
                "2024-02-29": date(2024, 2, 29),
            }
            | UNPARSEABLE_TIMESTAMPS,
        ),
        (
            parsing.normalize_code,
            {" Amazon ": "amazon", "\tEtsy": "\tetsy", "": "", None: None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsers_return_parsed_value_or_null(spark, ansi, function, cases):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_strings(spark, function, cases) == cases


def mutate_strings(valid_texts, count=4000):
    """Yield variants of valid strings with up to two characters inserted, replaced or deleted."""
    rng = random.Random(9)
    for _ in range(count):
        text = rng.choice(valid_texts)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"00123456789.+-: TZe$,\t\n"])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def reference_parse_number(text):
    is_number = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text)
    return Decimal(text) if is_number and Decimal(text).copy_abs() < 10**9 else None


def in_cents(number):
    return float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    ("function", "ignored", "convert"),
    [
        (parsing.parse_money, "", in_cents),
        (parsing.parse_count, "", int),
        (parsing.parse_number, "", float),
        (parsing.repair_price, "[^0-9.]", in_cents),
    ],
)
def test_fuzzed_number_parsing_matches_python_reference(
    spark, function, ignored, convert
):
    texts = mutate_strings(
        ["7", "12.30", "-0.995", " +.5 ", "999999999.99", "0" * 45 + "1." + "4" * 45]
    )
    numbers = {
        text: reference_parse_number(re.sub(ignored, "", text)) for text in texts
    }
    expected = {
        text: None if number is None else convert(number)
        for text, number in numbers.items()
    }
    assert apply_to_strings(spark, function, numbers) == expected


def reference_parse_date_and_timestamp(text):
    pattern = r" *(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):([0-5]\d))?)? *"
    if not (match := re.fullmatch(pattern, text)):
        return None, None
    *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    try:
        local_ts = datetime(*map(int, datetime_parts), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None, None
    if offset > timedelta(hours=18):
        return None, None
    return local_ts.date(), local_ts + offset if sign == "-" else local_ts - offset


def test_fuzzed_timestamp_parsing_matches_python_reference(spark):
    valid_texts = [
        "2024-02-29",
        " 2026-03-31 23:59:59",
        "2026-01-05T10:00:00.123456789012Z",
        "2026-12-31T23:30:00-08:00",
    ]
    expected = {
        text: reference_parse_date_and_timestamp(text)
        for text in mutate_strings(valid_texts)
    }
    days = apply_to_strings(spark, parsing.parse_day, expected)
    timestamps = apply_to_strings(spark, parsing.parse_instant, expected)
    assert {text: (days[text], timestamps[text]) for text in expected} == expected


def test_utc_date_ignores_session_timezone_and_floors_pre_epoch_timestamps(spark):
    cases = {
        "2026-01-05 23:59:59.999999": date(2026, 1, 5),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
    }
    assert (
        apply_to_strings(
            spark, lambda _: dates.utc_date("cast(text || 'Z' AS timestamp)"), cases
        )
        == cases
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**13)),
        min_size=30,
        max_size=60,
    )
)
def test_rounded_ratio_is_exact(spark, cents):
    rounding_edge_cases = [
        (25, 100),
        (-25, 100),
        (249_999_999_999, 10**12),
        (10**22 + 5 * 10**19, 10**21),
    ]
    pairs = [
        (Decimal(num).scaleb(-2), Decimal(denom).scaleb(-2))
        for num, denom in cents + rounding_edge_cases
    ]
    df = create_small_df(spark, pairs, "top decimal(33,2), bottom decimal(33,2)")
    with localcontext(prec=60):
        expected = [
            float((num / denom).quantize(Decimal("0.1"), ROUND_HALF_UP))
            for num, denom in pairs
        ]
    assert [
        row[0] for row in df.select(amounts.rounded_ratio("top", "bottom", 1)).collect()
    ] == expected


def test_ratios_return_null_for_zero_denominator(spark):
    zero_df = spark.range(1)
    assert zero_df.select(
        amounts.ratio(lit(1), "id"), amounts.rounded_ratio(lit(1), "id", 1)
    ).first() == (None, None)


def test_order_line_key_formats_prices_without_padding_or_exponent(spark):
    formatted_prices = {
        "12.00": "12.0",
        "12.30": "12.3",
        "12.35": "12.35",
        "0.01": "0.01",
        "10000000.00": "10000000.0",
    }
    rows = [("Ö-1", "P", 2, Decimal(price)) for price in formatted_prices]
    df = create_small_df(
        spark,
        rows,
        "order_id string, sku string, quantity int, unit_price decimal(12,2)",
    )
    expected = [
        hashlib.md5(f"Ö-1|P|2|{price}".encode()).hexdigest()
        for price in formatted_prices.values()
    ]
    assert [row[0] for row in df.select(keys.order_line_key()).collect()] == expected


def test_stable_hash_and_pick_by_modulo_match_python_reference(spark):
    texts = ("P-1", "", "Crème")
    hashes = {
        text: int.from_bytes(hashlib.sha256(text.encode()).digest()[:4], "big")
        for text in texts
    }
    assert apply_to_strings(spark, keys.stable_hash, hashes) == hashes
    picked = apply_to_strings(
        spark, lambda text: keys.pick_by_modulo("abc", keys.stable_hash(text)), hashes
    )
    assert picked == {text: "abc"[number % 3] for text, number in hashes.items()}


quoted_fields = st.text('a,"\r\n\\ é', max_size=6).map(
    lambda text: '"' + text.replace('"', '""') + '"'
)
records = st.lists(quoted_fields | st.text("a\\ é", max_size=3), max_size=4).map(
    ",".join
)
csv_files = st.lists(
    st.tuples(records, st.sampled_from(["\n", "\r\n"])).map("".join), max_size=5
).map("".join)
