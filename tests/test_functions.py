"""Tests for the scalar text, price and date column functions."""

import math
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderlens.functions import dates, prices, text
from tests.support import create_df, settings

MESSY_TEXTS = st.lists(
    st.text("naNoOe é-'2ßक(\N{ZERO WIDTH SPACE}\x00" + text.WHITE_SPACE, max_size=8),
    min_size=150,
)


def apply_column_function(spark, function, values):
    df = create_df(spark, "at int, value string", enumerate(values))
    return [
        row[1] for row in sorted(df.select("at", function(F.col("value"))).collect())
    ]


def assert_maps(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


@given(MESSY_TEXTS)
@examples(max_examples=4, deadline=None, derandomize=True, database=None)
def test_whitespace_and_case_follow_unicode_rules(spark, texts):
    def apply_text_functions(value):
        return F.array(
            text.strip(value), text.normalise_whitespace(value), text.title_case(value)
        )

    expected = [
        [value.strip(), " ".join(value.split()), value.title()] for value in texts
    ]
    assert apply_column_function(spark, apply_text_functions, texts) == expected


@given(MESSY_TEXTS)
@examples(max_examples=3, deadline=None, derandomize=True, database=None)
def test_cleaning_is_idempotent(spark, texts):
    def is_idempotent(value):
        name = text.clean_name(value)
        status = text.clean_status(value)
        return name.eqNullSafe(text.clean_name(name)) & status.eqNullSafe(
            text.clean_status(status)
        )

    assert all(apply_column_function(spark, is_idempotent, texts))


def test_clean_name(spark):
    expected = {
        "  Max\xa0 secure\n(sme) ": "MAX SECURE (SME)",
        "émile\x1f": "ÉMILE",
        "a\N{ZERO WIDTH SPACE}b": "A\N{ZERO WIDTH SPACE}B",
        "Nancy": "NANCY",
        "n an": "N AN",
    }
    missing_names = [None, "", "\t", " nAn", "None\n"]
    assert_maps(spark, text.clean_name, expected | dict.fromkeys(missing_names))


def test_clean_status(spark):
    expected = {
        " NON-COMPLIANT\xa0": "Non-Compliant",
        "qualified (2nd  review)": "Qualified (2Nd  Review)",
        "bidder's wish": "Bidder'S Wish",
        " ": "",
    }
    assert_maps(
        spark,
        text.clean_status,
        expected | dict.fromkeys([None, "nan", "None", "NONE "]),
    )


def test_extracts_item_names_and_bracket_labels(spark):
    assert_maps(
        spark, text.item_names, {" a ,\tB  c,,A, , ": ["A", "B C"], None: [], ",": []}
    )
    assert_maps(
        spark, text.bracket_labels, {"A(X)( X )()((Y Z))(": ["X", "Y Z"], "A": []}
    )


@pytest.mark.parametrize(
    ("rule", "column"), [(prices.clean_price, 0), (prices.extract_price, 1)]
)
def test_price_parsing(spark, rule, column):
    cases = {
        "₹3,40,000.50": (340000.5, 340000.5),
        "\n ₹\xa0-5 ": (-5, -5),
        "INR +1.e2": (100, 100),
        ".5": (0.5, 0.5),
        "1.5 Cr.": (1.5, 1.5),
        "-Infinity": (-math.inf, -math.inf),
        "+iNf": (math.inf, math.inf),
        "Rs.500": (500, 0.5),
        "Rs. 500": (500, None),
        "2 Cr": (2, None),
        "1 000": (1000, None),
        "R,s5": (5, 5),
        "1_000": (None, 1000),
        "1e400": (None, math.inf),
        "9" * 5000: (None, math.inf),
    }
    malformed = [None, "", "nan", "NaN", "N/A", "rs 940"]
    malformed += ["1.5d", "1f", "0x10", "1__0", "_1", ".", "1e"]
    expected = {value: outputs[column] for value, outputs in cases.items()}
    assert_maps(spark, rule, expected | dict.fromkeys(malformed))


def test_unit_count(spark):
    invalid_quantities = [
        None,
        "",
        "0",
        "000",
        "-1",
        "1,000",
        "12 sets",
        "3\n",
        "1234567890",
    ]
    assert_maps(
        spark,
        prices.unit_count,
        {"7": 7, "010": 10} | dict.fromkeys(invalid_quantities),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_portal_time_parses_day_first_regardless_of_time_zone(spark, zone):
    expected = {
        "05-06-2025 9:00 PM": datetime(2025, 6, 5, 21),
        "29-02-2024 12:05 AM": datetime(2024, 2, 29, 0, 5),
        "31-12-2024 12:59 PM": datetime(2024, 12, 31, 12, 59),
        "10-03-2024 2:30 AM": datetime(2024, 3, 10, 2, 30),
    }
    out_of_range = ["29-02-2025 9:00 PM", "01-13-2025 9:00 PM", "01-01-2025 13:00 PM"]
    malformed = [
        None,
        "",
        "5-6-2025 9:00 PM",
        "05-06-2025 9:00 pm",
        "05-06-2025 9:00 PM\n",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(
            spark, dates.portal_time, expected | dict.fromkeys(out_of_range + malformed)
        )
