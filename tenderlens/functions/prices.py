"""Parse currency and quantity strings. Malformed input returns null, never an error or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.functions.text import strip, remove_tokens, remove_whitespace

# Currency tokens removed by each parser, in removal order.
CLEANING_CURRENCY_TOKENS = ("₹", ",", "Rs.", "Rs", "Cr.", "Cr", "INR")
EXTRACTION_CURRENCY_TOKENS = ("₹", ",", "INR", "Rs", "Rs.", "Cr.")

# Spark's cast also accepts '1.5d', 'NaN' and hexadecimal floats, so strings are validated first.
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = "(?i:inf|infinity)"
_NUMBER = rf"^[+-]?(?:{_DECIMAL}|{_INFINITY})\z"


def clean_price(text: Column | str) -> Column:
    """Parse a stored price: '₹3,40,000' becomes 340000 and 'Rs. 500' becomes 500.

    Crores are not scaled ('1.5 Cr.' becomes 1.5). Infinity is accepted only as a literal;
    a number that overflows a double is treated as malformed.
    """
    cleaned = remove_whitespace(remove_tokens(text, *CLEANING_CURRENCY_TOKENS))
    price = cleaned.try_cast("double")
    return F.when(
        cleaned.rlike(_NUMBER) & (is_finite(price) | cleaned.rlike(_INFINITY)), price
    )


def extract_price(text: Column | str) -> Column:
    """Parse the price cell of a financial table.

    This parser is stricter than ``clean_price`` and shares a quirk with published datasets:
    'Rs' is removed before 'Rs.', so the dot remains and 'Rs.500' parses as 0.5. Internal
    whitespace makes a price malformed, while underscores are allowed as digit separators.
    """
    cleaned = F.regexp_replace(
        strip(remove_tokens(text, *EXTRACTION_CURRENCY_TOKENS)),
        "(?<=[0-9])_(?=[0-9])",
        "",
    )
    return F.when(cleaned.rlike(_NUMBER), cleaned.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that the number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def valid_price_or_null(price: Column) -> Column:
    """Return the price if it is positive and finite, otherwise null."""
    return F.when((price > 0) & (price < math.inf), price)


def unit_count(quantity: Column) -> Column:
    """Parse a quantity of up to nine digits; return null for 0 and for text like '12 sets'."""
    return F.when(quantity.rlike(r"^(?!0+\z)[0-9]{1,9}\z"), quantity.try_cast("int"))


def sum_valid_prices(price: Column) -> Column:
    """Sum the valid prices in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(valid_price_or_null(price)), F.lit(0.0))
