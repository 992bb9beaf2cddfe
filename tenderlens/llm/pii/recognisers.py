"""PII recognisers: a regex finds candidate spans and a validator confirms them.

Patterns are Java regular expressions. They are possessive and match only from the start of a
character run, to avoid quadratic backtracking and stack overflows on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.llm.support.expressions import bind_once

# Maps each digit to the digit sum of its double, for the Luhn checksum.
_DIGITS, _DOUBLED = "0123456789", "0246813579"

# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_REFERENCE_WORDS = ("invoice", "isbn", "order", "part", "serial", "tracking")


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    A match of ``pattern`` that passes ``confirm`` gets the initial ``score``. Nearby ``supporting``
    words raise the score and ``opposing`` words lower it. If ``is_base`` is set, spans are reported
    regardless of score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    is_base: bool = False


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of a payment card number."""

    def compute_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, _DIGITS, _DOUBLED)
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), compute_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN (ISO 7064).

    The country code and check digits are moved to the end, and letters map to 10 through 35.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return bind_once(
        _extract_digits(match),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_ipv6(match: Column) -> Column:
    n_groups = F.regexp_count(match, F.lit("[0-9A-Fa-f]+"))
    n_double_colons = F.regexp_count(match, F.lit(":(?=:)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _build_iban_pattern() -> str:
    patterns = (
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(patterns)})\b"


RECOGNISERS = (
    Recogniser(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        score=0.85,
        supporting=("contact", "correo", "courriel", "email", "mail", "mailto"),
        is_base=True,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        score=0.6,
        supporting=("address", "client", "host", "ip", "server"),
        opposing=("build", "release", "section", "version"),
        is_base=True,
    ),
    Recogniser(
        "card",
        "[0-9](?:[ -]?+[0-9])++",
        _is_card,
        score=0.65,
        supporting=(
            "amex",
            "card",
            "carte",
            "credit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        opposing=_REFERENCE_WORDS,
        is_base=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        score=0.65,
        supporting=_PHONE_WORDS,
        is_base=True,
    ),
    Recogniser(
        "iban",
        _build_iban_pattern(),
        passes_mod97,
        score=0.85,
        supporting=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recogniser(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        score=0.5,
        supporting=("social security", "ssn"),
        opposing=_REFERENCE_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"(?=[0-9(])(?<![\w+(.-])(?<![0-9)] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-]?)[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])",
        lambda match: F.length(_extract_digits(match)).between(7, 12),
        score=0.3,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_WORDS,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}+){3,7}+(?![\w:])",
        _is_ipv6,
        score=0.6,
        supporting=("address", "client", "host", "ip", "ipv6", "server"),
    ),
    Recogniser(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        score=0.3,
        supporting=("apikey", "bearer", "key", "password", "secret", "token"),
        opposing=("checksum", "commit", "digest", "hash"),
    ),
)
