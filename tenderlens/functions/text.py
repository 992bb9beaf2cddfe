"""Text normalisation. All functions propagate nulls unless documented otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four separator control characters, as a string and as a regex. Spark's
# ``trim`` and ``\s`` match only ASCII, but portal text often contains non-breaking spaces.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_SPACES = f"{_SPACE}+"
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"

# String representations of missing values written by upstream tools.
_NULL_WORD = "(?i:nan|none)"

# Technical evaluation statuses, in lowercase.
QUALIFIED_STATUS = "qualified"
REJECTED_STATUSES = ("disqualified", "non-compliant")


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return _to_column(text).isNotNull() & (_to_column(text) != "")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    # Fast path: nearly all values are single-spaced ASCII; checking costs a third of replacing.
    is_single_spaced_ascii = F.rlike(text, F.lit(r"^[ -~]*\z")) & ~F.contains(
        text, F.lit("  ")
    )
    return F.trim(
        F.when(is_single_spaced_ascii, _to_column(text)).otherwise(
            F.regexp_replace(text, _SPACES, " ")
        )
    )


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace."""
    return F.regexp_replace(text, _SPACES, "")


def remove_tokens(text: Column | str, *tokens: str) -> Column:
    """Remove all occurrences of each token, in the order given."""
    for token in tokens:
        text = F.replace(text, F.lit(token))
    return text


def is_valid_name(raw_name: Column | str) -> Column:
    """Check if ``clean_name`` would be non-null. Much cheaper than cleaning, so use in filters."""
    return ~F.rlike(raw_name, F.lit(rf"^{_SPACE}*+{_NULL_WORD}?{_SPACE}*+\z"))


def clean_name(raw_name: Column | str) -> Column:
    """Uppercase a vendor name and normalise whitespace; return null for blank, 'nan' or 'None'."""
    return F.when(is_valid_name(raw_name), F.upper(normalise_whitespace(raw_name)))


def title_case(text: Column | str) -> Column:
    """Capitalise each run of letters: 'NON-COMPLIANT (2nd)' gives 'Non-Compliant (2Nd)'.

    ``initcap`` starts a word only after a space, so each run borrows one for the call.
    """
    padded = F.regexp_replace(text, f"{_CASED}++", " $0")
    return F.regexp_replace(F.initcap(padded), f" (?={_CASED})", "")


def clean_status(raw_status: Column | str) -> Column:
    """Trim and title-case a status; 'nan' and 'None' become null, while '' is preserved."""
    status = strip(raw_status)
    title_cased = F.when(status.rlike(r"^[A-Z][a-z]*\z"), status).otherwise(
        title_case(status)
    )
    return F.when(~status.rlike(rf"^{_NULL_WORD}\z"), title_cased)


def is_rejected(status: Column | str) -> Column:
    """Check whether the status indicates a failed technical evaluation. Never returns null."""
    return F.lower(strip(null_to_empty(status))).isin(*REJECTED_STATUSES)


def is_qualified(status: Column | str) -> Column:
    """Check whether the status indicates a passed technical evaluation. Never returns null."""
    return F.lower(strip(null_to_empty(status))) == QUALIFIED_STATUS


def item_names(item_category: Column | str) -> Column:
    """Split a category on commas into distinct, normalised uppercase items. Never returns null."""
    items = F.split(
        F.upper(normalise_whitespace(null_to_empty(item_category))), " ?, ?"
    )
    return F.array_distinct(F.array_remove(items, ""))


def bracket_labels(name: Column | str) -> Column:
    """Extract distinct labels from a cleaned name: 'ACME(SME)( LCL )' yields 'SME' and 'LCL'."""
    labels = F.regexp_extract_all(name, F.lit(r"\(([^()]*+)\)"))
    return F.array_distinct(F.array_remove(F.transform(labels, strip), ""))


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text
