"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from tenderlens.llm import queries
from tenderlens.llm.pii.spans import find_pii, redact_pii
from tests.llm.corpus import make_documents, get_physical_plan, runs_python, sample_rows
from tests.support import to_sorted_tuples

CARD = "4111 1111 1111 1111"
PHONE = "+1 555 010 0199"
LONG_RUN_TEXT = f"{'7' * 300_000} {'a' * 300_000}"


def extract_digits(match):
    return [int(character) for character in match if character in "0123456789"]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        *" .-+@_()\n😀é٣",
        "a@b.c",
        "a",
        "1",
        "0255",
        "256",
        "10.0.0.1",
        CARD,
        PHONE,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)]
    actual = to_sorted_tuples(
        find_pii(make_documents(spark, enumerate(texts)).repartition(8))
    )
    base_spans = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for _, spans in actual
    ]
    assert base_spans == list(map(plain_spans, texts))


EXPECTED_REDACTIONS = {
    None: None,
    "": "",
    "Nothing in chapter 12, of 2024-03-01.": "Nothing in chapter 12, of 2024-03-01.",
    "\N{BYTE ORDER MARK}😀 jo@mail.example, 10.1.2.3": "\N{BYTE ORDER MARK}😀 [EMAIL], [IP]",
    f"{CARD} but 4111 1111 1111 1112": "[CARD] but 4111 1111 1111 1112",
    "root@10.1.2.3 overlaps": "[EMAIL] overlaps",
    "DE89 3704 0044 0532 0130 00 BIC": "[IBAN] BIC",
    "GB82WEST12345698765432, GB83WEST12345698765433": "[IBAN], GB83WEST12345698765433",
    "123-45-6789 or 666-45-6789": "[SSN] or 666-45-6789",
    "order 123-45-6789": "order 123-45-6789",
    "Call (030) 5550 1234": "Call [LOCAL_PHONE]",
    "Room (030) 5550 1234": "Room (030) 5550 1234",
    "from 2001:db8::8a2e:370:7334.": "from [IPV6].",
    'API_TOKEN = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'API_TOKEN = "[SECRET]"',
    "commit 0a1b2c3d4e5f6a7b8c9d0e1f": "commit 0a1b2c3d4e5f6a7b8c9d0e1f",
    f"{LONG_RUN_TEXT} a@b.c": f"{LONG_RUN_TEXT} [EMAIL]",
    "a@" + "b." * 100_000 + "c": "[EMAIL]",
    "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
}


def test_redaction(spark):
    rows = [*enumerate(EXPECTED_REDACTIONS), (None, "a@b.c"), (None, "a@b.c")]
    input_df = make_documents(spark, rows).selectExpr("*", "0L AS n_chars")
    redacted_df = redact_pii(input_df)
    expected = [(None, "[EMAIL]")] * 2 + list(enumerate(EXPECTED_REDACTIONS.values()))
    assert redacted_df.columns == input_df.columns
    assert to_sorted_tuples(redacted_df, "doc_id", "text", "n_chars", "spans") == [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected
    ]


def test_context_adjusts_scores_without_dropping_base_spans(spark):
    texts = [
        "1.2.3.4",
        "server 1.2.3.4",
        "1.2.3.4 (version)",
        f"server{' ' * 41}1.2.3.4",
        None,
    ]
    actual = to_sorted_tuples(
        find_pii(make_documents(spark, enumerate(texts))), "doc_id", "spans.score"
    )
    assert [scores for _, scores in actual] == [[0.6], [0.95], [0.25], [0.6], []]


def test_context_window_extends_across_adjacent_matches_up_to_its_limit(spark):
    # These phone numbers and keys are synthetic.
    phone_a = "555-123-4567"
    phone_b = "555-234-5678"
    key = "0a1b2c3d4e5f6a7b8c9d0e1f"
    both_redacted = "[LOCAL_PHONE], [LOCAL_PHONE]"
    cases = {
        f"Phone: {phone_a}, {phone_b}": f"Phone: {both_redacted}",
        f"{phone_a}, {phone_b} (fax)": f"{both_redacted} (fax)",
        f"token {key} {key}": "token [SECRET] [SECRET]",
        "order 123-45-6789, 123-45-6780": "order 123-45-6789, 123-45-6780",
        f"Phone{'😀' * 21}{phone_a}, {phone_b}": f"Phone{'😀' * 21}{both_redacted}",
        f"Phone{'😀' * 22}{phone_a}, {phone_b}": f"Phone{'😀' * 22}[LOCAL_PHONE], {phone_b}",
        f"{phone_a}, {phone_b}{'😀' * 23}fax": f"{both_redacted}{'😀' * 23}fax",
        f"{phone_a}, {phone_b}{'😀' * 24}fax": f"{phone_a}, [LOCAL_PHONE]{'😀' * 24}fax",
    }
    redacted_df = redact_pii(make_documents(spark, enumerate(cases)))
    assert to_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return queries.personal_data(spark, sample_dir)


def test_sample_documents_match_reference(sample, sample_dir):
    def summarize_spans(text):
        spans = plain_spans(text) if re.search("[0-9@]", text) else []
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = (serialized.count(kind) for kind in REFERENCE_RULES)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    rows = sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert to_sorted_tuples(sample, *sample.columns[:6]) == [
        (doc_id, *summarize_spans(text)) for doc_id, text in rows
    ]


def test_plan_has_no_python_udfs_or_shuffles(sample):
    assert not runs_python(sample) and "Exchange" not in get_physical_plan(sample)
