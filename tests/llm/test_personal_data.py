"""Tests for PII detection: seed matches against reference regexes, and bootstrapped matches.

All addresses and numbers here are synthetic.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from likeminded.llm.mentions import KINDS, find_mentions
from likeminded.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    clean_doc_rows,
    collect_sorted_rows,
)

FRAGMENTS = [
    *" .-+@()_%aé😀0159",
    *(
        "255",
        "256",
        "007",
        "1.2.3.4",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "[at]",
    ),
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(extract_digits(str(2 * d))) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def seeds(text):
    return [
        (KINDS[m.kind], m.start, m.end)
        for m in find_mentions(text)
        if m.kind is not None
    ]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_seeds_equal_validated_reference_regex_matches(text):
    assert seeds(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_finds_match_after_long_repeated_prefix():
    for fragment in ("a", "7", "7 ", "a.", "+7", "a@", "(", "0"):
        text = fragment * 200_000 + ".1.1.1 ; x@y.z"
        assert ("email", len(text) - 5, len(text)) in seeds(text)


def test_edge_case_documents(spark):
    text = "😀 jo@example.com, 10.0.0.1 or 10.0.0.256; 4111-1111-1111-1111 +44 20 7946 0000."
    rows = [*EDGE_CASE_DOCS, (20, text), (20, text)]
    actual = collect_sorted_rows(find_personal_data(make_docs_df(spark, rows)))
    assert [doc_id for doc_id, _ in actual] == sorted(
        doc_id for doc_id, _ in clean_doc_rows(rows)
    )
    expected = [
        ("email", "jo@example.com"),
        ("ip", "10.0.0.1"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+44 20 7946 0000"),
    ]
    for doc_id, spans in actual:
        matches = [(span.kind, text[span.start : span.end]) for span in spans]
        assert matches == (expected if doc_id == 20 else [])


def test_bootstrapping_finds_new_identifiers_from_seeds(any_layout):
    texts = [f"Please call me on +1 555 010 {i:04} today" for i in range(50)]
    texts += [f"Write to user{i}@example.com soon" for i in range(30)]
    texts += [f"Please call me on (555) 010-{i:04} today" for i in range(15)]
    texts += [f"Our hotline is (555) 010-{i:04} now" for i in range(15)]
    texts += [f"Your order number 900-100-{i:04} shipped" for i in range(30)]
    texts += ["Write to jo[at]example.com soon", "Our hotline is 555.019.9999 now"]
    docs_df = make_docs_df(any_layout, list(enumerate(texts)))

    def collect_bootstrapped_matches(iterations):
        return {
            (span.kind, texts[doc_id][span.start : span.end])
            for doc_id, spans in find_personal_data(docs_df, iterations).collect()
            for span in spans
            if not span.is_seed
        }

    first_iteration_matches = {("phone", f"(555) 010-{i:04}") for i in range(15)} | {
        ("email", "jo[at]example.com")
    }
    assert collect_bootstrapped_matches(1) == first_iteration_matches
    assert collect_bootstrapped_matches(3) == first_iteration_matches | {
        ("phone", "555.019.9999")
    }


def test_empty_input(spark):
    assert find_personal_data(make_docs_df(spark, [])).collect() == []
