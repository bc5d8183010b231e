"""PII detection tests. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest

from shelfmark.llm import pii, queries
from shelfmark.llm.pii_labelers import find_candidates
from tests.helpers import make_df, collect_sorted_rows, sort_rows
from tests.llm.corpus import DOCS_SCHEMA, generate_prose, read_stored_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
EXPECTED_REDACTIONS = {
    "Dear Maria Lindqvist, thanks": "Dear <name>, thanks",
    "😀 call (202) 555-0147 now": "😀 call <phone> now",
    "write to kalo [at] example [dot] org": "write to <email>",
    "bank: DE89 3704 0044 0532 0130 00.": "bank: <iban>.",
    "SSN 123-45-6789": "SSN <national_id>",
    "card 4111.1111.1111.1111": "card <card>",
    "+4111 1111 1111 1111 or 1.2.3.4@x.org": "+<card> or <email>",
}
TEXTS_WITHOUT_PII = [
    "under the General Public License, version 3.",
    "order 4111111111111112 and 9807915762804491 left",
    "serial 800-555-0147 and build 300.200.100.400",
    "Emma Emma Emma",
]


def find_reference_base_spans(text: str) -> list[tuple[int, str, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (match.start(), kind, match.end())
        for kind, pattern in PII_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_reference_and_extra_spans_are_valid_cards(spark, corpus):
    expected = []
    allowed_extra_spans = defaultdict(set)
    for doc_id, text, _ in read_stored_rows(corpus, "documents"):
        spans = find_reference_base_spans(text or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        counts = (
            sum(kind == target_kind for _, kind, _ in spans)
            for target_kind in PII_PATTERNS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
        # The base pattern misses a valid card number that is directly followed by another number.
        cards = (
            m
            for m in re.finditer("[0-9]{16}", text or "")
            if find_reference_base_spans(m[0])
        )
        allowed_extra_spans[doc_id] |= {
            f"card:{m.start()}:{m.end()}" for m in cards
        } - set(serialized.split(","))

    actual = []
    for row in queries.personal_data(spark, corpus).collect():
        remaining_spans = (
            span
            for span in row.spans.split(",")
            if span not in allowed_extra_spans[row.doc_id]
        )
        actual.append((*row[:-1], ",".join(remaining_spans)))
    assert sort_rows(actual) == sort_rows(expected)


def test_base_spans_match_reference_on_fuzzed_text():
    rng = random.Random(10)
    fragments = [
        *"ab@@...--  ++()_é\n٣0129",
        "255",
        "256",
        "1.2.",
        "4111 1111",
        "11111111",
        "@x.yz",
    ]
    for _ in range(8_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        candidates = pii.profiled_candidates(text.encode())
        base_spans = [
            (start, kind, end) for kind, start, end, is_base, _ in candidates if is_base
        ]
        assert base_spans == find_reference_base_spans(text), text


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "a@", "+1(", "0.", "Ab "])
def test_find_candidates_runs_in_linear_time_on_repetitive_input(unit):
    start = time.process_time()
    find_candidates(unit * 100_000 + " [at] x@y")
    assert time.process_time() - start < 10


def test_classifier_adds_spans_and_leaves_clean_text_unchanged(spark, sample_dir):
    cases = [*EXPECTED_REDACTIONS, *TEXTS_WITHOUT_PII, generate_prose(1, 200)]
    sample_texts = [text for _, text, _ in read_stored_rows(sample_dir, "documents")]
    docs_df = make_df(spark, DOCS_SCHEMA, enumerate([*cases, *sample_texts]))

    spans_df, model = pii.detect_pii(docs_df)

    assert collect_sorted_rows(spans_df.filter("doc_id = 1"), "inline(spans)") == [
        ("phone", 7, 21, False)
    ]
    redacted_df = docs_df.filter(f"doc_id < {len(cases)}").select(
        "text", pii.redact(spark, "text", model)
    )
    assert dict(redacted_df.collect()) == {
        text: EXPECTED_REDACTIONS.get(text, text) for text in cases
    }


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(11)
    true_reliabilities = np.array([0.7, 0.95, 0.85, 0.55])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels)
    votes *= rng.random((50_000, 4)) < 0.7
    estimated = pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.015)


def test_classifier_detects_span_when_all_labelers_abstain(spark):
    # The phone numbers are synthetic.
    texts = ["try 415.555.0171", *(f"call 202-555-01{n:02d}" for n in range(100))]
    docs_df = make_df(spark, DOCS_SCHEMA, enumerate(texts))

    spans_df, model = pii.detect_pii(docs_df)

    first_doc_filter = "doc_id = 0"
    assert collect_sorted_rows(spans_df.filter(first_doc_filter), "inline(spans)") == [
        ("phone", 4, 16, False)
    ]
    assert (
        docs_df.filter(first_doc_filter)
        .select(pii.redact(spark, "text", model))
        .first()[0]
        == "try <phone>"
    )


def test_single_positive_and_negative_votes_yield_same_span_with_different_profiles():
    # The phone number is synthetic.
    positive_candidates, negative_candidates = (
        pii.profiled_candidates(keyword + b" 415.555.0171")
        for keyword in (b"phone", b"order")
    )
    assert [span[:4] for span in positive_candidates + negative_candidates] == [
        ("phone", 6, 18, False)
    ] * 2
    assert positive_candidates != negative_candidates
