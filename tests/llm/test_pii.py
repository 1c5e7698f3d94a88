"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from churnforge.llm.pii import detect_pii, fit_detector, redact
from churnforge.llm.pii_candidates import LOOSE_GENERATORS, candidates
from churnforge.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    assert_native_plan,
    make_df,
    generate_prose,
    add_colliding_columns,
)


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_precision_and_recall_on_held_out_examples(spark, detector):
    rows = detect_pii(
        generate_synthetic_examples(spark, 2000, seed=7), detector
    ).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    detected_spans = {
        (n, *span[:3]) for n, row in enumerate(rows) for span in row.pii_spans
    }
    model_spans = {
        (n, *span[:3])
        for n, row in enumerate(rows)
        for span in row.pii_spans
        if not span.certain
    }
    assert len(true_spans & detected_spans) >= 0.97 * len(true_spans)
    assert (
        len(true_spans & model_spans) >= 0.95 * len(model_spans) > 0.7 * len(true_spans)
    )


REDACTION_CASES = {
    "😀 Mail jo.doe+x@mail.example.org, please.": "😀 Mail [EMAIL], please.",
    "I am jdoe [at] example [dot] com these days": "I am [EMAIL] these days",
    "Ring (212) 555-0187 or +44 20 7946 0958 tonight": "Ring [PHONE] or [PHONE] tonight",
    "You can call 2125550187 now": "You can call [PHONE] now",
    "Her card 4000 1234 5678 9011 expired": "Her card [CARD] expired",
    "Pay with 4242-4242-4242-4242.": "Pay with [CARD].",
    "Seen on 192.0.2.17 and 2001:db8::8a2e:370": "Seen on [IP] and [IP]",
    "At +1 (843) 555-7672 170.106.47.218 then": "At [PHONE] [IP] then",
    "It says 219-09-9999 there": "It says [SSN] there",
    "Send it to FR14 2004 1010 0505 0001 3M02 606 soon": "Send it to [IBAN] soon",
    'with token = "0123456789abcdef0123456789abcdef01234567" set': 'with token = "[SECRET]" set',
}
NON_PII_TEXTS = [
    "Your order 2125550187 has shipped",
    "The number 4000123456789011 is large",
    "See commit 0123456789abcdef0123456789abcdef01234567 for it",
    "On 2021-03-14 at 12:30:45 we sold 1.250.000 units of version 10.400.3.1",
    "Pi is 3.14159265 and the war lasted 1939-1945",
    generate_prose(1, 2000),
    "",
    None,
]


def test_redaction_depends_on_context(spark, detector):
    redacted_df = redact(
        make_df(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS])), detector
    )
    assert_native_plan(redacted_df)
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


# Synthetic numbers that are adjacent within a single sequence of digits and separators.
ADJACENT_PII_CASES = {
    "Pay with 4242424242424242 12/25 today": "Pay with [CARD] 12/25 today",
    "Pay with 4242 4242 4242 4242 12/25 today": "Pay with [CARD] 12/25 today",
    "Use 4242424242424242 5555555555554444 now": "Use [CARD] [CARD] now",
    "Use 4242-4242-4242-4242 5555-5555-5555-4444 4111-1111-1111-1111 now": "Use [CARD] [CARD] [CARD] now",
    "On 2021-03-14 5555555555554444 was used": "On 2021-03-14 [CARD] was used",
    "From 192.0.2.17 4242 4242 4242 4242 came": "From [IP] [CARD] came",
    "Tel. 030 5550 1871 030 5550 1872 today": "Tel. [PHONE] [PHONE] today",
    "You can call 2125550187 2125550188 now": "You can call [PHONE] [PHONE] now",
    "In 1998 2004 2011 2015 2019 2023 it rained": "In 1998 2004 2011 2015 2019 2023 it rained",
}


def test_adjacent_numbers_are_detected_separately(spark, detector):
    redacted_df = redact(make_df(spark, enumerate(ADJACENT_PII_CASES)), detector)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        ADJACENT_PII_CASES.values()
    )


def test_candidates_cover_all_digit_group_spans_of_valid_length(spark):
    rng = random.Random(3)
    text = "é " + "".join(
        f"{rng.randrange(10 ** rng.randint(1, 9))}{rng.choice(' ./-')}"
        for _ in range(300)
    )
    groups = list(re.finditer("[0-9]+", text))
    expected = set()
    for i, first in enumerate(groups):
        for last in groups[i : i + 19]:
            value = text[first.start() : last.end()]
            for kind, min_digits, max_digits in (("card", 12, 19), ("phone", 7, 15)):
                if min_digits <= sum(map(str.isdigit, value)) <= max_digits:
                    expected.add((kind, first.start(), last.end(), value))
    candidate_spans = (
        make_df(spark, [(0, text)])
        .select(candidates(F.col("text"), LOOSE_GENERATORS))
        .first()[0]
    )
    assert {
        span[:4] for span in candidate_spans if span.kind in ("card", "phone")
    } == expected


def test_certain_spans_match_reference_patterns(spark, detector):
    rng = random.Random(5)
    fragments = [*"aZ_%+-.@@. ()é😀\n0159", "255", "256", "0007", "1.2.", "b.c"]
    fragments += ["4111111111111111", "+49 30 ", "4242 4242 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.999.1.1.1",
        "é a@b.cd 10.0.0.1, " * 400,
    ]
    for row in detect_pii(make_df(spark, enumerate(texts)), detector).collect():
        certain_spans = [span[:3] for span in row.pii_spans if span.certain]
        assert sorted(certain_spans) == sorted(
            brute_force.find_validated_pii_spans(row.text)
        ), row.text


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(
    spark, detector
):
    texts = [
        unit * 200_000 + " @ 1: x@y.zz" for unit in ("a", "1", "1 ", "a.", "f:", "+")
    ] + ["x@y" + ".z" * 200_000]
    for row in detect_pii(make_df(spark, enumerate(texts)), detector).collect():
        assert (row.pii_spans[-1].kind, row.pii_spans[-1].end) == (
            "email",
            len(row.text),
        )


def test_handles_overlapping_spans_duplicate_rows_and_colliding_columns(
    spark, detector
):
    docs = add_colliding_columns(
        make_df(spark, [(None, "a 1.2.3.4@b.cc +4 222 222 222 222 z")] * 2), "pii_spans"
    )
    assert [
        len(row["pii_spans"])
        for row in assert_colliding_columns_preserved(detect_pii(docs, detector))
    ] == [4, 4]
    assert [
        row["text"]
        for row in assert_colliding_columns_preserved(redact(docs, detector))
    ] == ["a [EMAIL] [PHONE] z"] * 2


def test_fit_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="right and wrong"):
        fit_detector(generate_synthetic_examples(spark).filter("size(spans) = 0"))
