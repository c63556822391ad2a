"""PII detection and redaction tests. All addresses, numbers and credentials in this file are synthetic."""

import random

import pytest

from staytrail.llm.pii.examples import generate_synthetic_examples
from staytrail.llm.pii.model import SpanModel, fit_span_model
from staytrail.llm.pii.redaction import find_personal_data, redact
from tests.checks import physical_plan
from tests.llm.plain import find_strict_spans

REDACTION_CASES = {
    "Write to é😀 ann.lee@example.org today.": "Write to é😀 <EMAIL> today.",
    "From 10.0.0.255, not 10.0.0.256": "From <IP>, not 10.0.0.256",
    "Card 4111 1111 1111 1111 or ring +44 (20) 7946-0000.": "Card <CARD> or ring <PHONE>.",
    "root@10.1.2.3 logged in": "<EMAIL> logged in",
    "+49 30 1234.5.6.7@example.org": "<PHONE><EMAIL>",
    "You can reach us at (555) 010-4477 after noon": "You can reach us at <LOCAL_PHONE> after noon",
    "call 5550104477 now": "call <LOCAL_PHONE> now",
    "SSN 900-12-3456": "SSN <NATIONAL_ID>",
    "ann [at] example [dot] org": "<SPELLED_EMAIL>",
    "password=Tr0ub4dor3 please": "password=<SECRET> please",
    "pay to DE00 1234 5678 9012 3456 78 soon": "pay to <IBAN> soon",
    "client 2001:db8:12::1f0a left": "client <IPV6> left",
}
NON_PII_TEXTS = [
    "order 5550104477 was shipped",
    "It happened on 2021-03-14 at 10:15:30.",
    "ISBN 978-3-161-48410-0",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "Note: remember the 1 250 000 visitors",
    "Licensed under CC BY-NC 4.0.",
    "see https://example.org/path",
]


@pytest.fixture(scope="module")
def span_model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def certain(row):
    return sorted(
        (span.kind, span.start, span.end) for span in row.spans if span.certain
    )


def test_redacts_pii_without_false_positives(documents, span_model):
    result = redact(documents([*REDACTION_CASES, *NON_PII_TEXTS]), span_model)
    assert {row.text: row.redacted for row in result.collect()} == {
        **REDACTION_CASES,
        **{text: text for text in NON_PII_TEXTS},
    }
    assert not [
        operator
        for operator in ("Python", "Arrow", "Exchange", "UDF")
        if operator in physical_plan(result)
    ]


def test_model_has_high_precision_and_recall_on_unseen_examples(spark, span_model):
    rows = find_personal_data(
        generate_synthetic_examples(spark, rows=1500, seed=1), span_model
    ).collect()
    labelled = {
        (row.text, span.start, span.end)
        for row in rows
        if not certain(row)
        for span in row.marked
    }
    predicted = {
        (row.text, span.start, span.end)
        for row in rows
        if not certain(row)
        for span in row.spans
    }
    assert len(predicted & labelled) > 0.95 * len(labelled) and len(
        predicted & labelled
    ) > 0.97 * len(predicted)


def test_strict_spans_match_reference_regexes(documents, span_model):
    rng = random.Random(8)
    fragments = [
        *"a_.@-+ ()1\n😀",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "4111111111111111",
        "4111 1111 ",
        "+1 555 0100",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = find_personal_data(documents([*texts, "a@b.c_d@e.f"]), span_model).collect()
    assert [certain(row) for row in rows] == [
        sorted(find_strict_spans(row.text)) for row in rows
    ]


def test_pathological_inputs_do_not_hang_or_overflow_stack(documents, span_model):
    long_runs = [
        "a" * 300_000 + " @ 1",
        "7" * 100_000,
        "1 " * 100_000,
        "+1" + "(" * 100_000,
        "a@" + "b." * 50_000 + "c",
    ]
    rows = redact(documents([*long_runs, "mail a@b.org " * 5000]), span_model).collect()
    assert [len(certain(row)) for row in rows] == [0, 0, 0, 0, 1, 5000]
    assert rows[-1].redacted == "mail <EMAIL> " * 5000


def test_redaction_preserves_gaps_of_varying_length_in_long_text(documents):
    gaps = [(" é😀\n" * 150)[:length] + " " for length in [*range(600), *[7] * 40_000]]
    assert (
        redact(documents(["a@b.org".join(gaps)]), SpanModel())
        .first()
        .redacted.split("<EMAIL>")
        == gaps
    )


def test_untrained_model_redacts_only_strict_formats(spark, documents):
    untrained = fit_span_model(generate_synthetic_examples(spark, rows=0))
    assert untrained == SpanModel()
    assert (
        redact(documents(["a@b.org, call 5550104477"]), untrained).first().redacted
        == "<EMAIL>, call 5550104477"
    )


def test_edge_case_rows_are_unchanged(added_to_awkward, span_model):
    rows = added_to_awkward(lambda docs: redact(docs, span_model), "spans")
    assert all(row.spans == [] and row.redacted == row.text for row in rows)
