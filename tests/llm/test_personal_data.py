"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fleetrisk.llm.identifiers import DETECTORS, find_identifiers, build_name_detector
from fleetrisk.llm.personal_data import DisclosurePolicy, redact, sanitize, taxonomy
from fleetrisk.operators import joins
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    generate_random_texts,
    generate_prose,
    create_texts_df,
)

TEXT_FRAGMENTS = [
    *(
        "kim",
        "@",
        "@x.org",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "_",
        "😀",
        "\n",
        "0",
        "1",
        "25",
        "255",
        "256",
        "007",
        "000",
    ),
    *(
        "10.0.",
        "1.2.3.4",
        "4111 1111 ",
        "1111-1111",
        "4111111111111111",
        "+1 (555) ",
        "010-9999",
        "a@b.c",
    ),
]


def places(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_identifiers_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c+d@e.f_g@h.i",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + ".0.00.0255",
    ]
    texts += generate_random_texts(TEXT_FRAGMENTS, 4000, 8)
    doc_spans = collect_ordered_column(
        create_texts_df(spark, texts).withColumn(
            "found", find_identifiers(F.col("text"))
        ),
        "found",
    )
    assert [places(spans) for spans in doc_spans] == [
        brute_force.identifier_spans(text) for text in texts
    ]
    assert {span["kind"] for spans in doc_spans for span in spans} == {
        detector.kind for detector in DETECTORS
    }


def test_long_repeated_patterns_do_not_hang_or_overflow_stack(spark):
    texts = [
        f"@+ {fragment * 200_000} kim@example.org"
        for fragment in ("a", "7", "7 ", "+1 ")
    ] + ["a@" + "b." * 200_000 + "c"]
    doc_spans = collect_ordered_column(
        create_texts_df(spark, texts).withColumn(
            "found", find_identifiers(F.col("text"))
        ),
        "found",
    )
    assert [[(span["kind"], span["end"]) for span in spans] for spans in doc_spans] == [
        [("email", len(t))] for t in texts
    ]


@pytest.mark.parametrize("min_documents", [1, 2])
def test_revealing_terms_match_brute_force(
    spark, sample_documents, min_documents, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 10**6 * (min_documents - 1))
    texts = [row["text"] for row in sample_documents[:300]]
    texts += [*[text for text in texts if "@" in text], *EDGE_CASE_TEXTS]
    doc_spans = collect_ordered_column(
        sanitize(
            create_texts_df(spark, texts), DisclosurePolicy(min_documents=min_documents)
        ),
        "pii_spans",
    )
    term_spans = [
        [(s["start"], s["end"], s["replacement"]) for s in spans if s["kind"] == "term"]
        for spans in doc_spans
    ]
    assert any(term_spans) and term_spans == brute_force.find_revealing_term_spans(
        texts, min_documents=min_documents
    )
    identifier_spans = [
        places(span for span in spans if span["kind"] != "term") for spans in doc_spans
    ]
    assert identifier_spans == [brute_force.identifier_spans(text) for text in texts]


def test_revealing_terms_are_generalized_or_removed(spark):
    pii_texts = [
        f"Write to Marwick of Zyxxor at mw@example.org. {generate_prose(40, seed)} MARWICK"
        for seed in range(3)
    ]
    clean_texts = [f"Write to the market of town {i} at noon." for i in range(60)] + [
        "Marwick is a bay.",
        None,
    ]
    redacted = collect_ordered_column(
        redact(create_texts_df(spark, pii_texts + clean_texts)), "text"
    )
    assert (
        redacted == brute_force.redact_texts(pii_texts + clean_texts)
        and redacted[3:] == clean_texts
    )
    assert all(
        text.startswith("Write to mar* of [REMOVED] at [EMAIL]. [REMOVED] ")
        for text in redacted[:3]
    )
    redacted = collect_ordered_column(
        redact(
            create_texts_df(spark, pii_texts + clean_texts),
            DisclosurePolicy(min_documents=2),
        ),
        "text",
    )
    assert redacted[:3] == [
        f"Write to mar* of [REMOVED] at [EMAIL]. {generate_prose(40, seed)} mar*"
        for seed in range(3)
    ]
    assert redacted[3:] == clean_texts


def test_redacts_name_far_from_email_address(spark):
    filler = "thank you for your letter " * 40
    pii_texts = [f"Zyxxor, {filler}mw@example.org"] * 7 + [
        f"{filler}Zyxxor mw@example.org"
    ]
    redacted = collect_ordered_column(
        redact(create_texts_df(spark, pii_texts + [filler] * 60)), "text"
    )
    assert (
        redacted
        == [f"[REMOVED], {filler}[EMAIL]"] * 7
        + [f"{filler}[REMOVED] [EMAIL]"]
        + [filler] * 60
    )


@pytest.mark.parametrize("strictness", [1, 1.5, 3])
def test_pair_pruning_does_not_change_results(spark, strictness):
    rng, texts = random.Random(1), []
    for _ in range(300):
        person_ids = [int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 5))]
        parts = [
            f"{generate_prose(1, person_id % 40)}{person_id}"
            for person_id in person_ids
            if rng.random() < 0.8
        ]
        parts += [
            f"é{person_id}@example.org 192.0.2.{person_id % 200}"
            for person_id in person_ids
            if rng.random() < 0.4
        ]
        texts.append(" ".join(parts))
    doc_spans = collect_ordered_column(
        sanitize(
            create_texts_df(spark, texts), DisclosurePolicy(strictness=strictness)
        ),
        "pii_spans",
    )
    term_spans = [
        [(s["start"], s["end"], s["replacement"]) for s in spans if s["kind"] == "term"]
        for spans in doc_spans
    ]
    assert any(term_spans) and term_spans == brute_force.find_revealing_term_spans(
        texts, strictness
    )


def test_policy_applies_name_detector_taxonomy_and_strictness(spark):
    texts = (
        ["Diabetes and insulin and diet"] * 2
        + ["diet and aspirin"] * 2
        + ["aspirin and rest"] * 60
    )
    illness_detector = build_name_detector("illness", ["diabetes", "type (2)"])
    for strictness, expected_term in ((1, "diet"), (2, "[REMOVED]")):
        policy = DisclosurePolicy(
            [illness_detector],
            strictness,
            generalize=taxonomy({"insulin": "drug", "aspirin": "drug"}),
        )
        assert (
            collect_ordered_column(
                redact(create_texts_df(spark, texts), policy), "text"
            )[0]
            == f"[ILLNESS] and drug and {expected_term}"
        )


def test_redacts_long_text_fully_and_merges_overlapping_spans(spark):
    text = "".join(f"é entry {i} is user{i}@example.org; " for i in range(8_000))
    docs_df = create_texts_df(spark, [text, "call +4222222222222 now"])
    assert collect_ordered_column(redact(docs_df), "text") == [
        f"{'[REMOVED] ' * 4}[EMAIL]; " * 8_000,
        "[REMOVED] [PHONE] [REMOVED]",
    ]
    redacted = collect_ordered_column(
        redact(docs_df, DisclosurePolicy(min_documents=2)), "text"
    )
    assert redacted == [
        "".join(f"é entry {i} is [EMAIL]; " for i in range(8_000)),
        "call [PHONE] now",
    ]


def test_redacts_long_text_where_every_term_is_revealing(spark):
    entries = [
        [f"{generate_prose(1, i)}{i}x{pos}" for pos in range(4)] for i in range(6_000)
    ]
    text = "".join(
        f"{' '.join(terms)} {terms[0]}@example.org{' ' * 80}" for terms in entries
    )
    policy = DisclosurePolicy(generalize=taxonomy({"insulin": "drug"}))
    redacted = collect_ordered_column(
        redact(create_texts_df(spark, [text, text, "plain", "words"]), policy), "text"
    )
    assert redacted == [f"{'[REMOVED] ' * 4}[EMAIL]{' ' * 80}" * len(entries)] * 2 + [
        "plain",
        "words",
    ]
