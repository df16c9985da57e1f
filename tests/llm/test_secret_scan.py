"""Tests for secret scanning. All credentials are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from fleetrisk.llm.secret_scan import KNOWN_KINDS, ExampleThresholds, scan_secrets
from fleetrisk.sources.literals import create_local_dataframe
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    generate_random_texts,
    create_texts_df,
)

KEY = "9fQ2xLm7Tz4Kp8Wd"
OTHER_KEY = "Vb3Nc6Hs1Jy5Ru0G"
BARE_TOKEN = "zq_7Hn2Kx9Lm4Pv8Rt3Ws6Y"
TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "secret",
        "api_key",
        "APIKEY",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        " = ",
        "\n",
    ),
    *(
        "AKIA",
        "AKIAQ7ZP2M",
        "X4T9K1LD",
        "0a1b2c3d",
        "deadbeef",
        "g",
        "+/_.-",
        "😀",
        "é",
        KEY,
        "token=",
        "secret: ",
    ),
]


def scan_secret_spans(spark, rows, **options):
    """Return the secret spans detected in each (owner, repository, text) row."""
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = create_local_dataframe(
        spark, indexed_rows, "doc_id int, who string, repo string, text string"
    )
    return collect_ordered_column(scan_secrets(df, "repo", "who", **options), "secrets")


def get_span_kinds(doc_spans):
    return [[span["kind"] for span in spans] for spans in doc_spans]


def test_known_patterns_match_brute_force(spark, sample_documents):
    many_secrets_text = " ".join(f"😀 token={i:016x}" for i in range(5_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "f" * 300_000,
        many_secrets_text,
        *generate_random_texts(TEXT_FRAGMENTS, 1500, 12),
    ]
    texts += [row["text"] for row in sample_documents[:300]]
    doc_spans = collect_ordered_column(
        scan_secrets(create_texts_df(spark, texts), "doc_id", "doc_id"), "secrets"
    )
    known_spans = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in KNOWN_KINDS]
        for spans in doc_spans
    ]
    assert known_spans == [brute_force.secret_spans(text) for text in texts]
    assert {span[0] for spans in known_spans for span in spans} == set(KNOWN_KINDS)


def test_owner_count_distinguishes_live_keys_from_examples(spark, as_on_a_cluster):
    rows = [
        *[("ann", f"repo{i}", f"token={KEY}") for i in range(12)],
        *[
            (owner, "tutorial", f"secret: '{OTHER_KEY}'")
            for owner in ("ann", "bob", "cy")
        ],
        ("ann", "repo0", "password=your_password_123456"),
    ]
    doc_spans = scan_secret_spans(spark, rows)
    assert get_span_kinds(doc_spans) == [["assign", "live"]] * 12 + [
        ["assign", "example"]
    ] * 3 + [["assign"]]
    live, example = doc_spans[0][1], doc_spans[12][1]
    assert (live["start"], live["end"], live["owners"], live["repositories"]) == (
        6,
        22,
        1,
        12,
    )
    assert (
        example["start"],
        example["end"],
        example["owners"],
        example["repositories"],
    ) == (9, 25, 3, 3)


def test_secret_with_two_owners_is_unclassified_below_repository_threshold(spark):
    rows = [
        ("ann", "a", f"token={KEY}"),
        ("bob", "a", f"token={KEY}"),
        ("bob", "b", f"token={KEY}"),
    ]
    assert get_span_kinds(scan_secret_spans(spark, rows)) == [["assign"]] * 3
    assert (
        get_span_kinds(
            scan_secret_spans(
                spark, rows, example_spread=ExampleThresholds(repositories=3)
            )
        )
        == [["assign", "example"]] * 3
    )


def test_bare_token_is_reported_only_with_single_owner(spark):
    shared_token = BARE_TOKEN[::-1]
    rows = [
        ("ann", "a", f"use {BARE_TOKEN} or {shared_token}"),
        ("bob", "b", shared_token),
        ("cy", "c", "internationalisation"),
    ]
    doc_spans = scan_secret_spans(spark, rows)
    assert get_span_kinds(doc_spans) == [["live"], [], []] and (
        doc_spans[0][0]["start"],
        doc_spans[0][0]["end"],
    ) == (4, 27)


def test_nulls_and_duplicate_rows_count_once(spark):
    doc_spans = scan_secret_spans(spark, [(None, None, f"token={KEY} token={KEY}")] * 4)
    assert [
        (len(spans), spans[0]["owners"], spans[0]["repositories"])
        for spans in doc_spans
    ] == [(4, 1, 1)] * 4


def test_credentials_are_not_stored_in_plaintext(spark):
    files = scan_secrets(
        create_texts_df(spark, [f"token={KEY}"]), "doc_id", "doc_id"
    ).inputFiles()
    file_contents = "".join(
        str(pq.read_table(Path(file.removeprefix("file:"))).to_pylist())
        for file in files
    )
    assert "assign" in file_contents and KEY not in file_contents
