import random
import re

from pyspark.sql import functions as F

from fleetrisk.llm.spans import find_matches, lookup_sorted, replace_spans
from fleetrisk.sources.literals import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    generate_random_texts,
    create_texts_df,
)


def test_match_offsets_are_in_code_points(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(["a", "ab", "😀", "é", " ", "\n"], 100, longest=200),
    ]
    actual = collect_ordered_column(
        create_texts_df(spark, texts).withColumn(
            "found", find_matches(F.col("text"), "[a😀]+")
        ),
        "found",
    )
    expected = [
        [(*match.span(), match[0]) for match in re.finditer("[a😀]+", text or "")]
        for text in texts
    ]
    assert [
        [tuple(match.values()) for match in matches] for matches in actual
    ] == expected


def test_lookup_sorted_matches_dict_lookup_for_any_array_length(spark):
    keys = sorted(set(generate_random_texts(["a", "b", "é", "￿", "😀"], 60, longest=3)))
    mappings = [{key: key.upper() for key in keys[1::2][:count]} for count in range(10)]
    cases = [(mapping, key) for mapping in mappings for key in [None, "", *keys]]
    rows = [
        (doc_id, sorted(mapping.items()), key)
        for doc_id, (mapping, key) in enumerate(cases)
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "doc_id int, entries array<struct<key: string, value: string>>, key string",
    )
    result_df = df.withColumn("found", lookup_sorted(F.col("entries"), F.col("key")))
    assert collect_ordered_column(result_df, "found") == [
        mapping.get(key) for mapping, key in cases
    ]


def test_replacing_overlapping_spans_preserves_surrounding_text(spark):
    rng, rows, expected = random.Random(1), [], []
    for doc_id, text in enumerate(
        generate_random_texts(["abc ", "😀", "é\n"], 60, longest=900)
    ):
        starts = [rng.randrange(len(text)) for _ in range(rng.randint(0, 12))]
        spans = [
            (start, min(len(text), start + rng.randint(1, 90)), f"<{start}>")
            for start in starts
        ]
        parts, cursor = [], 0
        for start, end, replacement in sorted(
            spans, key=lambda span: (span[0], -span[1])
        ):
            parts += [text[cursor:start], replacement] if start >= cursor else []
            cursor = max(cursor, end)
        rows.append((doc_id, text, spans))
        expected.append("".join(parts) + text[cursor:])
    schema = "doc_id int, text string, spans array<struct<start: int, end: int, replacement: string>>"
    df = create_local_dataframe(spark, rows, schema)
    assert (
        collect_ordered_column(
            df.withColumn("new", replace_spans(F.col("text"), F.col("spans"))), "new"
        )
        == expected
    )
