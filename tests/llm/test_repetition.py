import pytest

from fleetrisk.llm.repetition import RepetitionRules, drop_repetitive, judge_repetition
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    generate_random_texts,
    generate_prose,
    create_texts_df,
)
from tests.support import get_physical_plan


def assert_counts_are_exact(spark, texts, rules=None):
    ngram_sizes = (rules or RepetitionRules()).max_ngram_char_shares
    for row in (
        judge_repetition(create_texts_df(spark, texts), rules).drop("text").collect()
    ):
        expected = brute_force.count_repetitions(texts[row.doc_id], ngram_sizes)
        expected |= {
            f"top_{n}gram_chars": brute_force.count_top_ngram_chars(
                texts[row.doc_id], n
            )
            for n in (2, 3, 4)
        }
        assert {name: row[name] for name in expected} == expected, texts[row.doc_id]


def test_counts_match_brute_force(spark, sample_documents):
    repetitive_texts = generate_random_texts(
        ["a ", "b ", "é ", "a b ", "\n", "\n", " ", "\r", "#|", "a\n"], 400, longest=80
    )
    assert_counts_are_exact(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            *(row["text"] for row in sample_documents[:150]),
        ],
    )


def test_counts_are_exact_for_text_exceeding_slice_size(spark):
    repeated_passage = generate_prose(40, seed=1)
    text = f"{repeated_passage} {generate_prose(350_000)} {repeated_passage}"
    assert_counts_are_exact(
        spark,
        ["a b c", text, "a b c"],
        RepetitionRules(max_ngram_char_shares={12: 0.1}),
    )


def test_repetition_is_not_counted_across_documents(spark):
    result_df = judge_repetition(
        create_texts_df(spark, [generate_prose(60)] * 3).coalesce(1)
    )
    assert (
        collect_ordered_column(result_df, "n_repeat_words") == [0, 0, 0]
        and collect_ordered_column(result_df, "kept") == [True] * 3
    )


def test_each_rule_enforces_its_threshold(spark):
    passage = generate_prose(45, seed=1)
    title = generate_prose(10, seed=2)
    window = generate_prose(15, seed=3)
    short_lines = [generate_prose(2, seed) for seed in range(10, 50)]
    cases = [
        (None, ["few_words"]),
        (generate_prose(49), ["few_words"]),
        (generate_prose(50), []),
        (f"{window} {generate_prose(30)} {window}", []),
        (f"{window} {generate_prose(29)} {window}", ["repeated_words"]),
        (f"{title}\n{generate_prose(45)}\n{title}", []),
        (
            f"{passage} {generate_prose(110)} {passage}",
            [f"dup_{n}grams" for n in range(5, 11)],
        ),
        (f"{passage} {generate_prose(900)} {passage}", []),
        ("\n".join(short_lines + short_lines[::-1]), ["dup_lines"]),
    ]
    result_df = judge_repetition(create_texts_df(spark, [text for text, _ in cases]))
    assert collect_ordered_column(result_df, "failed_rules") == [
        failed_rules for _, failed_rules in cases
    ]
    assert collect_ordered_column(result_df, "kept") == [
        not failed_rules for _, failed_rules in cases
    ]
    assert collect_ordered_column(result_df, "base_failed") == [
        True,
        True,
        False,
        False,
        True,
        False,
        False,
        False,
        False,
    ]


def test_rejects_keyword_stuffed_text(spark):
    def make_keyword_stuffed_text(num_phrases, padding_chars):
        return (
            " ".join(f"cheap trips t{i:04}" for i in range(num_phrases))
            + " "
            + "x" * padding_chars
        )

    # Twenty repeats of a 10-character bigram make up exactly 20% of the first text and just over 20% of the second.
    result_df = judge_repetition(
        create_texts_df(
            spark,
            [
                make_keyword_stuffed_text(21, 685),
                make_keyword_stuffed_text(21, 684),
                make_keyword_stuffed_text(60, 0),
            ],
        )
    )
    assert collect_ordered_column(result_df, "top_2gram_chars") == [200, 200, 590]
    assert collect_ordered_column(result_df, "failed_rules") == [
        [],
        ["top_2gram"],
        ["top_2gram"],
    ]
    assert collect_ordered_column(result_df, "kept") == [
        True,
        False,
        False,
    ] and not any(collect_ordered_column(result_df, "base_failed"))


def test_keeps_high_quality_sample_documents(spark, medium_data):
    result_df = judge_repetition(spark.read.parquet(f"{medium_data}/documents.parquet"))
    high_quality_df = result_df.join(
        spark.read.parquet(f"{medium_data}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    kept_flags = collect_ordered_column(
        high_quality_df.filter("NOT base_failed"), "kept"
    )
    assert sum(kept_flags) >= 0.995 * len(kept_flags) > 0


def test_filter_evaluates_udf_once_without_shuffle(spark, small_data):
    plan = get_physical_plan(
        drop_repetitive(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "limits", ["max_ngram_char_shares", "max_top_ngram_char_shares"]
)
def test_rejects_unigram_thresholds(spark, limits):
    with pytest.raises(ValueError, match="at least two words"):
        judge_repetition(
            create_texts_df(spark, []), RepetitionRules(**{limits: {1: 0.5}})
        )
