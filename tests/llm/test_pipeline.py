"""Tests for the corpus pipeline. The injected documents and their addresses are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force, made_up
from tests.llm.made_up import generate_prose

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, sample_documents):
    """Run the pipeline and return its input and each stage's persisted output as lists of dicts."""
    injected_texts = {
        9001: generate_prose(900, 11),
        9002: generate_prose(900, 11).upper(),
        9003: "again and " * 100,
        9004: f"{generate_prose(70, 12)} kim@example.org {generate_prose(70, 13)} 192.0.2.17",
        9005: f"{generate_prose(70, 14)}. Write to Marwick Zyxxor at mw@example.org",
    }
    documents = made_up.make_edge_case_documents(sample_documents[:150])
    documents += [
        {"doc_id": doc_id, "text": text, "source": "planted"}
        for doc_id, text in injected_texts.items()
    ]
    data_dir = made_up.write_corpus(tmp_path_factory.mktemp("corpus"), documents)
    out_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run(spark, data_dir, str(out_dir))
    paths = {"input": f"{data_dir}/documents.parquet"} | {
        name: f"{out_dir}/{name}.parquet" for name in STAGE_NAMES
    }
    return {name: pq.read_table(path).to_pylist() for name, path in paths.items()}


def count_doc_texts(rows):
    return Counter((row["doc_id"], row["text"]) for row in rows)


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(brute_force.words(row["text"]))
    return word_counts


def test_intermediate_stages_preserve_columns_and_passthrough_values(stored):
    for name in STAGE_NAMES[:-1]:
        assert list(stored[name][0]) == list(stored["input"][0])
        assert {
            row[column] for row in stored[name] for column in made_up.CLASHING_NAMES
        } == {"extra"}


def test_quality_stage_drops_short_and_repetitive_documents_and_keeps_clean_ones(
    stored,
):
    output_counts = count_doc_texts(stored["quality"])
    assert output_counts <= count_doc_texts(stored["input"])
    for document, input_count in count_doc_texts(stored["input"]).items():
        metrics = brute_force.count_repetitions(document[1], [])
        if (
            metrics["n_words"] < 50
            or 2 * metrics["n_repeat_words"] > metrics["n_words"]
        ):
            assert document not in output_counts
        elif metrics["n_repeat_words"] == metrics["n_dup_lines"] == 0:
            assert output_counts[document] == input_count


def test_near_dedup_keeps_one_document_per_group(stored):
    fingerprints = {
        text: brute_force.simhash(text)
        for _, text in count_doc_texts(stored["quality"])
    }
    component_ids = brute_force.smallest_reachable(
        set(fingerprints.values()),
        brute_force.find_close_pairs(set(fingerprints.values()), 2),
    )
    assert sorted(
        component_ids[fingerprints[row["text"]]] for row in stored["near_dedup"]
    ) == sorted(set(component_ids.values()))
    assert {9001, 9002} & {row["doc_id"] for row in stored["near_dedup"]} == {9001}


def test_redacts_identifiers_and_leaves_other_documents_unchanged(stored):
    input_rows = stored["near_dedup"]
    output_rows = stored["personal_data"]
    assert len(output_rows) == len(input_rows) and not any(
        brute_force.identifier_spans(row["text"]) for row in output_rows
    )
    assert count_doc_texts(
        row for row in input_rows if not brute_force.identifier_spans(row["text"])
    ) <= count_doc_texts(output_rows)
    expected = brute_force.redact_texts([row["text"] for row in input_rows])
    assert count_doc_texts(output_rows) == Counter(
        zip((row["doc_id"] for row in input_rows), expected)
    )
    words = next(row["text"] for row in output_rows if row["doc_id"] == 9004).split()
    assert (len(words), words[70], words[141]) == (142, "[EMAIL]", "[IP]")


def test_redacts_unique_name_next_to_single_occurrence_email(stored):
    words = next(
        row["text"] for row in stored["personal_data"] if row["doc_id"] == 9005
    ).split()
    assert words[-4] in ("mar*", "[REMOVED]") and (words[-3], words[-1]) == (
        "[REMOVED]",
        "[EMAIL]",
    )
    assert not any(
        name in row["text"]
        for row in stored["encode"]
        for name in ("Marwick", "Zyxxor")
    )


def test_mix_meets_targets_computed_from_stage_input(stored):
    source_sizes = count_words_by_source(stored["personal_data"])
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_mix_targets(
        source_sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    assert dict(count_words_by_source(stored["mix"])) == pytest.approx(targets, abs=0.5)
    assert all(row["n_chars"] == len(row["text"]) for row in stored["mix"])


def test_every_mixed_document_is_encoded(stored, public_model, load_both):
    reference_tokenizer = load_both(public_model)[1]
    encoded_rows = stored["encode"]
    assert count_doc_texts(encoded_rows) == count_doc_texts(stored["mix"])
    assert [row["token_ids"] for row in encoded_rows] == reference_tokenizer.encode(
        [row["text"] for row in encoded_rows]
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES[1:], ids=STAGE_NAMES[1:]
)
def test_downstream_stages_accept_unfiltered_documents(spark, odd_corpus, name, stage):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    result = stage(spark, docs_df, odd_corpus).toArrow()
    assert result.column_names == docs_df.columns
    assert (
        len(result) == docs_df.count()
        if name in ("personal_data", "encode")
        else len(result) > 0
    )


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
