"""Tests for the corpus jobs: output schemas, results on edge-case and empty input, and query plans."""

import os
import re
import subprocess
import sys
import zlib
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from fleetrisk import cli
from fleetrisk.llm import (
    jobs,
    jobs_sql,
    language,
    licenses,
    mixing,
    personal_data,
    piece_codec,
    repetition,
    secret_scan,
    simhash,
)
from fleetrisk.llm.token_counts import ViterbiCounter, count_tokens
from fleetrisk.llm.vocabulary import load_vocabulary
from tests.llm import brute_force
from tests.llm.made_up import collect_ordered_column
from tests.support import (
    assert_matches_sql,
    assert_survives_executor_loss,
    sorted_column_values,
    get_physical_plan,
    run_sql,
)

LEADING_COLUMNS = {
    "repetition_quality": (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    "secret_ownership": (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "unigram_token_counts": "doc_id bigint, n_tokens bigint",
    "piece_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "personal_data_spans": (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    "document_licenses": "doc_id bigint, license_status string, licenses string, license_sentences string",
}
SQL_BY_JOB = {
    "repetition_quality": jobs_sql.REPETITION_COUNTS,
    "nearest_embeddings": jobs_sql.NEAREST_EMBEDDINGS,
    "source_mix": jobs_sql.SOURCE_SIZES,
}
# Operators that take a full DataFrame, keyed by one of the columns they overwrite.
OPERATORS = {
    "kept": repetition.judge_repetition,
    "secrets": lambda docs: secret_scan.scan_secrets(
        docs, "doc_id", "source", keep=["*"]
    ),
    "taken": lambda docs: mixing.mix_sources(docs, mixing.cycled_weights(docs)).usage(),
    "score": lambda docs: language.identify_languages(
        docs, language.fit_language_model(docs)
    ),
    "n_tokens": lambda docs: count_tokens(docs, load_vocabulary()),
    "token_ids": lambda docs: piece_codec.encode_documents(docs, load_vocabulary()),
    "fingerprint": simhash.near_duplicate_groups,
    "pii_spans": personal_data.sanitize,
    "licenses": licenses.scan_licenses,
}


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("data", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_jobs_return_expected_schema_and_preserve_all_documents(
    spark, request, name, data
):
    data_dir = request.getfixturevalue(data)
    result = getattr(jobs, name)(spark, data_dir)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[name])
    rows = result.toArrow()
    columns_with_nulls = {
        column for column in rows.column_names if rows[column].null_count
    }
    assert columns_with_nulls <= {"doc_id", "source", "held_out", "component_id"}
    if "doc_id" in rows.column_names:
        input_ids = pq.read_table(f"{data_dir}/documents.parquet")["doc_id"]
        assert rows["doc_id"].sort().to_pylist() == input_ids.sort().to_pylist()


@pytest.mark.parametrize("replaced", OPERATORS)
def test_name_collisions_overwrite_only_output_columns(spark, odd_corpus, replaced):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    rows = OPERATORS[replaced](docs).toArrow()
    assert len(rows) == docs.count() and len(set(rows.column_names)) == rows.num_columns
    assert "extra" not in rows[replaced].to_pylist()
    if replaced != "fingerprint":
        assert all(
            set(rows[column].to_pylist()) == {"extra"}
            for column in ("row", "row_id", "order", "spans", "a.b")
        )


@pytest.mark.parametrize("data", ["small_data", "odd_corpus"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_jobs_match_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    sql_columns = run_sql(data_dir, SQL_BY_JOB[name]).columns
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir).select(sql_columns),
        data_dir,
        SQL_BY_JOB[name],
    )


def test_digests_and_fingerprints_match_documented_format(
    spark, small_data, public_model, load_both
):
    texts = collect_ordered_column(
        spark.read.parquet(f"{small_data}/documents.parquet"), "text"
    )
    finders = {
        jobs.secret_ownership: brute_force.secret_spans,
        jobs.personal_data_spans: brute_force.identifier_spans,
    }
    for job, find_spans in finders.items():
        serialized = [
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in find_spans(text))
            for text in texts
        ]
        assert any(serialized) and collect_ordered_column(
            job(spark, small_data), "base_sha256"
        ) == [digest(spans) for spans in serialized]
    fingerprints = [f"{brute_force.simhash(text):016x}" for text in texts]
    assert (
        collect_ordered_column(jobs.simhash_groups(spark, small_data), "fingerprint")
        == fingerprints
    )
    tokenizer = load_both(public_model)[1]
    result = jobs.piece_round_trip(spark, small_data)
    assert collect_ordered_column(result, "ids_sha256") == [
        digest(",".join(map(str, ids))) for ids in tokenizer.encode(texts)
    ]
    assert collect_ordered_column(result, "decoded_sha256") == [
        digest(text) for text in texts
    ]


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    held_out_ids = [
        doc_id
        for doc_id in sorted_column_values(docs, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    relabelled = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "leak").otherwise(F.col("lang")),
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = jobs.document_languages(spark, str(tmp_path))
    assert sorted_column_values(
        predictions.where("held_out"), "doc_id"
    ) == held_out_ids and "leak" not in sorted_column_values(predictions, "lang_pred")


@pytest.mark.parametrize(
    "name",
    ["secret_ownership", "source_mix", "personal_data_spans", "document_licenses"],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, small_data, name, as_on_a_cluster
):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(50)
        return {
            latest.apply(i).executionId(): latest.apply(i) for i in range(latest.size())
        }

    before = get_executions()
    getattr(jobs, name)(spark, small_data).write.format("noop").mode("overwrite").save()
    plans = "".join(
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id not in before
    )
    assert "documents.parquet" in plans and not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", plans
    )


@pytest.mark.parametrize(
    "name",
    ["nearest_embeddings", "source_mix", "simhash_groups", "personal_data_spans"],
)
def test_results_are_unchanged_after_executor_loss(
    spark, small_data, name, monkeypatch
):
    assert_survives_executor_loss(spark, getattr(jobs, name), small_data, monkeypatch)


def test_cli_discovers_and_runs_corpus_jobs(spark, small_data, capsys):
    assert list(cli.discover_jobs([jobs])) == list(LEADING_COLUMNS)
    assert cli.main(["nearest_embeddings", small_data, "--k", "1"], modules=[jobs]) == 0
    assert "query_id" in capsys.readouterr().out


def test_round_trip_uses_one_python_udf_and_no_shuffle(spark, small_data):
    plan = get_physical_plan(jobs.piece_round_trip(spark, small_data))
    assert plan.count("run(") == 1 and "Exchange" not in plan


def test_pickled_tasks_run_without_package_installed(tmp_path):
    vocabulary = load_vocabulary()
    rules = repetition.RepetitionRules()
    tasks = [
        lambda texts: ViterbiCounter(vocabulary).count(texts),
        lambda texts: repetition._compute_repetition_counts(rules, texts),
    ]
    Path(tmp_path, "tasks").write_bytes(cloudpickle.dumps(tasks))
    script = "import pickle, pyarrow; [task(pyarrow.array(['a b'])) for task in pickle.load(open('tasks', 'rb'))]"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )
