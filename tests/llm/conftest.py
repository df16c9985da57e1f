"""Shared fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fleetrisk.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.llm import made_up
from tests.support import session_settings


@pytest.fixture(scope="session")
def sample_documents(medium_data):
    """About 1,000 documents as dicts."""
    return pq.read_table(f"{medium_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, sample_documents):
    """Path to a corpus with nulls in every column, duplicate rows and ids, and internal column name collisions."""
    return made_up.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        made_up.make_edge_case_documents(sample_documents[:30]),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return made_up.write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate cluster-scale plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def public_model():
    """The installed BPE model as a protobuf message that tests may modify."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return sentencepiece_model_pb2.ModelProto.FromString(file.read())


@pytest.fixture
def load_both(tmp_path):
    """Return a function that loads a model proto as both a vocabulary and a ``SentencePieceProcessor``."""

    def load(model):
        path = tmp_path / "pieces.model"
        path.write_bytes(model.SerializeToString())
        return load_vocabulary(str(path)), SentencePieceProcessor(model_file=str(path))

    return load
