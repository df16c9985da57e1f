"""Tests for encoding, decoding and token counting, using SentencePiece as the reference implementation."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import TrainerSpec

from fleetrisk.llm import token_counts
from fleetrisk.llm.piece_codec import (
    Decoder,
    PrefixTableEncoder,
    decode,
    encode_documents,
)
from fleetrisk.llm.token_counts import ViterbiCounter, count_tokens
from fleetrisk.sources.literals import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    generate_random_texts,
    generate_prose,
    make_random_model,
    create_texts_df,
)

TEXT_FRAGMENTS = [
    *" a1😀\n𠀀-é▁\t",
    "  ",
    " " * 7,
    "the",
    "in",
    "ing",
    "tion",
    "==",
    "при",
    "ss",
]


@pytest.fixture
def texts(sample_documents):
    return [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(TEXT_FRAGMENTS, 2000, 40),
        *(row["text"] for row in sample_documents[:200]),
    ]


def test_token_ids_and_decoded_texts_match_sentencepiece(
    spark, texts, public_model, load_both
):
    vocabulary, reference_tokenizer = load_both(public_model)
    texts = [*texts, generate_prose(2000) * 200, "ab" * 100_000]
    encoded_df = encode_documents(create_texts_df(spark, texts), vocabulary)
    actual = (
        encoded_df.withColumn("text", decode(F.col("token_ids"), vocabulary))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = reference_tokenizer.encode([text or "" for text in texts])
    assert actual["token_ids"] == expected and actual["n_tokens"] == [
        len(ids) for ids in expected
    ]
    assert (
        actual["text"]
        == [reference_tokenizer.decode(ids) for ids in expected]
        == [(t or "").replace("▁", " ") for t in texts]
    )


def test_encoding_pieces_and_random_combinations_matches_sentencepiece(
    public_model, load_both
):
    vocabulary, reference_tokenizer = load_both(public_model)
    texts = [*vocabulary.ids, *generate_random_texts(list(vocabulary.ids), 10_000, 3)]
    assert PrefixTableEncoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == reference_tokenizer.encode(texts)


@pytest.mark.parametrize("seed", range(12))
def test_random_bpe_models_with_ties_and_unreachable_pieces(load_both, seed):
    vocabulary, reference_tokenizer = load_both(
        make_random_model(TrainerSpec.BPE, seed, byte_fallback=seed > 5)
    )
    texts = ["", *generate_random_texts("aaabbbcd  é😀", 500, 25, seed)]
    assert PrefixTableEncoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == reference_tokenizer.encode(texts)
    rng = random.Random(seed)
    candidate_ids = [*range(vocabulary.size), *[1, vocabulary.ids[" "]] * 10]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(2000)
    ]
    decoded = Decoder(vocabulary).decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        reference_tokenizer.decode(ids) for ids in id_sequences
    ]


def test_decode_handles_null_and_out_of_range_ids(spark, public_model, load_both):
    df = create_local_dataframe(
        spark,
        [(0, None), (1, []), (2, [None, -1, 10**6])],
        "doc_id int, ids array<int>",
    )
    decoded_df = df.withColumn("text", decode(F.col("ids"), load_both(public_model)[0]))
    assert collect_ordered_column(decoded_df, "text") == ["", "", " ⁇ " * 3]


def test_token_counts_match_sentencepiece_unigram_encoding(
    spark, texts, public_model, load_both
):
    public_model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    vocabulary, reference_tokenizer = load_both(public_model)
    texts = [*texts, generate_prose(300_000)]
    counts_df = count_tokens(create_texts_df(spark, texts), vocabulary)
    assert collect_ordered_column(counts_df, "n_tokens") == [
        len(reference_tokenizer.encode(text or "")) for text in texts
    ]


@pytest.mark.parametrize("least_side_by_side", [0, 10**9])
def test_vectorized_and_sequential_segment_counts_match(
    texts, public_model, load_both, least_side_by_side, monkeypatch
):
    monkeypatch.setattr(token_counts, "_LEAST_SIDE_BY_SIDE", least_side_by_side)
    public_model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    vocabulary, reference_tokenizer = load_both(public_model)
    texts = [*texts[1:], "word " * 5000]
    assert ViterbiCounter(vocabulary).count(pa.array(texts)).to_pylist() == [
        len(ids) for ids in reference_tokenizer.encode(texts)
    ]


@pytest.mark.parametrize("seed", range(12))
def test_random_unigram_models_with_ties_and_unknown_characters(
    load_both, seed, monkeypatch
):
    monkeypatch.setattr(token_counts, "_STRETCH_CHARACTERS", 20)
    vocabulary, reference_tokenizer = load_both(
        make_random_model(TrainerSpec.UNIGRAM, seed, byte_fallback=seed > 5)
    )
    texts = ["", *generate_random_texts("aaabbbcd  é😀", 500, 200, seed)]
    counter = ViterbiCounter(vocabulary)
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(ids) for ids in reference_tokenizer.encode(texts)
    ]
    assert counter.count(pa.array(["", ""])).to_pylist() == [0, 0]


def test_rejects_unsupported_models(spark, load_both):
    with pytest.raises(ValueError, match="merge type"):
        encode_documents(
            create_texts_df(spark, []),
            load_both(make_random_model(TrainerSpec.UNIGRAM, 1))[0],
        )
    model = make_random_model(TrainerSpec.BPE, 1)
    model.pieces.add(piece="<mask>", type=model.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError, match="user-defined"):
        load_both(model)
