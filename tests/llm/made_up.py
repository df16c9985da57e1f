"""Test data builders. All texts, addresses, credentials and vocabularies here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import sentencepiece_model_pb2

from fleetrisk.sources.literals import create_local_dataframe

DOCUMENT_TYPES = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "row row_id counts kept n_words fingerprint member group identifiers spans pii_spans sanitized_text term size "
    "order weight target taken start block pass held_out score label key secrets licenses token_ids n_tokens a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "  leading and   trailing  ",
    "line\nline\n\n \n \nline\r\nline",
    "no break wide\x1cunit\x85next\x00null",
    "İstanbul ÉCOLE straße ΟΔΟΣ",
    "😀 𠀀𠀁 疲劳驾驶 😀😀 á",
    "▁marked ▁▁ spaces▁ <s> </s> <unk> <0x41> �",
    "12 345 6.78 #*$%&|<> --",
    "x" * 5000,
    " " * 70 + "indented" + " " * 15,
]


def create_texts_df(spark, texts):
    """Create a DataFrame with a zero-based ``doc_id`` and a ``text`` column."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def collect_ordered_column(table, column):
    """Collect a column's values, ordered by ``doc_id``."""
    return (
        table.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
    )


def generate_random_texts(fragments, count, longest=30, seed=1):
    """Generate texts by concatenating up to ``longest`` randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]


def generate_prose(num_words, seed=0):
    """Generate a text of random words with no repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_edge_case_documents(base_documents):
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": "odd"}
        for n, text in enumerate(EDGE_CASE_TEXTS, 5000)
    ]
    rows += [
        {"doc_id": None, "text": generate_prose(80, 1), "lang": None, "source": None},
        {"doc_id": None, "text": None, "lang": None, "source": None},
        {
            "doc_id": 7000,
            "text": generate_prose(60, 2) + " kim@example.org",
            "lang": "en",
            "source": None,
        },
        {
            "doc_id": 7000,
            "text": generate_prose(20_000, 3) + " token=9fQ2xLm7Tz4Kp8Wd",
            "lang": None,
            "source": "odd",
        },
    ]
    return [*base_documents, *base_documents[:3], *rows, *rows[-4:-1]]


def write_corpus(data_dir, documents):
    """Write the documents and one embedding each to ``data_dir``, adding ``CLASHING_NAMES`` columns to both tables."""
    extra_columns = {
        name: pa.array(["extra"] * len(documents), pa.string())
        for name in CLASHING_NAMES
    }
    columns = {
        name: pa.array([row.get(name) for row in documents], dtype)
        for name, dtype in DOCUMENT_TYPES.items()
    }
    pq.write_table(pa.table(columns | extra_columns), f"{data_dir}/documents.parquet")
    vectors = [
        None if row["text"] is None else [len(row["text"]) % 7, -0.5]
        for row in documents
    ]
    embeddings = {
        "vec_id": columns["doc_id"],
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(
        pa.table(embeddings | extra_columns), f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


def make_random_model(model_type, seed, byte_fallback=False):
    """Build a random SentencePiece model with many tied scores. ``d`` occurs only inside longer pieces."""
    rng = random.Random(seed)
    model = sentencepiece_model_pb2.ModelProto()
    piece_types = model.SentencePiece
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (seed % 3 > 0, seed % 4 == 3)
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    model.pieces.add(piece="<s>", type=piece_types.CONTROL)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    random_pieces = {
        rng.choice(["", "", "▁", "▁▁"]) + text
        for text in generate_random_texts("aabbcd", 60, 4, seed)
    } - {"d"}
    for piece in sorted({*"▁abc", "▁▁", "a▁", "a▁b", *random_pieces}):
        model.pieces.add(
            piece=piece, score=-rng.randint(1, 6) * (0.7 if seed % 2 else 1)
        )
    return model
