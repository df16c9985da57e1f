"""The pieces of a SentencePiece model, and cutting texts into words that no piece can span."""

import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from fleetrisk.llm.batches import bytes_and_offsets, to_binary_array

SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need to know of a model. ``ids`` and ``scores`` are by piece, with spaces for its space marks.

    ``byte_ids`` is empty unless unknown characters fall back to bytes. ``rewriter`` holds the model itself if it does
    more to a text than marking its spaces.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    unknown_text: str
    size: int
    merges: bool
    leading_space: bool
    trims_spaces: bool
    rewriter: bytes | None


class EncodedWords(NamedTuple):
    """The words of some texts: ``sequence`` points into ``distinct``, and ``bounds`` cuts it into the texts."""

    distinct: list[str]
    sequence: pa.Array
    bounds: np.ndarray


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a model file where the job is submitted; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    A model with features that would give other results here than in the SentencePiece library is refused.
    """
    content = Path(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(content)
    kinds = model.SentencePiece
    normalizer = model.normalizer_spec
    trainer = model.trainer_spec
    ids = {
        p.piece.replace(SPACE_MARK, " "): n
        for n, p in enumerate(model.pieces)
        if p.type == kinds.NORMAL
    }
    unsupported = {
        "user-defined or unused pieces": any(
            p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces
        ),
        "unmarked or trailing spaces": not normalizer.escape_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "rules for denormalising": bool(model.denormalizer_spec.precompiled_charsmap),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"the model has {' and '.join(name for name, has in unsupported.items() if has)}"
        )
    byte_pieces = {
        p.piece: n for n, p in enumerate(model.pieces) if p.type == kinds.BYTE
    }
    return Vocabulary(
        ids=ids,
        scores={piece: model.pieces[n].score for piece, n in ids.items()},
        byte_ids=(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)]
            if trainer.byte_fallback
            else []
        ),
        unknown_id=next(
            n for n, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN
        ),
        unknown_text=trainer.unk_surface,
        size=len(model.pieces),
        merges=trainer.model_type == trainer.BPE,
        leading_space=normalizer.add_dummy_prefix,
        trims_spaces=normalizer.remove_extra_whitespaces,
        rewriter=(
            content
            if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            else None
        ),
    )


class WordSplitter:
    """Normalises texts as the model asks, and cuts them between any two characters that no piece has side by side.

    That parts words from each other and from punctuation, also in scripts without spaces, and changes no result.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._leading_space = vocabulary.leading_space
        self._rewriter = vocabulary.rewriter and sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.rewriter
        )
        parts = np.ones((256, 256), bool)
        parts[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in vocabulary.ids for pair in pairwise(piece.encode())
        }:
            parts[pair] = False
        self._parts_bytes = parts.ravel()

    def split(self, texts: pa.Array) -> EncodedWords:
        """The words of texts that are not null."""
        data, offsets = bytes_and_offsets(self._normalize(texts.cast(pa.string())))
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = self._parts_bytes[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary_array(data, cuts).dictionary_encode()
        return EncodedWords(
            words.dictionary.cast(pa.string()).to_pylist(),
            words.indices,
            np.searchsorted(cuts, offsets),
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._rewriter:
            texts = pa.array(
                map(self._rewriter.normalize, texts.to_pylist()), pa.string()
            )
        elif self._leading_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")
