"""SentencePiece encoding and decoding for BPE models, matching the output of the SentencePiece library.

The encoder uses dynamic programming instead of replaying merges. A sequence of pieces is the encoding of its text if
and only if every adjacent pair is compatible, i.e. its concatenation encodes back to the same two pieces. Each prefix
of a word therefore has a unique last piece: the match that ends there and is compatible with the preceding piece.
A single forward pass fills this prefix table, and the token ids are recovered by backtracking.
"""

import math
import re
from array import array
from collections.abc import Callable, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.batches import (
    Worker,
    bytes_and_offsets,
    to_binary_array,
    map_slices,
    to_valid_utf8,
)
from fleetrisk.llm.vocabulary import SPACE_MARK, Vocabulary, WordSplitter

# Limits for the per-task word and piece-pair caches: maximum number of entries and maximum key length.
CACHE_ENTRIES = 1 << 19
MAX_CACHED_LENGTH = 64

_NO_MERGE_SCORE = -math.inf
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` (without BOS or EOS tokens) and ``n_tokens`` columns. Requires no shuffle.

    Null or empty text yields no tokens. Long text is encoded in linear time without truncation. Ties between merge
    scores go to the leftmost merge. Rows are encoded independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, including nulls, unless an output column has the same name.
    """
    encoded_df = docs.withColumn("token_ids", encode(F.col(text), vocabulary))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids. Null text yields an empty array."""
    _require_bpe_model(vocabulary)
    return map_slices(
        to_valid_utf8(text), lambda: PrefixTableEncoder(vocabulary).encode, "array<int>"
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array yields an empty string.

    Control tokens produce no output, null and out-of-vocabulary ids decode as the unknown piece, and each invalid
    UTF-8 byte becomes a replacement character.
    """
    return map_slices(
        F.coalesce(ids, F.array()), lambda: Decoder(vocabulary).decode, "string"
    )


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
    _require_bpe_model(vocabulary)

    def create_worker() -> Worker:
        encoder = PrefixTableEncoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

        return encode_and_decode

    return map_slices(
        to_valid_utf8(text), create_worker, "struct<ids: array<int>, decoded: string>"
    )


class _BoundedCache(dict):
    """Memoization cache that is cleared when full, which is cheaper than evicting individual entries."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str | tuple):
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        result = self._compute(key)
        if len(key) <= MAX_CACHED_LENGTH:
            self[key] = result
        return result


class PrefixTableEncoder:
    """Encodes batches of texts, tokenizing each distinct word only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = WordSplitter(vocabulary)
        self._automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._histories = _BoundedCache(self._find_history)
        self._compatible = _BoundedCache(self._test_pair)
        self._word_ids = _BoundedCache(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        words = self._splitter.split(texts)
        packed_ids = pa.array(
            [self._word_ids[word] for word in words.distinct], pa.binary()
        )
        data, byte_offsets = bytes_and_offsets(packed_ids.take(words.sequence))
        ids = data.view(np.int32)
        list_offsets = byte_offsets[words.bounds] // 4
        if not self._vocabulary.byte_ids:
            ids, list_offsets = self._fuse_unknowns(ids, list_offsets)
        return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), ids)

    def _encode_word(self, word: str) -> bytes:
        # last_piece[n] ends word[:n]: the unique compatible multi-character match, or else the character itself.
        last_piece = ["", *word]
        resolved_position = -1
        compatible = self._compatible
        for position, piece in self._automaton.iter(word):
            if (
                position != resolved_position
                and compatible[last_piece[position + 1 - len(piece)], piece]
            ):
                last_piece[position + 1], resolved_position = piece, position

        piece_to_id = self._vocabulary.ids
        ids = array("i")
        end = len(word)
        while end:
            piece = last_piece[end]
            if piece in piece_to_id:
                ids.append(piece_to_id[piece])
            else:
                ids.extend(reversed(self._unknown_ids(piece)))
            end -= len(piece)
        return ids[::-1].tobytes()

    def _test_pair(self, pair: tuple[str, str]) -> bool:
        """Return whether two pieces are compatible: no cross-boundary merge ever outranks the next internal merge."""
        left, right = pair
        right_history = self._histories[right]
        if not left or not right_history:
            return bool(right_history)
        get_score = self._vocabulary.scores.get
        (left_score, _, tail, next_left), (right_score, head, _, next_right) = (
            self._histories[left],
            right_history,
        )
        while True:
            boundary_score = get_score(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_score, head, _, next_right = next_right
            elif next_left:
                left_score, _, tail, next_left = next_left
            else:
                return True

    def _find_history(self, parts: Sequence[str]) -> tuple | None:
        """Return the merge history that builds a piece from ``parts`` (initially its characters), or ``None``.

        The history is a linked list of (next merge score, current first part, current last part, remaining history).
        ``None`` means the parts never merge into a single piece.
        """
        if len(parts) == 1:
            return _NO_MERGE_SCORE, parts[0], parts[0], None
        scores = [
            self._vocabulary.scores.get(left + right, _NO_MERGE_SCORE)
            for left, right in pairwise(parts)
        ]
        idx = scores.index(max(scores))
        rest = scores[idx] > _NO_MERGE_SCORE and self._find_history(
            [*parts[:idx], parts[idx] + parts[idx + 1], *parts[idx + 2 :]]
        )
        return (scores[idx], parts[0], parts[-1], rest) if rest else None

    def _unknown_ids(self, character: str) -> list[int]:
        if not self._vocabulary.byte_ids:
            return [self._vocabulary.unknown_id]
        return [
            self._vocabulary.byte_ids[byte]
            for byte in character.replace(" ", SPACE_MARK).encode()
        ]

    def _fuse_unknowns(
        self, ids: np.ndarray, list_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text into one, for models without byte fallback."""
        is_unknown = ids == self._vocabulary.unknown_id
        drop_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, list_offsets
        )
        return np.delete(ids, drop_indices), list_offsets - np.searchsorted(
            drop_indices, list_offsets
        )


class Decoder:
    """Decodes batches of token id lists by concatenating the bytes of their pieces."""

    def __init__(self, vocabulary: Vocabulary):
        surfaces = [b""] * vocabulary.size
        surfaces[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        for byte, token_id in enumerate(vocabulary.byte_ids):
            surfaces[token_id] = bytes([byte])
        self._loses_space = np.zeros(vocabulary.size, bool)
        for piece, token_id in vocabulary.ids.items():
            surfaces[token_id] = piece.encode()
            self._loses_space[token_id] = piece[0] == " " and (
                vocabulary.leading_space or vocabulary.trims_spaces
            )
        self._is_control = np.array([not surface for surface in surfaces])
        self._opens_text = ~self._is_control
        if vocabulary.trims_spaces and " " in vocabulary.ids:
            self._opens_text[vocabulary.ids[" "]] = False
        self._vocabulary = vocabulary
        self._surfaces = pa.array(surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list from its first visible piece, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < self._vocabulary.size), ids, self._vocabulary.unknown_id
        )
        self._break_characters_at_controls(ids)
        list_offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(id_lists).to_numpy())]
        )
        data, offsets = bytes_and_offsets(self._surfaces.take(ids))

        visible_indices = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
        starts = visible_indices[np.searchsorted(visible_indices, list_offsets[:-1])]
        skip_bytes = (
            offsets[starts]
            - offsets[list_offsets[:-1]]
            + np.append(self._loses_space[ids], False)[starts]
        )
        texts = to_binary_array(data, offsets[list_offsets]).to_pylist()
        return pa.array(
            [_decode_utf8(text[skip:]) for text, skip in zip(texts, skip_bytes)],
            pa.string(),
        )

    def _break_characters_at_controls(self, ids: np.ndarray) -> None:
        """Replace a continuation byte after a control token with invalid 0xFF, so no character spans the token."""
        if byte_ids := self._vocabulary.byte_ids:
            after_control = np.flatnonzero(self._is_control[ids[:-1]]) + 1
            ids[after_control[np.isin(ids[after_control], byte_ids[0x80:0xC0])]] = (
                byte_ids[0xFF]
            )


def _require_bpe_model(vocabulary: Vocabulary) -> None:
    if not vocabulary.merges:
        raise ValueError("the model is not of the merge type")


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
