"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the pieces in each distinct word. A Viterbi forward pass then tracks the best score and
its token count for the next few positions only, with no lattice or backtracking.

Counts match the SentencePiece library because its tie-breaking is reproduced: ties go to the longer final piece,
cumulative scores are rounded to float32, and they are reset to zero once their magnitude exceeds 100,000. Rounding
makes a word's segmentation depend on the preceding text, so words cannot be counted independently. Instead the pass is
vectorized across all texts in a slice, one character per step, with long texts split into several chunks.
"""

from array import array
from itertools import accumulate, chain, count, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.batches import map_slices, to_valid_utf8
from fleetrisk.llm.vocabulary import SPACE_MARK, Vocabulary, WordSplitter

# SentencePiece constants: an unknown character's penalty below the lowest piece score, and the score reset threshold.
UNKNOWN_PENALTY = 10
RESET_BEYOND = 100_000

# Use large slices: a vectorized step costs nearly the same for one text as for hundreds.
_SLICE_BYTES = 1 << 24
_WORDS_AT_ONCE = 20_000
_STRETCH_CHARACTERS = 8192
_GUESSING_SWEEPS = 3
# Vectorization only pays off with at least this many chunks of similar length; others are processed sequentially.
_LEAST_SIDE_BY_SIDE = 10


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the text's highest-scoring segmentation. Does not shuffle.

    An unknown character counts as one token per byte; without byte fallback, a run of them counts as one token. Null or
    empty text yields 0, and long text is not truncated. Rows are counted independently, so duplicates are kept and empty
    input gives empty output. Other columns pass through unchanged, but an existing ``n_tokens`` is overwritten.
    """
    return docs.withColumn("n_tokens", token_count(F.col(text), vocabulary))


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of unigram tokens in the text, or 0 for null."""
    return map_slices(
        to_valid_utf8(text),
        lambda: ViterbiCounter(vocabulary).count,
        "bigint",
        _SLICE_BYTES,
    )


class ViterbiCounter:
    """Token counter for slices of texts.

    Every piece that starts at a position is a prefix of the longest match there, so one column index into ``_scores``
    represents all matches at that position. Columns 0 to 4 are for unmatched positions, indexed by the character's
    UTF-8 length. The remaining columns are the pieces, shortest first.
    """

    def __init__(self, vocabulary: Vocabulary):
        columns = [""] * 5 + sorted(vocabulary.scores, key=len)
        self._splitter = WordSplitter(vocabulary)
        self._byte_fallback = bool(vocabulary.byte_ids)
        self._lengths = np.array([len(piece) for piece in columns])
        self._scores = np.full((self._lengths.max(), len(columns)), -np.inf, np.float32)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for column, piece in enumerate(columns[5:], 5):
            self._automaton.add_word(piece, column)
            self._scores[: len(piece), column] = [
                vocabulary.scores.get(prefix, -np.inf) for prefix in accumulate(piece)
            ]
        self._automaton.make_automaton()

        is_unknown = self._scores[0] == -np.inf
        self._scores[0, is_unknown] = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        first_char_bytes = np.concatenate(
            [np.arange(5), _utf8_lengths("".join(piece[:1] for piece in columns))]
        )
        self._unknown_bytes = (first_char_bytes * is_unknown).astype(np.int32)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        words = self._splitter.split(texts)
        batch_starts = range(0, len(words.distinct) + 1, _WORDS_AT_ONCE)
        word_matches = pa.concat_arrays(
            [self._match(words.distinct[i : i + _WORDS_AT_ONCE]) for i in batch_starts]
        )
        matches = word_matches.take(words.sequence)
        word_starts = matches.offsets.to_numpy()
        text_offsets = word_starts[words.bounds]
        split_points = [
            np.arange(start, end, _STRETCH_CHARACTERS)
            for start, end in pairwise(text_offsets)
        ]
        edges = np.union1d(
            text_offsets,
            word_starts[np.searchsorted(word_starts, np.concatenate(split_points))],
        )
        text_ids = np.searchsorted(text_offsets, edges[:-1], "right") - 1
        counts = self._count_stretches(matches.values.to_numpy(), edges, text_ids)
        return pa.array(np.bincount(text_ids, counts, len(texts)).astype(np.int64))

    def _match(self, words: list[str]) -> pa.ListArray:
        """Return the ``_scores`` column of the longest piece starting at each character of each word."""
        joined = "".join(words)
        offsets = np.cumsum([0, *map(len, words)])
        ends, columns = (
            np.fromiter(chain.from_iterable(self._automaton.iter(joined)), np.int32)
            .reshape(-1, 2)
            .T
        )
        starts = ends + 1 - self._lengths[columns]
        within_word = ends < np.repeat(offsets[1:], np.diff(offsets))[starts]
        longest = _utf8_lengths(joined).astype(np.int32)
        np.maximum.at(longest, starts[within_word], columns[within_word])
        downcast = longest.astype(np.min_scalar_type(len(self._lengths)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), downcast)

    def _count_stretches(
        self, matches: np.ndarray, edges: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Count tokens per chunk speculatively, rerunning until each chunk starts from the previous chunk's end state.

        A score reset soon erases the effect of a wrong start state, so two passes usually suffice. Otherwise, later
        passes rerun only the first inconsistent chunk of each text, whose start state is then known.
        """
        starts = edges[:-1]
        lengths = np.diff(edges)
        is_continuation = np.diff(text_ids, prepend=-1) == 0
        counts, (start_states, end_states) = np.zeros(
            len(text_ids), np.int64
        ), np.zeros((2, len(text_ids), 2), np.float32)
        pending = np.arange(len(text_ids))
        for num_passes in count(1):
            is_sequential = (lengths[pending] > 2 * _STRETCH_CHARACTERS) | (
                len(pending) < _LEAST_SIDE_BY_SIDE
            )
            for i in pending[is_sequential]:
                counts[i], end_states[i] = self._walk(
                    matches[edges[i] : edges[i + 1]], *start_states[i]
                )
            batch = pending[~is_sequential]
            counts[batch], end_states[batch] = self._walk_together(
                matches, starts[batch], lengths[batch], start_states[batch]
            )
            propagated_states = (
                np.roll(end_states, 1, axis=0) * is_continuation[:, None]
            )
            pending = np.flatnonzero((propagated_states != start_states).any(axis=1))
            if not len(pending):
                return counts
            if num_passes >= _GUESSING_SWEEPS:
                pending = pending[np.diff(text_ids[pending], prepend=-1) > 0]
            start_states[pending] = propagated_states[pending]

    def _walk(
        self, matches: np.ndarray, score: float, prev_unknown: bool
    ) -> tuple[int, tuple[float, bool]]:
        """Return one chunk's token count and end state: the score, and whether the last piece is unknown."""
        transitions = {
            column: [
                (length, piece_score)
                for length, piece_score in enumerate(
                    self._scores[:, column].tolist(), 1
                )
                if piece_score > -np.inf
            ]
            for column in np.unique(matches).tolist()
        }
        scores, rounded = array("f", [score, *[-np.inf] * len(self._scores)]), array(
            "f", [0]
        )
        counts = [0] * len(scores)
        for column, unknown_bytes in zip(
            matches.data, self._unknown_bytes[matches].data
        ):
            if abs(scores[0]) > RESET_BEYOND:
                scores = array("f", [path_score - scores[0] for path_score in scores])
            prev_best = scores[1]
            for length, piece_score in transitions[column]:
                rounded[0] = scores[0] + piece_score
                if rounded[0] > scores[length]:
                    scores[length], counts[length] = rounded[0], counts[0] + 1
            is_unknown = unknown_bytes > 0 and scores[1] > prev_best
            if is_unknown:
                counts[1] += (
                    unknown_bytes - 1 if self._byte_fallback else -int(prev_unknown)
                )
            prev_unknown = is_unknown
            del scores[0], counts[0]
            scores.append(-np.inf)
            counts.append(0)
        return counts[0], (scores[0], prev_unknown)

    def _walk_together(
        self,
        matches: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> tuple:
        """Run a vectorized ``_walk`` over a batch of chunks.

        Row n of ``scores`` and ``counts`` holds the best path so far ending n characters ahead. Columns are the chunks,
        shortest first, and finished chunks are no longer updated.
        """
        by_length = np.argsort(lengths)
        positions = starts[by_length].astype(np.int64)
        steps_done = 0
        scores = np.full((len(self._scores) + 1, len(starts)), -np.inf, np.float32)
        counts = np.zeros(scores.shape, np.int32)
        prev_unknown = np.zeros(len(starts), bool)
        scores[0], prev_unknown[:] = states[by_length].T
        for first_active, length in enumerate(lengths[by_length]):
            active_state = (
                scores[:, first_active:],
                counts[:, first_active:],
                prev_unknown[first_active:],
            )
            for step in range(steps_done, length):
                self._advance(
                    matches[step:].take(positions[first_active:]), *active_state
                )
            steps_done = length
        original_order = np.argsort(by_length)
        return (
            counts[0, original_order],
            np.column_stack([scores[0], prev_unknown])[original_order],
        )

    def _advance(
        self,
        columns: np.ndarray,
        scores: np.ndarray,
        counts: np.ndarray,
        prev_unknown: np.ndarray,
    ) -> None:
        """Update the best paths with every piece starting at the current position, then advance one character."""
        rebased = scores - scores[0] * (np.abs(scores[0]) > RESET_BEYOND)
        candidate_scores = self._scores.take(columns, axis=1)
        candidate_scores += rebased[0]
        improved = candidate_scores > rebased[1:]
        np.maximum(candidate_scores, rebased[1:], out=scores[:-1])
        counts[:-1] = counts[1:] + improved * (counts[0] + 1 - counts[1:])

        unknown_bytes = self._unknown_bytes.take(columns) * improved[0]
        if self._byte_fallback:
            counts[0] += np.maximum(unknown_bytes - 1, 0)
        else:
            counts[0] -= prev_unknown & (unknown_bytes > 0)
            prev_unknown[:] = unknown_bytes > 0


def _utf8_lengths(text: str) -> np.ndarray:
    code_points = np.frombuffer(
        text.replace(" ", SPACE_MARK).encode("utf-32-le"), "<u4"
    )
    return np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
