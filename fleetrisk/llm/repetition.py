"""Repetition quality filters based on the fraction of a text's characters in duplicate word n-grams and lines.

Default thresholds come from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.batches import bytes_and_offsets, map_slices, to_valid_utf8
from fleetrisk.llm.rows import pack_row, unpack_row

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
MAX_TOP_NGRAM_SHARES = {2: 0.20, 3: 0.18, 4: 0.16}
MAX_NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A value exactly at its threshold passes.

    Long n-gram thresholds apply to all duplicates combined. Short n-grams recur in normal prose, so only the top
    n-gram of each length is checked. Fraction thresholds are ignored at or below ``harmless_chars`` repeated
    characters, so that a short page can repeat its title, for example.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    harmless_chars: int = 100
    max_dup_line_char_share: float = 0.20
    max_ngram_char_shares: Mapping[int, float] = field(
        default_factory=MAX_NGRAM_SHARES.copy
    )
    max_top_ngram_char_shares: Mapping[int, float] = field(
        default_factory=MAX_TOP_NGRAM_SHARES.copy
    )

    def __post_init__(self) -> None:
        if min(self.lengths) < 2:
            raise ValueError("n-grams must have at least two words")

    @property
    def lengths(self) -> set[int]:
        """The n-gram lengths used by at least one rule."""
        return {
            WINDOW_WORDS,
            *self.max_ngram_char_shares,
            *self.max_top_ngram_char_shares,
        }


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None, text: str = "text"
) -> DataFrame:
    """Add repetition counts and rule results to each row, in a single pass without a shuffle.

    Words are split on ASCII whitespace, and character counts are code points within words. The added columns are:

    - ``n_words``, ``word_chars``, ``n_symbols`` and ``n_lines`` (non-blank lines);
    - ``n_dup_lines`` and ``dup_line_chars``: lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once, including the first occurrence;
    - ``dup_<n>gram_chars``: characters in n-grams that duplicate an earlier one, counting each character once;
    - ``top_<n>gram_chars``: the maximum of that count for any single n-gram, so ties do not affect the result;
    - ``base_failed`` (too few words or too many repeated words), ``failed_rules`` and ``kept``.

    Null or blank text has zero counts and fails the filter. Long text is not truncated. Rows are evaluated
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through,
    including nulls, unless an output column of the same name overwrites them.
    """
    rules = rules or RepetitionRules()
    count_names = _count_names(rules)
    counts_schema = f"struct<{', '.join(f'{name}: bigint' for name in count_names)}>"
    counts_df = pack_row(
        docs,
        counts=map_slices(
            to_valid_utf8(F.col(text)),
            lambda: partial(_compute_repetition_counts, rules),
            counts_schema,
        ),
    )

    counts = F.col("counts")
    violations = _rule_violations(counts, rules)
    failed_rules = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in violations.items()])
    )
    return unpack_row(
        counts_df,
        **{name: counts[name] for name in count_names},
        base_failed=violations["few_words"] | violations["repeated_words"],
        kept=F.size(failed_rules) == 0,
        failed_rules=failed_rules,
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules | None = None, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``judge_repetition``, with their original columns unchanged."""
    return unpack_row(
        judge_repetition(pack_row(docs, text=F.col(text)), rules).filter("kept")
    )


def _rule_violations(counts: Column, rules: RepetitionRules) -> dict[str, Column]:
    def fraction(name: str) -> Column:
        return F.when(
            counts[name] > rules.harmless_chars, counts[name] / counts["word_chars"]
        ).otherwise(0.0)

    return {
        "few_words": counts["n_words"] < rules.min_words,
        "repeated_words": 100 * counts["n_repeat_words"]
        > rules.max_repeat_word_percent * counts["n_words"],
        "dup_lines": fraction("dup_line_chars") > rules.max_dup_line_char_share,
        **{
            f"dup_{n}grams": fraction(_ngram_column(n)) > limit
            for n, limit in rules.max_ngram_char_shares.items()
        },
        **{
            f"top_{n}gram": fraction(_top_column(n)) > limit
            for n, limit in rules.max_top_ngram_char_shares.items()
        },
    }


def _count_names(rules: RepetitionRules) -> list[str]:
    dup_lengths = sorted(rules.max_ngram_char_shares)
    top_lengths = sorted(rules.max_top_ngram_char_shares)
    return [*COUNTS, *map(_ngram_column, dup_lengths), *map(_top_column, top_lengths)]


def _ngram_column(length: int) -> str:
    return f"dup_{length}gram_chars"


def _top_column(length: int) -> str:
    return f"top_{length}gram_chars"


def _compute_repetition_counts(
    rules: RepetitionRules, texts: pa.Array
) -> pa.StructArray:
    """Compute repetition counts for a batch of texts, vectorized over their flattened lines and words."""

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    lines, line_to_text = _flatten(pc.split_pattern(texts, "\n"))
    words, word_to_line = _flatten(pc.ascii_split_whitespace(lines))
    word_to_text = line_to_text[word_to_line]
    word_chars = pc.utf8_length(words).to_numpy()
    line_chars = np.bincount(word_to_line, word_chars, len(lines))
    is_dup_line = _duplicate_masks(_item_keys(lines, line_to_text))[1] & (
        line_chars > 0
    )

    counts = {
        "n_words": sum_by_text(word_to_text),
        "word_chars": sum_by_text(word_to_text, word_chars),
        "n_symbols": _count_symbols(texts),
        "n_lines": sum_by_text(line_to_text[line_chars > 0]),
        "n_dup_lines": sum_by_text(line_to_text[is_dup_line]),
        "dup_line_chars": sum_by_text(
            line_to_text[is_dup_line], line_chars[is_dup_line]
        ),
    }
    text_ends = np.cumsum(counts["n_words"])[word_to_text]
    char_offsets = np.append(0, np.cumsum(word_chars))
    for n, starts, dup_starts, hashes in _repeated_ngrams(
        _item_keys(words, word_to_text), text_ends, max(rules.lengths)
    ):
        if n == WINDOW_WORDS:
            counts["n_repeat_words"] = sum_by_text(
                word_to_text[_covered_word_indices(starts, n, len(words))]
            )
        if n in rules.max_ngram_char_shares:
            covered_indices = _covered_word_indices(dup_starts, n, len(words))
            counts[_ngram_column(n)] = sum_by_text(
                word_to_text[covered_indices], word_chars[covered_indices]
            )
        if n in rules.max_top_ngram_char_shares:
            ngram_starts, ngram_chars = _chars_per_ngram(
                dup_starts, hashes, n, char_offsets
            )
            counts[_top_column(n)] = np.zeros(len(texts), np.int64)
            np.maximum.at(
                counts[_top_column(n)], word_to_text[ngram_starts], ngram_chars
            )
    count_names = _count_names(rules)
    return pa.StructArray.from_arrays(
        [counts[name] for name in count_names], count_names
    )


def _repeated_ngrams(
    word_keys: np.ndarray, text_ends: np.ndarray, max_length: int
) -> Iterator[tuple]:
    """Yield (n, all starts, duplicate starts, duplicate hashes) for n-grams repeated within a text, from n = 2.

    Duplicates exclude the first occurrence. Each rolling hash extends the hash of the (n - 1)-word prefix. An n-gram
    can only repeat if its prefix does, so each iteration checks only the positions that repeated in the previous one.
    """
    starts = np.arange(len(word_keys))
    hashes = word_keys
    for n in range(2, max_length + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_keys[starts + n - 1]
        is_repeated, seen_before = _duplicate_masks(hashes)
        yield n, starts[is_repeated], starts[seen_before], hashes[seen_before]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _chars_per_ngram(
    starts: np.ndarray, hashes: np.ndarray, n: int, char_offsets: np.ndarray
) -> tuple:
    """Return one start index and the covered character count per distinct n-gram, counting self-overlaps once."""
    order = np.argsort(hashes, kind="stable")
    starts, hashes = starts[order], hashes[order]
    is_first = np.ones(len(starts), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    clipped_starts = np.where(
        is_first, starts, np.maximum(starts, np.roll(starts, 1) + n)
    )
    new_chars = char_offsets[starts + n] - char_offsets[clipped_starts]
    return starts[is_first], np.add.reduceat(new_chars, np.flatnonzero(is_first))


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: all occurrences of repeated values, and only the occurrences after the first."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    seen_before = np.zeros(len(codes), bool)
    seen_before[1:] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return np.bincount(codes)[codes] > 1, seen_before


def _item_keys(items: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash key per item. Keys are equal only for equal items within the same text."""
    keys = text_indices.astype(np.uint64) << np.uint64(
        32
    ) | items.dictionary_encode().indices.to_numpy().astype(np.uint64)
    for _ in range(3):
        keys = (keys ^ keys >> np.uint64(29)) * _HASH_BASE
    return keys


def _flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists, returning the non-empty strings and their parent list indices."""
    items = lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(items), 0)
    return (
        items.filter(is_non_empty),
        pc.list_parent_indices(lists).filter(is_non_empty).to_numpy(),
    )


def _covered_word_indices(
    starts: np.ndarray, length: int, word_count: int
) -> np.ndarray:
    is_covered = np.zeros(word_count, bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = bytes_and_offsets(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))
