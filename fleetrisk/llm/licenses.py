"""Licence detection by sentence matching, using built-in expressions and no shuffle.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source code
files" (2010). It favours precision: reporting unknown is preferred to mistaking a modified licence for the original.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.license_rules import (
    BODY_SENTENCES,
    EQUIVALENT_PHRASES,
    HINTS,
    KNOWN_SENTENCES,
    LEGAL_KEYWORD_PATTERN,
    LICENSE_RULES,
    SYMBOL_REPLACEMENTS,
    ALL_RIGHTS_RESERVED,
)
from fleetrisk.llm.rows import pack_row, unpack_row
from fleetrisk.llm.spans import let

UNKNOWN = "unknown"

# A sentence ends at terminal punctuation outside an abbreviation, or at a line with no letters or digits. A single
# line break is not a boundary, because notices in source files are line-wrapped.
_SENTENCE_END = (
    r"""[.!?:](?<!\b(?:v|ver|inc|ltd)\.|(?:identifier|licen[sc]e"?):)["')]?(?=\s|\z)"""
    r"|\n[^\p{L}\p{N}\n]*+(?=\n)"
)
_PUNCTUATION = r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[tuple[str, str]] = LICENSE_RULES,
    text: str = "text",
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_status`` to each row.

    ``license_sentences`` lists the identifiers of the text's legal sentences in order, with ``unknown`` for
    unrecognised ones. ``licenses`` lists the distinct matching licences in order; ties go to the first rule listed.
    "All rights reserved" is included only if no other licence matches. The status is ``recognized``, ``unknown``
    (legal sentences but no matching licence) or ``none``.

    Null and empty texts get empty lists and status ``none``; long texts are not truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns, including nulls,
    pass through unless their names collide with an output column.
    """
    classified = pack_row(docs, sentences=sentence_identifiers(F.col(text)))
    matched = classified.withColumn("licenses", match_rules(F.col("sentences"), rules))
    status = (
        F.when(F.size("licenses") > 0, "recognized")
        .when(F.size("sentences") > 0, UNKNOWN)
        .otherwise("none")
    )
    return unpack_row(
        matched,
        license_sentences=F.col("sentences"),
        licenses=F.col("licenses"),
        license_status=status,
    )


def sentence_identifiers(text: Column) -> Column:
    """Return the identifiers of a text's legal sentences. A sentence matching several patterns yields one for each."""

    def extract_identifiers(lowered: Column) -> Column:
        sentences = F.filter(F.split(lowered, _SENTENCE_END), _has_hint)
        identifiers = F.flatten(F.transform(sentences, _classify_sentence))
        return F.when(_has_hint(lowered), identifiers).otherwise(F.array())

    return let(F.lower(text), extract_identifiers)


def match_rules(
    identifiers: Column, rules: Sequence[tuple[str, str]] = LICENSE_RULES
) -> Column:
    """Return the distinct licences in a sequence of sentence identifiers, matching left to right without overlap."""
    patterns = [(name, _sequence_pattern(sentences)) for name, sentences in rules]

    def get_license_name(match: Column) -> Column:
        return F.coalesce(
            *[
                F.when(match.rlike(f"^{p}$"), F.regexp_replace(match, f"^{p}$", name))
                for name, p in patterns
            ]
        )

    def prefer_granted_licenses(names: Column) -> Column:
        return F.when(
            F.size(names) > 1, F.array_remove(names, ALL_RIGHTS_RESERVED)
        ).otherwise(names)

    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    matches = F.regexp_extract_all(
        sequence, F.lit("|".join(pattern for _, pattern in patterns)), 0
    )
    return let(
        F.array_distinct(F.transform(matches, get_license_name)),
        prefer_granted_licenses,
    )


def _has_hint(lowered: Column) -> Column:
    return reduce(operator.or_, [lowered.contains(hint) for hint in HINTS])


def _normalize(sentence: Column) -> Column:
    for pattern, replacement in (
        *SYMBOL_REPLACEMENTS,
        (_PUNCTUATION, " "),
        *EQUIVALENT_PHRASES,
    ):
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _classify_sentence(sentence: Column) -> Column:
    def default_to_unknown(matches: Column) -> Column:
        return F.when(
            (F.size(matches) == 0) & sentence.rlike(LEGAL_KEYWORD_PATTERN),
            F.array(F.lit(UNKNOWN)),
        ).otherwise(matches)

    return let(let(_normalize(sentence), _match_known_statements), default_to_unknown)


def _match_known_statements(sentence: Column) -> Column:
    def match_pattern(identifier: str, pattern: str) -> Column:
        match = F.regexp_extract(sentence, pattern, 0)
        end = F.instr(sentence, match) + F.length(match)
        name = (
            F.regexp_replace(match, pattern, identifier)
            if "$" in identifier
            else F.lit(identifier)
        )
        return F.when(
            sentence.rlike(pattern),
            F.struct(end, -F.length(match), name.alias("identifier")),
        )

    return F.sort_array(
        F.array_compact(F.array(*[match_pattern(*entry) for entry in KNOWN_SENTENCES]))
    )["identifier"]


def _sequence_pattern(rule: str) -> str:
    def token_to_regex(sentence: str) -> str:
        if sentence == "...":
            return f"(?:<(?:{'|'.join(BODY_SENTENCES)})>)*+"
        tag = f"(?:<{sentence.removesuffix('?').replace('*', '([^>]+)')}>)"
        return f"{tag}?" if sentence.endswith("?") else tag

    return "".join(map(token_to_regex, rule.split()))
