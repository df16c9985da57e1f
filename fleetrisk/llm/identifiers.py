"""PII detectors for email addresses, IP addresses, card numbers, phone numbers and custom name lists."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrisk.llm.spans import find_matches, let

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"

_EMAIL_LOCAL_CHARACTER = r"[A-Za-z0-9._%+-]"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"


@dataclass(frozen=True)
class Detector:
    """A regex and optional validator for one kind of identifier. Texts that do not contain ``hint`` are skipped."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    hint: str = ""


def _is_ip_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_card_number(value: Column) -> Column:
    def luhn_sum(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = (F.ascii(F.substring(digits, -position, 1)) - ord("0")) * (
                2 - position % 2
            )
            return acc + F.when(digit > 9, digit - 9).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)

    return let(
        _extract_digits(value),
        lambda digits: F.when(
            F.length(digits).between(13, 19), luhn_sum(digits) % 10 == 0
        ),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent long runs of letters or digits
# from being rescanned at every position or causing a stack overflow.
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARACTER})){_EMAIL_LOCAL_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, hint="+"),
)


def build_name_detector(kind: str, names: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for the given names or phrases."""
    if not names or not all(names):
        raise ValueError("there must be at least one name, and none may be empty")
    longest_first = sorted(names, key=len, reverse=True)
    alternation = "|".join(
        "".join(rf"\x{{{ord(character):x}}}" for character in name)
        for name in longest_first
    )
    return Detector(
        kind, rf"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
    )


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return (``kind``, ``start``, ``end``, ``value``) spans ordered by detector, then start; empty for null text."""
    return F.concat(*[_run_detector(text, detector) for detector in detectors])


def _run_detector(text: Column, detector: Detector) -> Column:
    def to_span(match: Column) -> Column:
        fields = [match[name].alias(name) for name in ("start", "end", "value")]
        return F.struct(F.lit(detector.kind).alias("kind"), *fields)

    matches = find_matches(text, detector.pattern)
    if detector.valid:
        matches = F.filter(matches, lambda match: detector.valid(match.value))
    return F.when(
        text.contains(detector.hint), F.transform(matches, to_span)
    ).otherwise(F.array())
