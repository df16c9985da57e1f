"""Finding and replacing stretches of a text with built-in expressions, within its row.

Positions count code points from 0 and ends are exclusive. No step costs the length of the text for each span, so a
long text with very many spans is no harder than many short ones.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often, and in whatever loop, the body uses it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each of some non-negative numbers combined with all before it, in steps that double their reach."""

    def step(totals: Column, level: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals,
            lambda total, at: combine(
                total, F.coalesce(F.get(totals, at - reach), F.lit(0))
            ),
        )

    def levels(items: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))

    return let(values, lambda items: F.aggregate(levels(items), items, step))


def slice_inclusive(values: Column, first: Column, last: Column) -> Column:
    """The values from place ``first`` up to and with ``last``. ``slice`` in a loop would copy them all each time."""
    return F.transform(
        F.sequence(first.cast("int"), last.cast("int")), lambda at: F.get(values, at)
    )


def lookup_sorted(entries: Column, key: Column) -> Column:
    """The value of ``key`` in a sorted list of (``key``, ``value``), or null. A map would be read through each time."""

    def search(wanted: Column) -> Column:
        def advance(at: Column, level: Column) -> Column:
            further = at + F.call_function("shiftleft", F.lit(1), level)
            return F.when(F.get(entries, further).key <= wanted, further).otherwise(at)

        def value(at: Column) -> Column:
            return F.when(F.get(entries, at).key == wanted, F.get(entries, at).value)

        return F.aggregate(
            F.sequence(F.log2(F.size(entries)).cast("int"), F.lit(0)),
            F.lit(0),
            advance,
            value,
        )

    return let(key, search)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as (``start``, ``end``, ``value``); none for a null text.

    The pattern must not match the empty text. A match ends after all earlier matches and the gaps between them.
    """

    def match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.when(F.size(values) > 0, F.zip_with(values, ends, match)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def paginate(text: Column) -> Column:
    """The text in pages of equal length, for ``excerpt``. ``substring`` alone would count from the start each time."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """The part of a paginated text from ``start``, which is not negative, up to ``end`` or the end of the text."""
    return F.substring(
        F.concat_ws("", slice_inclusive(pages, start / _PAGE_SIZE, end / _PAGE_SIZE)),
        start % _PAGE_SIZE + 1,
        end - start,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's ``replacement`` in its place.

    Spans that overlap go together, and the replacement is that of the one that starts first, or of the longest.
    """

    def in_order(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            -span.end,
            span.end.alias("end"),
            span.replacement.alias("new"),
        )

    def up_to(pages: Column, span: Column, done: Column) -> Column:
        return F.when(
            span.start >= done,
            F.concat(paged_substring(pages, done, span.start), span.new),
        )

    return _rewrite_spans(text, spans, in_order, up_to)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with a space for each character that lies in a span, so that all others keep their positions."""

    def up_to(pages: Column, span: Column, done: Column) -> Column:
        start = F.greatest(span.start, done)
        return F.when(
            span.end > done,
            F.concat(
                paged_substring(pages, done, start),
                F.repeat(F.lit(" "), span.end - start),
            ),
        )

    return _rewrite_spans(
        text,
        spans,
        lambda span: F.struct(span.start.alias("start"), span.end.alias("end")),
        up_to,
    )


def _rewrite_spans(
    text: Column,
    spans: Column,
    in_order: Callable[[Column], Column],
    up_to: Callable[[Column, Column, Column], Column],
) -> Column:
    """The text put together span by span: ``up_to`` gives the part from where earlier spans end to this one's end."""

    def rewrite(pages: Column, ordered: Column, done: Column) -> Column:
        parts = F.transform(ordered, lambda span, at: up_to(pages, span, done[at]))
        return F.concat_ws(
            "", parts, paged_substring(pages, F.array_max(done), F.length(text))
        )

    def with_order(ordered: Column) -> Column:
        furthest_ends = prefix_scan(F.array_prepend(ordered["end"], 0), F.greatest)
        return let(
            furthest_ends,
            lambda done: let(
                paginate(text), lambda pages: rewrite(pages, ordered, done)
            ),
        )

    return F.when(
        F.size(spans) > 0, let(F.sort_array(F.transform(spans, in_order)), with_order)
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(
        ",",
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
    )
