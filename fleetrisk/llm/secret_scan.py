"""Finding credentials, and telling live ones from copied examples by who holds them across the whole corpus.

A key from a tutorial turns up under many unrelated owners. A leaked one looks random and stays with one owner,
however many of that owner's repositories repeat it. Everything here is built-in expressions, joins and aggregates.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.rows import materialize_with_row_ids, unpack_row
from fleetrisk.llm.spans import find_matches, let
from fleetrisk.operators.joins import salted_join


@dataclass(frozen=True)
class SecretPattern:
    """What a kind of credential looks like. The credential is the match or, if given, a group at its end."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Shapes that are reported wherever they occur.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]++)""",
        1,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}+"),
    SecretPattern("hex", r"[0-9a-f]{16,}+"),
)
# Any long unbroken token. Its look proves nothing, so it is reported only if it turns out to be live.
OPAQUE_SECRET_PATTERN = SecretPattern(
    "opaque", r"(?<![A-Za-z0-9_+-])[A-Za-z0-9_+-]{20,}+"
)

KNOWN_KINDS = tuple(shape.kind for shape in KNOWN_SECRET_PATTERNS)
LIVE = "live"
EXAMPLE = "example"
UNCLEAR = "unclear"

# What people write where a real credential is to be filled in.
PLACEHOLDERS = r"(?i)example|sample|changeme|placeholder|dummy|redacted|your[_-]|xxxx|123456|abcdef"
MIN_BITS_PER_CHARACTER = 3.0

_ALPHABET = string.ascii_letters + string.digits + "+/_.=-"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, digest: string, owners: bigint, repositories: bigint>>"


@dataclass(frozen=True)
class ExampleThresholds:
    """A value is an example if this many owners hold it, or this many repositories of more than one owner."""

    owners: int = 3
    repositories: int = 10


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    keep: Sequence[str] = ("doc_id",),
    example_spread: ExampleThresholds = ExampleThresholds(),
    text: str = "text",
) -> DataFrame:
    """One row per document: its ``keep`` columns and ``secrets``, a list of spans ordered by start, then kind.

    Each match of a known shape is a span of that kind. A further span marks the value itself as an ``example`` if it
    is widely spread, or as ``live`` if it looks random and has one owner. A span has the value's ``digest`` and its
    numbers of ``owners`` and ``repositories``. Texts are read once, and no value is shuffled or stored in the clear.

    A null or empty text has no spans; a long one is searched whole. Null owners count as one owner, and null
    repositories as one repository of their owner. Repeated rows each get a result but add nothing to the spread. No
    rows give none. Only ``keep`` columns are returned, and one named ``secrets`` is replaced.
    """
    scanned = materialize_with_row_ids(
        docs.select(
            F.struct(*keep).alias("row"),
            F.col(owner).alias("owner"),
            F.col(repository).alias("repository"),
            _find_candidates(F.col(text)).alias("candidates"),
        )
    )
    candidates = scanned.select("row_id", "owner", "repository", F.inline("candidates"))
    judged = salted_join(
        candidates.drop("owner", "repository"),
        count_owners_and_repositories(candidates),
        ["digest"],
        "row_id",
        "inner",
    )
    spans = _spans_per_row(
        judged.withColumn("verdict", _classify_candidate(example_spread))
    )
    found = scanned.select("row_id", "row").join(spans, "row_id", "left")
    return unpack_row(found, secrets=F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)))


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """The distinct ``owners`` and ``repositories`` of each ``digest``, counted in steps that gather none."""
    holders = candidates.select("digest", "owner", "repository").distinct()
    per_owner = holders.groupBy("digest", "owner").agg(
        F.count("*").alias("repositories")
    )
    return per_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )


def looks_live(value: Column) -> Column:
    """Whether a value mixes letters with digits, is no placeholder, and has the entropy of a generated key."""
    plausible = (
        value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(PLACEHOLDERS)
    )
    return F.when(plausible, _entropy(value) >= MIN_BITS_PER_CHARACTER).otherwise(False)


def _entropy(value: Column) -> Column:
    def share(letter: Column) -> Column:
        return 1 - F.octet_length(F.replace(value, letter)) / F.octet_length(value)

    shares = F.filter(
        F.transform(F.split(F.lit(_ALPHABET), ""), share), lambda part: part > 0
    )
    return F.aggregate(
        shares, F.lit(0.0), lambda bits, part: bits - part * F.log2(part)
    )


def _find_candidates(text: Column) -> Column:
    opaque = F.filter(
        _match_secret_pattern(text, OPAQUE_SECRET_PATTERN),
        lambda candidate: candidate.looks_live,
    )
    return F.concat(
        *[_match_secret_pattern(text, shape) for shape in KNOWN_SECRET_PATTERNS], opaque
    )


def _match_secret_pattern(text: Column, shape: SecretPattern) -> Column:
    def describe(match: Column, value: Column) -> Column:
        return F.struct(
            F.lit(shape.kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            F.length(value).alias("length"),
            F.left(F.sha2(value, 256), F.lit(32)).alias("digest"),
            looks_live(value).alias("looks_live"),
        )

    def candidate(match: Column) -> Column:
        credential = (
            F.regexp_extract(match.value, shape.pattern, shape.group)
            if shape.group
            else match.value
        )
        return let(credential, lambda value: describe(match, value))

    return F.filter(
        F.transform(find_matches(text, shape.pattern), candidate),
        lambda c: c.length >= shape.min_length,
    )


def _classify_candidate(example_spread: ExampleThresholds) -> Column:
    owners = F.col("owners")
    repositories = F.col("repositories")
    copied = (owners >= example_spread.owners) | (owners > 1) & (
        repositories >= example_spread.repositories
    )
    return (
        F.when(copied, EXAMPLE)
        .when((owners == 1) & F.col("looks_live"), LIVE)
        .otherwise(UNCLEAR)
    )


def _spans_per_row(judged: DataFrame) -> DataFrame:
    def sortable(kind: Column, start: Column) -> Column:
        span = F.struct(
            kind.alias("kind"),
            start.alias("start"),
            "end",
            "digest",
            "owners",
            "repositories",
        )
        order = F.array_position(F.lit([*KNOWN_KINDS, LIVE, EXAMPLE]), kind)
        return F.struct(start.alias("start"), order.alias("order"), span.alias("span"))

    known = F.col("kind").isin(*KNOWN_KINDS)
    verdict = F.col("verdict")
    match_span = F.when(known, sortable(F.col("kind"), F.col("start")))
    value_span = F.when(
        (verdict == LIVE) | known & (verdict == EXAMPLE),
        sortable(verdict, F.expr("end - length")),
    )
    entries = judged.select(
        "row_id",
        F.explode(F.array_compact(F.array(match_span, value_span))).alias("entry"),
    )
    return entries.groupBy("row_id").agg(
        F.sort_array(F.collect_set("entry"))["span"].alias("spans")
    )
