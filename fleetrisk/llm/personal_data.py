"""Redaction of personal data (PII) and of terms from which a reader of the corpus could infer it.

Uses the disclosure measure of Sánchez and Batet, "C-sanitized" (2016). A protected entity c, such as an e-mail
address, carries IC(c) = -log p(c) bits. A term t discloses PMI(c; t) = log p(c, t) / (p(c) p(t)) of them, and is
redacted when that reaches IC(c) / strictness. Probabilities are fractions of all documents; p(c, t) is the fraction
containing both. The implementation uses only built-in expressions, joins and aggregations.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.identifiers import (
    DETECTORS,
    TERM_CHARACTER,
    Detector,
    find_identifiers,
)
from fleetrisk.llm.rows import pack_row, materialize_with_row_ids, unpack_row
from fleetrisk.llm.spans import (
    mask_spans,
    find_matches,
    let,
    lookup_sorted,
    replace_spans,
)
from fleetrisk.operators.joins import prefilter_by_keys, salted_join
from fleetrisk.scratch import materialize

TERM = f"{TERM_CHARACTER}++"
TERM_KIND = "term"
REMOVED = "[REMOVED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_ROUNDING_TOLERANCE = 1e-9


def truncate(term: Column) -> Column:
    """Generalise a term to its first three characters plus ``*``. Return null if it has three characters or fewer."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


def taxonomy(broader_terms: Mapping[str, str]) -> Callable[[Column], Column]:
    """Build a generaliser from a small lookup table of lower-case terms, such as ``{"insulin": "medicine"}``."""
    entries = [name for pair in broader_terms.items() for name in pair]
    return lambda term: F.try_element_at(F.create_map(*map(F.lit, entries)), term)


@dataclass(frozen=True)
class DisclosurePolicy:
    """The identifiers to protect and the disclosure threshold for related terms.

    At ``strictness`` 1, a term is redacted only if it fully identifies the entity; at 2, if it discloses half of the
    entity's information. A term and an entity co-occur when they appear in the same document, at any distance. All
    such pairs count by default; raise ``min_documents`` to ignore those that co-occur in fewer documents.
    ``generalize`` returns a term's generalised form or null.
    """

    detectors: Sequence[Detector] = DETECTORS
    strictness: float = 1.5
    min_documents: int = 1
    generalize: Callable[[Column], Column] = truncate


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy(), text: str = "text"
) -> DataFrame:
    """Add ``pii_spans`` (kind, start, end, replacement) and ``sanitized_text`` with those spans replaced.

    Identifier spans are listed first, ordered by detector and start, and use placeholders such as ``[EMAIL]``. Spans
    of kind ``term`` follow: if a term discloses an entity in its document, every occurrence in that document is
    replaced with its generalised form, or with ``[REMOVED]`` if there is no safe one. The threshold is inclusive.
    Terms are extracted with identifiers masked, since that is the text a reader would see.

    Documents without identifiers, including null and empty texts, count towards the statistics but are neither changed
    nor shuffled. Long texts are not truncated. Duplicate rows count as separate documents and get identical results;
    empty input gives empty output. Other columns, including nulls, pass through unless their names collide with an
    output column.
    """
    scanned = pack_row(
        docs, identifiers=find_identifiers(F.col(text), policy.detectors)
    )
    raw_text = F.col("row")[text]
    has_pii = F.size("identifiers") > 0
    pii_docs = materialize_with_row_ids(scanned.filter(has_pii))

    masked_text = mask_spans(raw_text, F.col("identifiers"))
    forms = materialize(
        pii_docs.select(
            "row_id", F.explode(_extract_term_forms(masked_text, policy)).alias("form")
        )
    )
    clean_doc_forms = scanned.filter(~has_pii).select(
        F.explode(_extract_term_forms(raw_text, policy)).alias("form")
    )
    disclosing_forms = _find_disclosing_forms(
        _entity_mentions(pii_docs), forms, clean_doc_forms, docs.count(), policy
    )
    annotated = pii_docs.join(
        _replacements_per_row(disclosing_forms, policy), "row_id", "left"
    ).withColumn("spans", _redaction_spans(masked_text))

    sanitized = unpack_row(
        annotated,
        pii_spans=F.col("spans"),
        sanitized_text=replace_spans(raw_text, F.col("spans")),
    )
    return unpack_row(
        scanned.filter(~has_pii),
        pii_spans=F.array().cast(_SPANS_SCHEMA),
        sanitized_text=raw_text,
    ).union(sanitized)


def redact(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy(), text: str = "text"
) -> DataFrame:
    """Replace the ``text`` column with the text produced by ``sanitize``, leaving all other columns unchanged."""
    row_without_text = F.struct("*").withField(f"`{text}`", F.lit(None).cast("string"))
    sanitized = sanitize(
        docs.select(row_without_text.alias("row"), F.col(text).alias("text")), policy
    )
    return unpack_row(sanitized, **{text: F.col("sanitized_text")})


def _extract_term_forms(text: Column, policy: DisclosurePolicy) -> Column:
    """Return a text's distinct lower-case terms and their generalised forms."""

    def add_generalized_forms(terms: Column) -> Column:
        return F.array_compact(
            F.array_union(
                terms, F.transform(terms, lambda term: policy.generalize(term))
            )
        )

    return let(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)),
        add_generalized_forms,
    )


def _entity_key(identifier: Column) -> Column:
    """Hash an identifier to an entity key, ignoring case, spaces, parentheses and hyphens."""
    return F.xxhash64(
        identifier.kind, F.regexp_replace(F.lower(identifier.value), "[ ()-]", "")
    )


def _entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return (``row_id``, ``entity``) pairs with each entity's document frequency, ``with_entity``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one of them is kept.
    """
    entities = F.explode(F.array_distinct(F.transform("identifiers", _entity_key)))
    mentions = pii_docs.select("row_id", entities.alias("entity"))
    doc_set_hash = F.sum(F.xxhash64("row_id").cast("decimal(20,0)"))
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), doc_set_hash.alias("documents")
    )
    representatives = materialize(
        entity_stats.groupBy("with_entity", "documents").agg(
            F.min("entity").alias("entity")
        )
    )
    return materialize(
        salted_join(
            mentions, representatives.drop("documents"), ["entity"], "row_id", "inner"
        )
    )


def _find_disclosing_forms(
    mentions: DataFrame,
    forms: DataFrame,
    clean_doc_forms: DataFrame,
    num_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return (``row_id``, ``form``) pairs, possibly duplicated, where the form discloses an entity in the document.

    ``forms`` comes from documents with identifiers and ``clean_doc_forms`` from the rest. This is equivalent to scoring
    every entity against every form in its documents, but pairs whose outcome is already determined are pruned.
    """
    entity_freq = F.col("with_entity")
    form_freq = F.col("with_form")
    form_pii_freq = F.col("with_any_entity")

    def is_disclosing(
        cooccurrence_count: Column, entity_count: Column = entity_freq
    ) -> Column:
        information_content = F.log2(F.try_divide(F.lit(num_docs), entity_count))
        pmi = information_content + F.log2(cooccurrence_count / form_freq)
        meets_threshold = (pmi > _ROUNDING_TOLERANCE) & (
            pmi >= information_content / policy.strictness - _ROUNDING_TOLERANCE
        )
        return meets_threshold & (cooccurrence_count >= policy.min_documents)

    # Prune by upper bound: disclosure peaks for an entity that occurs in all of the form's PII documents and no others.
    form_counts = materialize(
        _form_document_frequencies(forms, clean_doc_forms).filter(
            is_disclosing(form_pii_freq, form_pii_freq)
        )
    )
    prefiltered = prefilter_by_keys(forms, form_counts, ["form"])
    candidates = materialize(
        salted_join(prefiltered, form_counts, ["form"], "row_id", "inner")
    )

    # If a single co-occurrence discloses any entity in a document, it also discloses the rarest one.
    min_entity_freqs = mentions.groupBy("row_id").agg(
        F.min(entity_freq).alias("with_entity")
    )
    single_doc_hits = candidates.join(min_entity_freqs, "row_id").filter(
        is_disclosing(F.lit(1))
    )

    # All other pairs need multiple co-occurrences, a count bounded by the smaller of their document frequencies.
    cooccurrences = candidates.filter(form_pii_freq > 1).join(
        mentions.filter(entity_freq > 1), "row_id"
    )
    cooccurrences = materialize(
        cooccurrences.filter(is_disclosing(F.least(entity_freq, form_pii_freq)))
    )
    pair_counts = cooccurrences.groupBy(
        "entity", "form", "with_entity", "with_form"
    ).agg(F.count("*").alias("together"))
    disclosing_pairs = materialize(
        pair_counts.filter(is_disclosing(F.col("together"))).select("entity", "form")
    )
    multi_doc_hits = salted_join(
        cooccurrences, disclosing_pairs, ["entity", "form"], "row_id", "inner"
    )
    return single_doc_hits.select("row_id", "form").union(
        multi_doc_hits.select("row_id", "form")
    )


def _form_document_frequencies(
    forms: DataFrame, clean_doc_forms: DataFrame
) -> DataFrame:
    """Count the documents containing each of ``forms``: overall (``with_form``) and with PII (``with_any_entity``)."""
    counts = F.count("*").alias("with_form"), F.count("row_id").alias("with_any_entity")
    return (
        forms.unionByName(clean_doc_forms, True)
        .groupBy("form")
        .agg(*counts)
        .filter(F.col("with_any_entity") > 0)
    )


def _replacements_per_row(
    disclosing_forms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each document's disclosing forms, sorted, with their replacements.

    A generalised form is used only if it is safe for every entity in the document.
    """

    def build_entry(form: Column, replacement: Column) -> Column:
        return F.struct(
            form.alias("key"), F.coalesce(replacement, F.lit(REMOVED)).alias("value")
        )

    def suppress_unsafe_replacements(entries: Column) -> Column:
        return F.transform(
            entries,
            lambda entry: build_entry(
                entry.key,
                F.when(lookup_sorted(entries, entry.value).isNull(), entry.value),
            ),
        )

    forms_per_row = (
        disclosing_forms.repartition("row_id")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_set("form")).alias("forms"))
    )
    generalized = F.transform(
        "forms", lambda form: build_entry(form, policy.generalize(form))
    )
    return forms_per_row.select(
        "row_id", let(generalized, suppress_unsafe_replacements).alias("replacements")
    )


def _redaction_spans(masked_text: Column) -> Column:
    def build_span(kind: Column, match: Column, replacement: Column) -> Column:
        bounds = match.start.alias("start"), match.end.alias("end")
        return F.struct(kind.alias("kind"), *bounds, replacement.alias("replacement"))

    def to_identifier_span(identifier: Column) -> Column:
        return build_span(
            identifier.kind,
            identifier,
            F.concat(F.lit("["), F.upper(identifier.kind), F.lit("]")),
        )

    def to_term_span(match: Column) -> Column:
        return build_span(
            F.lit(TERM_KIND),
            match,
            lookup_sorted(F.col("replacements"), F.lower(match.value)),
        )

    term_spans = F.filter(
        F.transform(find_matches(masked_text, TERM), to_term_span),
        lambda term: term.replacement.isNotNull(),
    )
    identifier_spans = F.transform("identifiers", to_identifier_span)
    return F.when(F.col("replacements").isNull(), identifier_spans).otherwise(
        F.concat(identifier_spans, term_spans)
    )
