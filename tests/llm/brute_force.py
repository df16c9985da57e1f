"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")

SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
IDENTIFIER_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


def words(text):
    return WORD.findall(text or "")


def count_top_ngram_chars(text, n):
    tokens, ngram_starts = words(text), {}
    for start in range(len(tokens) - n + 1):
        ngram_starts.setdefault(tuple(tokens[start : start + n]), []).append(start)
    covered = [
        {start + offset for start in starts[1:] for offset in range(n)}
        for starts in ngram_starts.values()
    ]
    return max(
        (sum(len(tokens[i]) for i in positions) for positions in covered), default=0
    )


def count_repetitions(text, ngram_sizes=range(5, 11)):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    dup_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]

    def find_repeated_positions(n, include_first):
        ngram_starts = {}
        for start in range(len(tokens) - n + 1):
            ngram_starts.setdefault(tuple(tokens[start : start + n]), []).append(start)
        repeats = [
            starts if include_first else starts[1:]
            for starts in ngram_starts.values()
            if len(starts) > 1
        ]
        return {
            start + offset
            for starts in repeats
            for start in starts
            for offset in range(n)
        }

    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(dup_lines),
        "dup_line_chars": sum(len(word) for line in dup_lines for word in words(line)),
        "n_repeat_words": len(find_repeated_positions(3, True)),
        **{
            f"dup_{n}gram_chars": sum(
                len(tokens[i]) for i in find_repeated_positions(n, False)
            )
            for n in ngram_sizes
        },
    }


def secret_spans(text):
    min_lengths = {"assign": 12, "access": 18, "hex": 16}
    matches = [
        (kind, match)
        for kind, pattern in SECRET_PATTERNS.items()
        for match in pattern.finditer(text or "")
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if len(match[match.lastindex or 0]) >= min_lengths[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


def identifier_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if kind == "card":
            luhn = sum(digits[-1::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = IDENTIFIER_PATTERNS.items()
    return [
        (kind, *m.span())
        for kind, pattern in patterns
        for m in pattern.finditer(text or "")
        if is_valid(kind, m[0])
    ]


def find_revealing_term_spans(texts, strictness=1.5, min_documents=1):
    """Return (start, end, replacement) per text for terms with high pointwise mutual information with its PII."""

    def get_forms(term):
        return {term, term[:3] + "*"} if len(term) > 3 else {term}

    def find_terms(text):
        characters = list(text)
        for _, start, end in identifier_spans(text):
            characters[start:end] = " " * (end - start)
        return list(re.finditer(r"[^\W_]+", "".join(characters)))

    def find_entities(text):
        return {
            (kind, re.sub("[ ()-]", "", text[start:end].lower()))
            for kind, start, end in identifier_spans(text)
        }

    texts = [text or "" for text in texts]
    doc_entities = [find_entities(text) for text in texts]
    doc_forms = [
        {form for t in find_terms(text) for form in get_forms(t[0].lower())}
        for text in texts
    ]
    form_counts = Counter(form for forms in doc_forms for form in forms)
    entity_counts = Counter(entity for entities in doc_entities for entity in entities)
    cooccurrences = Counter(
        (entity, form)
        for entities, forms in zip(doc_entities, doc_forms)
        for entity in entities
        for form in forms
    )

    def is_revealing(entity, form):
        if cooccurrences[entity, form] < min_documents:
            return False
        pmi = math.log2(
            cooccurrences[entity, form]
            * len(texts)
            / (entity_counts[entity] * form_counts[form])
        )
        return (
            pmi > 0
            and pmi >= math.log2(len(texts) / entity_counts[entity]) / strictness - 1e-9
        )

    results = []
    for text, entities in zip(texts, doc_entities):
        flagged = {
            t[0].lower()
            for t in find_terms(text)
            if any(is_revealing(entity, t[0].lower()) for entity in entities)
        }
        removed = {
            term
            for term in flagged
            for entity in entities
            if len(term) <= 3 or is_revealing(entity, term[:3] + "*")
        }
        replacements = {
            term: "[REMOVED]" if term in removed else term[:3] + "*" for term in flagged
        }
        results.append(
            [
                (*t.span(), replacements[t[0].lower()])
                for t in (find_terms(text) if replacements else [])
                if t[0].lower() in replacements
            ]
        )
    return results


def redact_texts(texts):
    """Return the texts with their identifiers and revealing terms redacted."""
    results = []
    for text, term_spans in zip(texts, find_revealing_term_spans(texts)):
        spans = [
            (start, end, f"[{kind.upper()}]")
            for kind, start, end in identifier_spans(text)
        ] + term_spans
        parts, cursor = [], 0
        for start, end, replacement in sorted(
            spans, key=lambda span: (span[0], -span[1])
        ):
            parts += [text[cursor:start], replacement] if start >= cursor else []
            cursor = max(cursor, end)
        results.append(text and "".join(parts) + text[cursor:])
    return results


def simhash(text, shingle_words=3):
    tokens = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts = range(max(1, len(tokens) - shingle_words + 1)) if tokens else []
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_words]).encode(), 42)
        for i in starts
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > hashes.total())


def find_close_pairs(fingerprints, max_distance):
    return {
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def smallest_reachable(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def top_inner_products(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(rows)


def compute_mix_targets(sizes, weights, budget_fraction=1.0, max_passes=3):
    targets, budget = dict.fromkeys(sizes, 0.0), budget_fraction * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        targets |= {
            source: budget * weights[source] / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > max_passes * sizes[source]
        }
        if not capped:
            break
        targets |= {source: max_passes * sizes[source] for source in capped}
        budget, uncapped = (
            budget - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets
