"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.support import Doc


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def find_connected_components(
    docs: list[Doc], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return each document's ID, shingle count and the minimum ID in its connected component."""
    shingles = []
    for _, text in docs:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles.append(
            set(get_ngrams(words, min(width, len(words)))) if words else set()
        )
    labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_doc_ids = {}
    for (doc_id, _), label in zip(docs, labels):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (doc[0], len(doc_shingles), min_doc_ids.get(label))
        for doc, doc_shingles, label in zip(docs, shingles, labels)
    ]


def remove_duplicate_substrings(docs: list[Doc], width: int) -> list[tuple]:
    """Return each document's ID, word count, removed word count and remaining words."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in get_ngrams(split_words(text), width) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    rows = []
    for doc_id, text in docs:
        words, removed_indices = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words, width)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_indices.update(range(i, i + width))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        rows.append((doc_id, len(words), len(removed_indices), remaining_words))
    return rows


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = get_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_base_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn_check(value: str) -> bool:
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            12 <= len(weighted) <= 19
            and sum(v - 9 if v > 9 else v for v in weighted) % 10 == 0
        )

    pii_rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", passes_luhn_check),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, pattern, is_valid) in enumerate(pii_rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(spans)]
