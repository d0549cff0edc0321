"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SECRET_PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": r"()(AKIA[A-Z0-9]+)",
    "hex": r"()([0-9a-f]+)",
}
MIN_SECRET_LENGTHS = {"assign": 6, "access": 20, "hex": 24}


def base_statistics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def shingle_set(text: str | None, width: int) -> frozenset:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def connected_components(shingle_sets: list[frozenset], threshold: float) -> list[int]:
    """Label each set with the lowest index in its component of the Jaccard similarity graph."""
    labels, min_similarity = list(range(len(shingle_sets))), Fraction(str(threshold))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= min_similarity * (len(left) + len(right) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def near_duplicate_groups(rows: list[tuple], width: int, threshold: float) -> Counter:
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    labels = connected_components(shingle_sets, threshold)
    result = Counter()
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        group = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        component_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        result[doc_id, len(shingles), component_id, len(group)] += 1
    return result


def within_one_edit(left: str, right: str) -> bool:
    short, long = sorted((left, right), key=len)
    if len(long) - len(short) > 1:
        return False
    mismatch = next(
        (i for i, pair in enumerate(zip(short, long)) if pair[0] != pair[1]), len(short)
    )
    return short[mismatch + (len(short) == len(long)) :] == long[mismatch + 1 :]


def deduplicate_lines(
    rows: list[tuple], min_fuzzy_length: float
) -> dict[tuple, str | None]:
    """Map each distinct row to its text with duplicate and near-duplicate lines removed."""
    seen, result = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        output_lines = []
        for line in (text or "").split("\n"):
            if WORD_PATTERN.search(line):
                candidates = (
                    prev
                    for prev in seen
                    if min(len(prev), len(line)) >= min_fuzzy_length
                )
                is_duplicate = line in seen or any(
                    within_one_edit(prev, line) for prev in candidates
                )
                seen.add(line)
                if is_duplicate:
                    continue
            output_lines.append(line)
        result[doc_id, text] = None if text is None else "\n".join(output_lines)
    return result


def find_pattern_secrets(text: str | None) -> list[tuple]:
    spans = [
        (secret_type, match.start(), match.end())
        for secret_type, pattern in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= MIN_SECRET_LENGTHS[secret_type]
    ]
    return sorted(spans, key=lambda span: span[1])
