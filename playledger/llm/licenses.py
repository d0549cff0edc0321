"""Licence detection using the Dice coefficient between passage and template word bigrams.

Templates are embedded in the query as literals, so a scan is a single pass with no shuffle or
Python UDFs.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.constants import typed_literal
from playledger.llm.documents import text_or_empty, with_struct_fields
from playledger.llm.expressions import index_range, let, prefix_scan
from playledger.llm.license_templates import COMMON_TEMPLATES, Template

# Spelling variants and their canonical forms, applied after lower-casing.
SPELLING_REPLACEMENTS = {"licence": "license", "https": "http", "&": " and "}

# Patterns that split a text into passages, which are matched in addition to the full text.
PASSAGE_SEPARATORS = {
    "paragraph": r"\n[^\p{L}\p{N}\n]*\n",
    "line": r"\n",
    "sentence": r"(?<=[.!?])\s+",
    "sentence within a line": r"(?<=[.!?])\s+|\n",
}

_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each row's template ``matches``, best first, and their sorted, distinct ``licenses``.

    The passages compared are the full text, its paragraphs, lines and sentences, and runs of lines
    that use the template vocabulary. These runs detect multi-paragraph licences and headers that
    are directly adjacent to code.

    Each passage is matched to its most similar template if their Dice coefficient is at least
    ``threshold``. Ties are broken alphabetically by licence. A match holds the ``license``, the
    ``dice`` score and the passage's ``start`` and ``end`` offsets in code points. Case, punctuation
    and line wrapping are ignored. Null or empty texts and templates of fewer than two words never
    match. Rows are scanned independently, including duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    # A Dice coefficient of t implies an overlap of at least t / (2 - t) of either set.
    min_overlap = Fraction(str(threshold)) / (2 - Fraction(str(threshold)))
    template_rows = _template_bigrams(documents.sparkSession, templates)
    prefilter_bigrams = sorted(
        {
            bigram
            for row in template_rows
            for bigram in _select_prefilter_bigrams(row["bigrams"], min_overlap)
        }
    )
    bigrams = {bigram for row in template_rows for bigram in row["bigrams"]}
    vocabulary = sorted(bigrams.union(*map(str.split, bigrams)))

    def is_candidate(text: Column) -> Column:
        return let(
            normalize_words(text),
            lambda words: _has_any_bigram(words, prefilter_bigrams),
        )

    def match_passage(passage: Column) -> Column:
        best_match = _best_template_match(
            bigram_set(passage["text"]),
            typed_literal(template_rows, _TEMPLATES_TYPE),
            min_overlap,
        )
        return let(
            best_match,
            lambda best: F.when(best["dice"] >= threshold, _with_span(best, passage)),
        )

    def build_result(ranked_matches: Column) -> Column:
        return F.struct(
            F.sort_array(F.array_distinct(ranked_matches["license"])).alias("licenses"),
            F.transform(ranked_matches, lambda match: match.dropFields("order")).alias(
                "matches"
            ),
        )

    candidates = F.filter(
        _split_passages(text_or_empty(), vocabulary),
        lambda passage: is_candidate(passage["text"]),
    )
    passage_matches = F.transform(candidates, match_passage)
    matches = F.sort_array(F.filter(passage_matches, lambda match: match.isNotNull()))
    ranked_matches = F.when(is_candidate(text_or_empty()), matches).otherwise(F.array())
    return with_struct_fields(documents, let(ranked_matches, build_result))


def normalize_words(text: Column) -> Column:
    """Split text into lower-case alphanumeric words with canonical spelling."""
    text = F.lower(text)
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def bigram_set(text: Column) -> Column:
    """Return the distinct word bigrams of the normalised text."""
    return F.array_distinct(let(normalize_words(text), _bigrams))


def _bigrams(words: Column) -> Column:
    return F.transform(index_range(F.size(words) - 1), lambda i: _bigram(words, i))


def _bigram(words: Column, index: Column) -> Column:
    return F.concat(F.get(words, index), F.lit(" "), F.get(words, index + 1))


def _template_bigrams(spark: SparkSession, templates: Sequence[Template]) -> list[dict]:
    """Compute template bigrams in Spark so they are normalised exactly as documents are."""
    templates_literal = typed_literal(
        [*map(vars, templates)], "array<struct<license: string, text: string>>"
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(templates_literal))
    bigrams_df = templates_df.select(
        "license", bigram_set(F.col("text")).alias("bigrams")
    )
    return [row.asDict() for row in bigrams_df.collect() if row.bigrams]


def _select_prefilter_bigrams(bigrams: list[str], min_overlap: Fraction) -> list[str]:
    """Select enough template bigrams that every match must contain at least one (prefix filtering).

    Longer bigrams are preferred because they tend to be rarer.
    """
    max_missing = len(bigrams) - math.ceil(min_overlap * len(bigrams))
    return sorted(bigrams, key=len, reverse=True)[: max_missing + 1]


def _has_any_bigram(words: Column, bigrams: list[str]) -> Column:
    first_words = sorted({bigram.split()[0] for bigram in bigrams})
    matches = F.filter(
        words, lambda word, i: word.isin(first_words) & _bigram(words, i).isin(bigrams)
    )
    return F.size(matches) > 0


def _passage_struct(start: Column, text: Column) -> Column:
    return F.struct(start.alias("start"), text.alias("text"))


def _split_passages(text: Column, vocabulary: list[str]) -> Column:
    """Split text into passages at every granularity, then trim and deduplicate them."""

    def trim_passage(passage: Column) -> Column:
        trim_chars = F.lit(" \r\n")
        indent = F.length(passage["text"]) - F.length(
            F.ltrim(passage["text"], trim_chars)
        )
        return _passage_struct(
            passage["start"] + indent, F.btrim(passage["text"], trim_chars)
        )

    def dedupe_sorted(passages: Column) -> Column:
        return F.filter(
            passages, lambda passage, i: ~passage.eqNullSafe(F.get(passages, i - 1))
        )

    passage_arrays = [
        F.array(_passage_struct(F.lit(0), text)),
        *(_parts(text, separator) for separator in PASSAGE_SEPARATORS.values()),
        let(
            _parts(text, PASSAGE_SEPARATORS["line"]),
            lambda lines: _known_vocabulary_passages(lines, vocabulary),
        ),
    ]
    return let(
        F.sort_array(F.transform(F.concat(*passage_arrays), trim_passage)),
        dedupe_sorted,
    )


def _parts(text: Column, separator: str) -> Column:
    """Split text into passages, with offsets from a running sum of part and separator lengths."""

    def add_offsets(parts: Column) -> Column:
        separators = F.array_prepend(
            F.regexp_extract_all(text, F.lit(separator), 0), ""
        )
        end_offsets = prefix_scan(
            F.zip_with(
                separators, parts, lambda sep, part: F.length(sep) + F.length(part)
            ),
            add,
        )
        return F.zip_with(
            parts,
            end_offsets,
            lambda part, end: _passage_struct(end - F.length(part), part),
        )

    return let(F.split(text, separator, -1), add_offsets)


def _known_vocabulary_passages(lines: Column, vocabulary: list[str]) -> Column:
    """Merge consecutive lines into passages, splitting at out-of-vocabulary (OOV) lines.

    A line is OOV if most of its bigrams, or its only word, are missing from ``vocabulary``.
    """

    def is_oov(words: Column) -> Column:
        terms = F.when(F.size(words) > 1, _bigrams(words)).otherwise(words)
        num_known = F.size(F.filter(terms, lambda term: term.isin(vocabulary)))
        return 2 * num_known < F.size(terms)

    def split_at(boundaries: Column) -> Column:
        def build_passage(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(boundaries, index - 1) + 1, F.lit(0))
            line_texts = F.transform(
                index_range(end - start), lambda i: F.get(lines, start + i)["text"]
            )
            passage = _passage_struct(
                F.get(lines, start)["start"], F.array_join(line_texts, "\n")
            )
            return F.when(start < end, passage)

        return F.array_compact(F.transform(boundaries, build_passage))

    line_numbers = index_range(F.size(lines))
    oov_line_numbers = F.filter(
        line_numbers, lambda i: let(normalize_words(F.get(lines, i)["text"]), is_oov)
    )
    return let(F.array_append(oov_line_numbers, F.size(lines)), split_at)


def _best_template_match(
    bigrams: Column, templates: Column, min_overlap: Fraction
) -> Column:
    """Return the highest-scoring template that passes the size filter, or null if none does."""

    def find_best_match(passage_bigrams: Column) -> Column:
        def passes_size_filter(template: Column) -> Column:
            sizes = F.size(passage_bigrams).cast("long"), F.size(template["bigrams"])
            smaller = F.least(*sizes)
            larger = F.greatest(*sizes)
            return smaller * min_overlap.denominator >= larger * min_overlap.numerator

        def score_template(template: Column) -> Column:
            num_shared = F.size(F.array_intersect(passage_bigrams, template["bigrams"]))
            return let(
                2
                * num_shared
                / (F.size(passage_bigrams) + F.size(template["bigrams"])),
                lambda dice: F.struct(
                    (-dice).alias("order"),
                    template["license"].alias("license"),
                    dice.alias("dice"),
                ),
            )

        return F.array_min(
            F.transform(F.filter(templates, passes_size_filter), score_template)
        )

    return let(bigrams, find_best_match)


def _with_span(match: Column, passage: Column) -> Column:
    end = passage["start"] + F.length(passage["text"])
    return match.withField("start", passage["start"]).withField("end", end)
