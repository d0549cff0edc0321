"""Document quality filtering with two fixed rules followed by a decision list learned from labels.

Statistics and rules are row-level column expressions, so applying them requires no shuffle and no
Python on the executors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.decision_lists import Rule, first_match, learn_rules
from playledger.llm.documents import labelled_sample, text_or_empty, with_struct_fields
from playledger.llm.expressions import (
    has_word,
    let,
    split_into_lines,
    total,
    split_into_words,
)

# Fixed rule thresholds: minimum word count, and maximum percentage of words in repeated windows.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Window size, in words, for measuring repetition. Must be a power of two.
WINDOW_WORDS = 8

# Character classes to count.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_exclamations": r"[!?]",
}

# Features available to learned rules besides ``n_words``, as (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_size: int = 20_000,
) -> list[Rule]:
    """Learn rules that reject documents labelled 0 among those that pass the fixed rules.

    Rules are fitted on the statistics of at most ``sample_size`` labelled documents. If there are
    too few labels to support a rule, the list is empty and only the fixed rules apply.
    """
    sample = labelled_sample(documents, labels, label_col, sample_size)
    with_counts = sample.withColumn(
        "counts", F.explode(F.array(text_statistics(F.col("text"))))
    )
    features = _features(F.col("counts"))
    examples = with_counts.where(~_fails_fixed_rules(F.col("counts"))).select(
        F.xxhash64("doc_id"), "label", *features.values()
    )
    rows = [row[1:] for row in sorted(examples.collect())]
    targets, *columns = np.array(rows, float).reshape(-1, len(features) + 1).T
    return learn_rules(dict(zip(features, columns)), targets == 0)


def evaluate_quality_rules(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the ``text_statistics`` counts and the rule results to every row.

    ``base_failed`` is true if a fixed rule rejects the row, as it does for null and empty texts.
    Otherwise ``rule`` is the first learned rule that rejects it, if any. ``kept`` is true for all
    remaining rows.
    """
    return with_struct_fields(documents, _evaluate_rules(rules))


def filter_by_rules(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the rows that pass all rules, unchanged. Duplicates are kept or dropped together."""
    return documents.where(_evaluate_rules(rules)["kept"])


def text_statistics(text: Column) -> Column:
    """Compute a struct of counts over an entire non-null text.

    * ``n_words`` and ``word_chars``: count and total length of words, split on ASCII whitespace.
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    * ``n_repeat_words``: words in windows that occur more than once, first occurrence included.
    * ``n_doubled_words``: words equal to the previous word.
    * One count for each of ``CHARACTER_CLASSES``.
    """

    def count(words: Column, lines: Column) -> Column:
        counts = _counts(text, words, lines)
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank = F.filter(split_into_lines(text), has_word)
    return let(
        split_into_words(text),
        lambda words: let(nonblank, lambda lines: count(words, lines)),
    )


def _counts(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _words_in_repeated_windows),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        **{
            name: F.regexp_count(text, F.lit(regex))
            for name, regex in CHARACTER_CLASSES.items()
        },
    }


def _window_hashes(windows: Column, width: int = 1) -> Column:
    """Compute a 64-bit hash of every full window by recursively combining half-width windows."""

    def combine_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - width, F.lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, width + 1, count)
        return F.zip_with(left, right, lambda first, second: F.xxhash64(first, second))

    return (
        windows
        if width == WINDOW_WORDS
        else _window_hashes(let(windows, combine_halves), 2 * width)
    )


def _words_in_repeated_windows(hashes: Column) -> Column:
    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(F.get(windows, i + step)["hash"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next_window(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))

        return total(F.transform(starts, count_until_next_window))

    indexed = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    n_repeat_words = let(
        let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), n_repeat_words
    ).otherwise(0)


def _features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": counts["n_words"]}


def _fails_fixed_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _evaluate_rules(rules: list[Rule]) -> Column:
    def apply_rules(counts: Column) -> Column:
        failed = _fails_fixed_rules(counts)
        rule = F.when(~failed, first_match(rules, _features(counts)))
        result = counts.withField("base_failed", failed).withField("rule", rule)
        return result.withField("kept", ~failed & rule.isNull())

    return let(text_statistics(text_or_empty()), apply_rules)
