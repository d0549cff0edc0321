from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from playledger.llm.decision_lists import Condition, Rule, learn_rules
from playledger.llm.quality_rules import (
    evaluate_quality_rules,
    filter_by_rules,
    learn_quality_rules,
)
from tests.llm.brute_force import base_statistics
from tests.llm.corpora import make_documents_df, make_labelled_corpus

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_statistics_match_brute_force(spark, rows, chance):
    separators = [" ", " ", "\n", "\t", " | ", "\r\n"]
    repetitive_rows = [
        (
            count,
            "".join(
                chance.choice("ab") + chance.choice(separators) for _ in range(count)
            ),
        )
        for count in range(80)
    ]
    result = evaluate_quality_rules(
        make_documents_df(spark, rows + repetitive_rows), []
    ).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in BASE_COLUMNS)) for row in result
    ) == Counter(
        (doc_id, *base_statistics(text)) for doc_id, text in rows + repetitive_rows
    )
    assert all(row.kept != row.base_failed for row in result)


def test_recovers_conjunctive_rules_from_noisy_labels():
    rng = np.random.default_rng(3)
    features = {name: rng.random(6000) for name in ("x", "y", "z", "irrelevant")}
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    assert {
        frozenset(condition.statistic for condition in rule.conditions)
        for rule in rules
    } == {
        frozenset("xy"),
        frozenset("z"),
    }
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == true_labels)
        > 0.995
    )


def test_learns_no_rules_from_noise_or_single_class():
    rng = np.random.default_rng(4)
    features = {name: rng.random(2000) for name in "xyz"}
    for labels in (rng.random(2000) < 0.1, np.zeros(2000, bool), np.ones(2000, bool)):
        assert learn_rules(features, labels) == []
    assert learn_rules({"x": np.ones(9)}, np.arange(9) < 4) == []


def test_learned_rules_generalize_to_unlabelled_documents(spark, chance, words):
    corpus = make_labelled_corpus(chance, words, 600)
    documents = make_documents_df(spark, [row[:2] for row in corpus])
    training_labels = [(doc_id, label) for doc_id, _, label in corpus[:400]]
    edge_case_labels = [(None, 0), (1, None), (2, 0), (3, 1), (10_000, 0)]
    labels_df = spark.createDataFrame(
        training_labels + edge_case_labels, "doc_id long, quality int"
    )
    rules = learn_quality_rules(documents, labels_df, sample_size=300)
    assert rules == learn_quality_rules(
        documents.repartition(7), labels_df, sample_size=300
    )
    retained_ids = {row.doc_id for row in filter_by_rules(documents, rules).collect()}
    assert retained_ids == {doc_id for doc_id, _, label in corpus if label}


def test_reports_first_matching_rule(spark):
    long_text_rule = Rule((Condition("n_words", True, 25),))
    low_symbol_rule = Rule(
        (Condition("n_words", True, 21), Condition("symbols_per_word", False, 0.5))
    )
    rows = [(count, " ".join(map(str, range(count)))) for count in (5, 21, 22, 26)]
    result = (
        evaluate_quality_rules(
            make_documents_df(spark, rows), [long_text_rule, low_symbol_rule]
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rule, row.kept) for row in result] == [
        (None, False),
        (None, True),
        ("n_words > 21 AND symbols_per_word <= 0.5", False),
        ("n_words > 25", False),
    ]


def test_output_columns_overwrite_conflicting_input_columns(spark):
    documents = make_documents_df(spark, [(1, "short")]).withColumns(
        {"KEPT": F.lit("x"), "a.b": F.lit(1)}
    )
    (row,) = evaluate_quality_rules(documents, []).collect()
    assert (row["kept"], row["a.b"], "KEPT" in row) == (False, 1, False)
