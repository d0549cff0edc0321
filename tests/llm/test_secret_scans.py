"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playledger.llm.markov import (
    NUM_STATES,
    RandomnessModel,
    generate_training_samples,
    train_randomness_model,
)
from playledger.llm.secret_scans import redact_secrets, scan_secrets
from tests.llm.brute_force import find_pattern_secrets
from tests.llm.corpora import (
    make_documents_df,
    random_words,
    random_string,
    random_prose,
)

FRAGMENTS = [
    *("token", "PassWord", "api_key", "APIKEY", "secret", "ſecret", "AKIA", "AKIA"),
    *("=", ":", " = ", '"', "'", " ", "\n", "🙂", "é", "\ufeff"),
    *("abc", "0123456789ab", "deadbeefcafe", "QWERTY12", "x/y+z."),
]

BENIGN_IDENTIFIERS = [
    "getElementsByClassName",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_RETRY_INTERVAL_SECONDS",
    "internationalization",
    "calculate_moving_average",
    "usr/local/share/applications",
    "quarterly-report-2021-03-15",
    "ConcurrentModificationException",
]


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    rng = random.Random(1)
    words = random_words(rng)
    documents = make_documents_df(
        spark, [(doc_id, random_prose(rng, words, 200)) for doc_id in range(100)]
    )
    return train_randomness_model(generate_training_samples(documents))


@pytest.fixture
def leaky(rows, chance) -> list[tuple]:
    texts = [
        "".join(chance.choices(FRAGMENTS, k=chance.randint(1, 40))) for _ in range(1500)
    ]
    texts += [
        "token=token: abcdefg",
        " é ".join(["password: hunter22"] * 5000),
        "f" * 50_000,
    ]
    return [*rows, *enumerate(texts, 2000)]


def test_pattern_spans_match_brute_force(spark, model, leaky):
    scanned = scan_secrets(
        make_documents_df(spark, leaky).withColumn("secrets", F.lit(1)), model
    ).collect()
    assert len(scanned) == len(leaky)
    for row in scanned:
        pattern_spans = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert pattern_spans == find_pattern_secrets(row.text)


def test_log_likelihood_ratio_matches_markov_transition_counts(spark):
    samples = [("ab", False), ("ab", False), ("ba", True), (None, True), ("zz", None)]
    samples_df = spark.createDataFrame(samples, "sample string, random boolean")
    fitted_model = train_randomness_model(samples_df, smoothing=0)
    prior = NUM_STATES / 2
    benign_likelihood = (2.5 / (2 + prior)) ** 2
    random_likelihood = 0.5 / (1 + prior) * 0.5 / prior
    ratio = (
        spark.range(1).select(fitted_model.log_likelihood_ratio(F.lit("ab"))).first()[0]
    )
    assert ratio == pytest.approx(
        math.log2(random_likelihood / benign_likelihood), abs=0.002
    )


def test_flags_unseen_keys_but_not_benign_identifiers(spark, model, chance):
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.digits + "ABCDEF",
    ]
    keys = [
        random_string(chance, chance.randint(24, 48), alphabet)
        for alphabet in alphabets * 100
    ]
    rows = [*enumerate(f"see {token} there" for token in keys + BENIGN_IDENTIFIERS)]
    flagged = {
        row.text[span.start : span.end]
        for row in scan_secrets(make_documents_df(spark, rows), model).collect()
        for span in row.secrets
    }
    assert flagged <= set(keys) and len(flagged) >= 0.99 * len(keys)


def test_redaction_replaces_exactly_the_detected_spans(spark, model, leaky):
    documents = make_documents_df(spark, leaky).withColumn("n_chars", F.lit(0))
    expected = Counter()
    for row in scan_secrets(documents, model).collect():
        characters = list(row.text or "")
        for span in row.secrets:
            characters[span.start : span.end] = "\x01" * (span.end - span.start)
        text = row.text and re.sub("\x01+", "[SECRET]", "".join(characters))
        expected[row.doc_id, text, None if text is None else len(text)] += 1
    assert Counter(map(tuple, redact_secrets(documents, model).collect())) == expected


def test_long_text_yields_two_samples_per_distinct_word_triple(spark, chance):
    words = [random_string(chance, 3, string.ascii_lowercase) for _ in range(150_000)]
    triples = set(zip(words[::3], words[1::3], words[2::3]))
    samples_df = generate_training_samples(
        make_documents_df(spark, [(1, " ".join(words * 2))])
    )
    baseline_df = generate_training_samples(make_documents_df(spark, [(1, "")]))
    assert samples_df.count() - baseline_df.count() == 2 * len(triples)
