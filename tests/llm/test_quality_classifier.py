import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playledger.llm.attention import AttentionModel, TrainingConfig
from playledger.llm.passages import NUM_FEATURES, extract_passage_features
from playledger.llm.quality_classifier import score_quality, train_quality_classifier
from playledger.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labelled_corpus,
    random_prose,
    corrupt_text,
)


def make_labels_df(spark, corpus: list[tuple]):
    return spark.createDataFrame(
        [(row[0], row[2]) for row in corpus], "doc_id long, quality int"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Ragged(rng.normal(size=(12, 5)), lengths_to_offsets([3, 1, 6, 2]))
    labels = np.array([1, 0, 0, 1])
    model = AttentionModel.fit(
        bags, labels, TrainingConfig(encoding_size=4, attention_size=3, steps=20)
    )

    def compute_loss() -> float:
        scores, _ = model.predict(bags)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.parameters[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_training_respects_vector_budget_with_large_bag(monkeypatch):
    original_gradients = AttentionModel.gradients
    vectors_per_step = []

    def gradients_spy(model: AttentionModel, bags: Ragged, labels: np.ndarray) -> dict:
        vectors_per_step.append(len(bags.values))
        return original_gradients(model, bags, labels)

    monkeypatch.setattr(AttentionModel, "gradients", gradients_spy)
    lengths = [4990, 4, 3, 3]
    labels = np.array([1, 0, 1, 0])
    bags = Ragged(
        np.repeat(np.eye(2)[labels], lengths, axis=0), lengths_to_offsets(lengths)
    )
    model = AttentionModel.fit(bags, labels, TrainingConfig(vector_budget=200_000))
    assert vectors_per_step == [5000] * 40
    assert np.array_equal(model.predict(bags)[0] >= 0.5, labels)


def test_passage_features_cover_text_and_are_independent_of_batching(chance, words):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(random_prose(chance, words, count) for count in (32, 33, 1000)),
    ]
    batch_features = extract_passage_features(pa.array(texts))
    assert batch_features.lengths[[0, -3, -2, -1]].tolist() == [1, 1, 2, 32]
    assert (
        batch_features.values.shape[1] == NUM_FEATURES
        and np.isfinite(batch_features.values).all()
    )
    for index, text in enumerate(texts):
        assert np.array_equal(
            extract_passage_features(pa.array([text])).values, batch_features[index]
        )


def test_attention_identifies_corrupted_passage(spark, chance, words):
    def make_document(doc_id: int) -> tuple:
        passages = [random_prose(chance, words, 32) for _ in range(12)]
        if doc_id % 2 == 0:
            passages[doc_id % 11] = " ".join(
                corrupt_text(chance, passages[0]).split()[:32]
            )
        return doc_id, " ".join(passages), doc_id % 2

    corpus = [make_document(doc_id) for doc_id in range(900)]
    documents = make_documents_df(spark, [row[:2] for row in corpus])
    model = train_quality_classifier(documents, make_labels_df(spark, corpus[:700]))
    holdout_rows = score_quality(documents.where("doc_id >= 700"), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in holdout_rows]) >= 0.97
    )
    corrupted_rows = [row for row in holdout_rows if row.doc_id % 2 == 0]
    assert (
        np.mean([np.argmax(row.attention) == row.doc_id % 11 for row in corrupted_rows])
        >= 0.9
    )


def test_scores_every_row_using_only_its_text(spark, rows, chance, words):
    corpus = make_labelled_corpus(chance, words, 200)
    training_df = make_documents_df(spark, [row[:2] for row in corpus] * 2)
    model = train_quality_classifier(
        training_df, make_labels_df(spark, corpus), sample_passages=600
    )
    equivalent_rows = [
        (5000, "the same text"),
        (5001, "the same text"),
        (5002, None),
        (5003, ""),
    ]
    documents = make_documents_df(spark, rows + equivalent_rows).withColumn(
        "score", F.lit("clash")
    )
    scored = score_quality(documents, model).collect()
    assert len(scored) == len(rows) + 4
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert scores[5000] == scores[5001] and scores[5002] == scores[5003]


def test_scores_are_neutral_without_labels(spark):
    documents = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_classifier(documents, make_labels_df(spark, [(1, "", None)]))
    assert [row.score for row in score_quality(documents, model).collect()] == [
        0.5,
        0.5,
    ]
