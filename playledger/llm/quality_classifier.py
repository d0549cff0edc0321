"""Document quality scoring using attention over all of a document's passages."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.batches import Batches, Columns, map_batches
from playledger.functions.constants import typed_literal
from playledger.llm.attention import AttentionModel, TrainingConfig
from playledger.llm.documents import select_id_and_text, labelled_sample
from playledger.llm.passages import NUM_FEATURES, extract_passage_features
from playledger.llm.ragged import Ragged
from playledger.llm.slicing import bounded_slices
from playledger.runtime import materialize

# Feature extraction allocates several numbers per byte of text.
_SLICE_BYTES = 1 << 20


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_size: int = 8000,
    sample_passages: int = 200_000,
    config: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Fit the classifier on document-level labels of 0 or 1.

    Samples at most ``sample_size`` labelled documents, skipping any that would push the total over
    ``sample_passages`` passages. Passage features are extracted on the executors, so the text is
    never collected. Without labels, every score is 0.5.
    """

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch in bounded_slices(batches, limit=_SLICE_BYTES):
            bags = extract_passage_features(batch["text"])
            packed = Ragged(
                bags.values.astype("<f2").ravel(), bags.offsets * NUM_FEATURES
            )
            yield {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "n_passages": bags.lengths,
                "figures": packed.to_binary(),
            }

    sample = labelled_sample(documents, labels, label_col, sample_size)
    schema = "doc_id long, label int, n_passages long, figures binary"
    examples = materialize(map_batches(sample, extract_features, schema))
    passage_budget, excluded_ids = sample_passages, []
    sizes = examples.select(F.xxhash64("doc_id"), "doc_id", "n_passages").collect()
    for _, doc_id, n_passages in sorted(sizes):
        if n_passages <= passage_budget:
            passage_budget -= n_passages
        else:
            excluded_ids.append(doc_id)
    selected = examples.where(
        ~F.array_contains(typed_literal(excluded_ids, "array<long>"), F.col("doc_id"))
    )
    table = selected.toArrow().sort_by("doc_id")
    packed = Ragged.from_bytes(table["figures"].combine_chunks(), "<f2")
    bags = Ragged(
        packed.values.reshape(-1, NUM_FEATURES), packed.offsets // NUM_FEATURES
    )
    return AttentionModel.fit(bags, table["label"].to_numpy(), config)


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 and per-passage ``attention`` weights.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text
    is scored as one empty passage. Requires no shuffle.
    """

    def score(batches: Batches) -> Iterator[Columns]:
        for batch in bounded_slices(batches, limit=_SLICE_BYTES):
            scores, attention = model.predict(extract_passage_features(batch["text"]))
            yield {
                "doc_id": batch["doc_id"],
                # Round because the last digits of a matrix product vary with the batch shape.
                "score": scores.round(9),
                "attention": pa.ListArray.from_arrays(
                    attention.offsets, attention.values
                ),
            }

    schema = "doc_id long, score double, attention array<double>"
    return map_batches(select_id_and_text(documents), score, schema)
