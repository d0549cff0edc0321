"""Pack tokenized documents into training sequences of equal length and similar cost.

With attention masked at document boundaries, a piece of n tokens costs n for the dense layers plus
a multiple of n^2 for attention. Sequences of equal length can therefore vary widely in cost, and a
training step is bottlenecked by its most expensive sequence.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.batches import Batches, Columns, map_batches
from playledger.llm.documents import select_id_and_text
from playledger.llm.ragged import Ragged, lengths_to_offsets, spans
from playledger.llm.slicing import bounded_slices, iter_groups
from playledger.llm.tokenizing import ID_TYPE, TextEncoder
from playledger.runtime import get_max_partitions

_SEGMENT_SCHEMA = (
    "doc_id long, identity long, copy long, start long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Estimated training cost of a piece of n tokens: ``linear * n + quadratic * n^2``."""

    linear: float
    quadratic: float

    @classmethod
    def of_transformer(cls, hidden_size: int) -> "AttentionCost":
        """Model a layer of hidden size h: about 24 n h^2 dense and 4 n^2 h attention FLOPs."""
        return cls(1.0, 1 / (6 * hidden_size))

    def __call__(self, n_tokens):
        return self.linear * n_tokens + self.quadratic * n_tokens * n_tokens


DEFAULT_COST = AttentionCost.of_transformer(2048)


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 4096,
    cost_model: AttentionCost = DEFAULT_COST,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack all tokens into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece holds ``length`` packed ``ids`` from position ``start`` of a document with
    ``doc_tokens`` tokens. It is placed at ``offset`` in sequence ``sequence_id`` and has an
    estimated ``cost``. A null or empty text yields only the EOS token. Duplicate rows are all packed.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which
    ``pack_balanced_sequences`` packs independently. Long documents and duplicate rows are spread
    across all pools. Each pool wastes less than one sequence of capacity. Sequence ids are unique,
    with the pool id in their upper 32 bits.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = select_id_and_text(documents)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    n_pools = math.ceil(total_bytes / pool_bytes)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        """Tokenize documents and split them into segments that fit in a sequence."""
        hash_counts: Counter[int] = Counter()
        for batch in bounded_slices(batches):
            copy_idx = []
            for doc_hash in batch["identity"].to_pylist():
                copy_idx.append(hash_counts[doc_hash])
                hash_counts[doc_hash] += 1
            tokens = encoder.encode(batch["text"])
            n_segments = -(-tokens.lengths // capacity)
            row_idx = np.repeat(np.arange(len(tokens)), n_segments)
            starts = spans(np.zeros_like(n_segments), n_segments) * capacity
            bounds = np.append(tokens.offsets[row_idx] + starts, tokens.offsets[-1])
            yield {
                "doc_id": batch["doc_id"].take(row_idx),
                "identity": batch["identity"].take(row_idx),
                "copy": np.array(copy_idx)[row_idx],
                "start": starts,
                "doc_tokens": tokens.lengths[row_idx],
                "ids": Ragged(tokens.values, bounds).to_binary(),
            }

    def pack_pools(batches: Batches) -> Iterator[Columns]:
        for (pool_id,), slices in iter_groups(batches, ["pool"]):
            yield _pack_pool(pool_id, pa.concat_batches(slices), capacity, cost_model)

    segment_keys = ["identity", "copy", "start"]
    hashed_texts = texts.withColumn("identity", F.xxhash64("doc_id", "text"))
    pooled_segments = (
        map_batches(hashed_texts, tokenize_and_split, _SEGMENT_SCHEMA)
        .withColumn("pool", F.pmod(F.xxhash64(*segment_keys), F.lit(n_pools)))
        .repartitionById(
            min(n_pools, get_max_partitions(texts.sparkSession)),
            F.col("pool").cast("int"),
        )
        .sortWithinPartitions("pool", *segment_keys)
    )
    return map_batches(pooled_segments, pack_pools, _PIECE_SCHEMA)


def pack_balanced_sequences(
    lengths: list[int], capacity: int, cost_model: AttentionCost
) -> np.ndarray:
    """Pack items into the fewest sequences, returning (item, start, length, sequence, offset) rows.

    Items are processed longest first, and each is assigned to the lowest-cost sequence with enough
    space. An item is split only if it fits nowhere: it fills the sequence with the most free space,
    and the remainder is requeued. Ties go to the earlier item and the earlier sequence.
    """
    n_sequences = -(-sum(lengths) // capacity)
    pending = [(-length, item_idx, 0) for item_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    # A sequence too full for the current item moves to space_heap until items are short enough.
    cost_heap = [(0.0, seq_idx, capacity) for seq_idx in range(n_sequences)]
    space_heap: list[tuple[int, float, int]] = []
    placements = []
    while pending:
        neg_length, item_idx, start = heapq.heappop(pending)
        length = -neg_length
        while cost_heap and cost_heap[0][2] < length:
            seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-free_space, seq_cost, seq_idx))
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_free_space, seq_cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, -neg_free_space))
        seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
        piece_length = min(length, free_space)
        placements.append(
            (item_idx, start, piece_length, seq_idx, capacity - free_space)
        )
        if piece_length < free_space:
            heapq.heappush(
                cost_heap,
                (
                    seq_cost + cost_model(piece_length),
                    seq_idx,
                    free_space - piece_length,
                ),
            )
        if piece_length < length:
            heapq.heappush(
                pending, (piece_length - length, item_idx, start + piece_length)
            )
    return np.array(placements, np.int64).reshape(-1, 5)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its packed ``ids``, piece ``lengths`` and total ``cost``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    unpadded_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    ids = F.rpad(unpadded_ids, (padded_length * 4).cast("int"), padding)
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select(
        "sequence_id", "n_tokens", lengths, "cost", ids.alias("ids")
    )


def _pack_pool(
    pool_id: int, segments: pa.RecordBatch, capacity: int, cost_model: AttentionCost
) -> Columns:
    tokens = Ragged.from_bytes(segments["ids"], ID_TYPE)
    placements = pack_balanced_sequences(tokens.lengths.tolist(), capacity, cost_model)
    # Sort by item and start so the pieces cover the pool's token ids contiguously.
    item_idx, start, length, seq_idx, offset = placements[
        np.lexsort((placements[:, 1], placements[:, 0]))
    ].T
    return {
        "doc_id": segments["doc_id"].take(item_idx),
        "start": segments["start"].to_numpy()[item_idx] + start,
        "length": length,
        "doc_tokens": segments["doc_tokens"].to_numpy()[item_idx],
        "sequence_id": (pool_id << 32) + seq_idx,
        "offset": offset,
        "cost": cost_model(length),
        "ids": Ragged(tokens.values, lengths_to_offsets(length)).to_binary(),
    }
