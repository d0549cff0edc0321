from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playledger.llm.jobs import WORD_VOCABULARY
from playledger.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_balanced_sequences,
    pack_documents,
)
from playledger.llm.tokenizing import TextEncoder, vocabulary_path
from tests.llm.corpora import make_documents_df, unpack_token_ids

COST = AttentionCost(1.0, 0.25)


def encoder(spark) -> TextEncoder:
    return TextEncoder(spark, vocabulary_path(WORD_VOCABULARY), 2)


def brute_force_balance(lengths: list[int], capacity: int) -> list[list[int]]:
    num_sequences = -(-sum(lengths) // capacity)
    costs = [0.0] * num_sequences
    remaining = [capacity] * num_sequences
    placements = []
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    while pending:
        neg_length, item, start = pending.pop(pending.index(min(pending)))
        piece_length = min(-neg_length, max(remaining))
        best = min(
            (i for i in range(num_sequences) if remaining[i] >= piece_length),
            key=costs.__getitem__,
        )
        placements.append([item, start, piece_length, best, capacity - remaining[best]])
        costs[best], remaining[best] = (
            costs[best] + COST(piece_length),
            remaining[best] - piece_length,
        )
        if piece_length < -neg_length:
            pending.append((neg_length + piece_length, item, start + piece_length))
    return placements


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 32), max_size=40))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(lengths):
    assert pack_balanced_sequences(lengths, 32, COST).tolist() == brute_force_balance(
        lengths, 32
    )


def test_balances_costs_better_than_sequential_packing():
    lengths = np.random.default_rng(1).lognormal(5, 1, 4000).clip(1, 1500).astype(int)
    _, _, piece_lengths, sequence_ids, _ = pack_balanced_sequences(
        lengths.tolist(), 4096, COST
    ).T
    balanced_costs = np.bincount(sequence_ids, COST(piece_lengths))
    sequential_costs = np.bincount(np.cumsum(lengths) // 4096, COST(lengths))[:-1]
    assert (
        balanced_costs.max() < 0.7 * sequential_costs.max()
        and balanced_costs.std() < 0.5 * sequential_costs.std()
    )
    assert len(piece_lengths) < 1.05 * len(lengths)


def test_packs_every_token_exactly_once_without_gaps(spark, rows):
    documents = make_documents_df(spark, rows).withColumns(
        {"pool": F.lit("clash"), "offset": F.lit(None)}
    )
    pieces = pack_documents(
        documents, encoder(spark), 256, pool_bytes=150_000
    ).collect()

    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and 4 * piece.length == len(piece.ids) > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
    pool_sizes = Counter(sequence_id >> 32 for sequence_id in sequence_lengths)
    assert max(sequence_lengths.values()) == 256
    assert 256 * len(sequence_lengths) - expected.total() < 256 * len(pool_sizes)
    assert len(pool_sizes) > 2 and max(pool_sizes.values()) < 1.5 * min(
        pool_sizes.values()
    )


def test_packing_is_independent_of_partitioning(spark, rows):
    distinct_rows = list(dict.fromkeys(rows))
    first, second = (
        Counter(
            pack_documents(
                make_documents_df(spark, distinct_rows, num_partitions), encoder(spark)
            )
            .drop("ids")
            .collect()
        )
        for num_partitions in (1, 5)
    )
    assert first == second


def test_distributes_duplicate_rows_across_pools(spark):
    documents = make_documents_df(spark, [(1, "the same again")] * 3000)
    pieces = pack_documents(documents, encoder(spark), 64, pool_bytes=30_000).collect()
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 600


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces_df = spark.createDataFrame(
        [
            (0, 2, 1, 1.0, bytes([7, 0, 0, 0])),
            (0, 0, 2, 2.0, bytes([5, 0, 0, 0, 6, 0, 0, 0])),
            (1, 0, 2, 2.0, bytes([8, 0, 0, 0, 9, 0, 0, 0])),
        ],
        "sequence_id long, offset long, length long, cost double, ids binary",
    )
    sequences = (
        assemble_sequences(pieces_df, 6, pad_id=300).orderBy("sequence_id").collect()
    )
    assert [unpack_token_ids(row.ids) for row in sequences] == [
        [5, 6, 7, 300, 300, 300],
        [8, 9],
    ]
    assert [(row.lengths, row.cost) for row in sequences] == [([2, 1], 3.0), ([2], 2.0)]
