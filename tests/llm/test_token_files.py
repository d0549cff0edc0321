import heapq
import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from playledger.llm import tokenizing
from playledger.llm.huffman import CanonicalCode, limited_code_lengths
from playledger.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from playledger.llm.token_files import (
    read_token_files,
    read_token_span,
    write_token_files,
)
from playledger.llm.tokenizing import TextEncoder, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, unpack_token_ids
from tests.support import get_physical_plan

FRAGMENTS = [
    *"ab'sA1.,<é  \t\n\r\x0b\x1c\u0085\u00a0\u0301\u1680\u2003\u3000日🙂Σ",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_matches_reference_tokenizer(spark, path: str, texts: list[str]) -> None:
    tokenizer = Tokenizer.from_file(path)
    encoded = TextEncoder(spark, path, 2).encode(pa.array(texts))
    for index, text in enumerate(texts):
        assert encoded[index].tolist() == reference_token_ids(tokenizer, text), repr(
            text
        )


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(spark, chance, vocabulary):
    random_texts = [
        "".join(chance.choices(FRAGMENTS, k=chance.randint(0, 14)))
        for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer(
        spark, vocabulary_path(vocabulary), [*EDGE_CASE_TEXTS[1:], *random_texts]
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    assert_matches_reference_tokenizer(
        spark, str(tmp_path / "prefixing.json"), EDGE_CASE_TEXTS[1:]
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_limit(counts, limit):
    lengths = limited_code_lengths(np.array(counts), limit)
    candidates = itertools.product(range(1, limit + 1), repeat=len(counts))
    optimal_bits = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    assert lengths.max() <= limit and (2.0**-lengths).sum() == 1
    assert lengths @ counts == optimal_bits


def test_non_binding_limit_matches_huffman_cost(chance):
    counts = [chance.randint(1, 5000) for _ in range(700)]
    weights, total_bits = sorted(counts), 0
    while len(weights) > 1:
        merged = heapq.heappop(weights) + heapq.heappop(weights)
        heapq.heappush(weights, merged)
        total_bits += merged
    assert limited_code_lengths(np.array(counts), 24) @ counts == total_bits


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError, match="cannot code"):
        limited_code_lengths(np.ones(9, int), 3)


def test_canonical_codes_are_ordered_by_length_then_id():
    code = CanonicalCode(np.array([9, 4, 7, 5]), np.array([3, 2, 3, 1]))
    stream, checkpoints = code.encode(np.array([5, 4, 7, 9, 5]), 2)
    assert stream == bytes([0b0_10_110_11, 0b1_0_000000])
    assert checkpoints.tolist() == [0, 3, 9]


@pytest.mark.parametrize(
    "symbols, limit", [(1, 1), (2, 1), (40, 6), (3000, 12), (60, 24)]
)
def test_blocks_decode_independently(symbols, limit):
    rng = np.random.default_rng(symbols)
    counts = 2 ** rng.integers(0, 40, symbols)
    code = CanonicalCode(np.arange(symbols) * 3, limited_code_lengths(counts, limit))
    ids = rng.integers(0, symbols, 1003) * 3
    stream, checkpoints = code.encode(ids, 50)
    assert code.decode(stream, checkpoints, 50)[:1003].tolist() == ids.tolist()
    assert code.decode(stream, checkpoints[[7]], 50).tolist() == ids[350:400].tolist()


def test_token_files_round_trip_all_rows_in_order(spark, rows, tmp_path):
    tokenizer_path = vocabulary_path(BYTE_VOCABULARY)
    path = str(tmp_path / "tokens")
    documents = make_documents_df(spark, rows).withColumns(
        {"key": F.lit(1), "start": F.lit("clash")}
    )
    write_token_files(
        documents, path, TextEncoder(spark, tokenizer_path, 2), max_code_bits=12
    )

    result = read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter(
        (doc_id, tuple(reference_token_ids(tokenizer, text))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(unpack_token_ids(row.ids))) for row in result)
        == expected
    )
    doc_ids = [row.doc_id for row in result]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    stream = [token for row in result for token in unpack_token_ids(row.ids)]
    end_offsets = [*(row.start for row in result[1:]), len(stream)]
    assert (
        result[0].start == 0
        and [row.start + row.n_tokens for row in result] == end_offsets
    )

    codebook = spark.read.parquet(f"{path}/code").collect()
    assert {row.id: row["count"] for row in codebook} == Counter(stream)
    assert max(row.length for row in codebook) == 12
    for start, end in (
        (777, 20_001),
        (0, len(stream) + 9),
        (len(stream) - 1, len(stream)),
        (5, 5),
    ):
        span_rows = read_token_span(spark, path, start, end).orderBy("start").collect()
        assert [
            token for chunk in span_rows for token in unpack_token_ids(chunk.ids)
        ] == stream[start:end]
    assert "LessThanOrEqual(part,0)" in get_physical_plan(
        read_token_span(spark, path, 0, 1)
    )


def test_distributes_duplicate_rows_across_partitions(spark, tmp_path):
    path = str(tmp_path / "tokens")
    encoder = TextEncoder(spark, vocabulary_path(BYTE_VOCABULARY), 2)
    write_token_files(make_documents_df(spark, [(1, "again")] * 2000, 8), path, encoder)
    assert spark.read.parquet(f"{path}/parts").count() > 3
    assert sorted(row.start for row in read_token_files(spark, path).collect()) == [
        *range(0, 4000, 2)
    ]


def test_word_cache_eviction_does_not_change_ids(spark, rows, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 300)
    path = vocabulary_path(BYTE_VOCABULARY)
    encoder = TextEncoder(spark, path, 2)
    tokenizer = Tokenizer.from_file(path)
    for _, text in rows:
        assert encoder.encode(pa.array([text or ""]))[
            0
        ].tolist() == reference_token_ids(tokenizer, text)
