from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playledger.llm import pieces
from playledger.llm.jobs import PIECE_MODEL
from playledger.llm.piece_model import PieceModel
from playledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from playledger.llm.ragged import Ragged
from playledger.llm.tokenizing import ID_TYPE, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_string,
    unpack_token_ids,
)

FRAGMENTS = [*"aaeinst  ==--..\t\n\r▁é\u0301日本🙂ᚠ1\x00", "the", "ing", "    ", "<s>"]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))


@pytest.fixture
def codec() -> PieceCodec:
    return PieceCodec(PieceModel.parse(Path(vocabulary_path(PIECE_MODEL)).read_bytes()))


@pytest.mark.parametrize("stretch", [5, pieces.STRETCH, 10_000])
def test_encoding_matches_sentencepiece(library, codec, chance, monkeypatch, stretch):
    monkeypatch.setattr(pieces, "STRETCH", stretch)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(
            "".join(chance.choices(FRAGMENTS, k=chance.randint(0, 25)))
            for _ in range(4000)
        ),
        *(character * count for character in " a=" for count in range(70)),
        *(library.id_to_piece(token_id) for token_id in range(0, 32_000, 7)),
    ]
    encoded = codec.encode(pa.array(texts))
    assert [encoded[index].tolist() for index in range(len(texts))] == library.encode(
        texts
    )


def test_encoding_very_long_words_matches_sentencepiece(library, codec, chance):
    texts = ["a" * 200_000, " " * 100_000, random_string(chance, 100_000)]
    encoded = codec.encode(pa.array(texts))
    assert [encoded[index].tolist() for index in range(3)] == library.encode(texts)


@pytest.mark.parametrize("stretch, reach", [(1, 1), (7, 1), (32, 8)])
def test_chunk_boundaries_in_repetitive_text_do_not_change_ids(
    library, codec, chance, monkeypatch, stretch, reach
):
    monkeypatch.setattr(pieces, "STRETCH", stretch)
    monkeypatch.setattr(pieces, "_SEAM_REACH", reach)

    def make_repeated_text() -> str:
        return "".join(
            chance.choices(FRAGMENTS, k=chance.randint(1, 2))
        ) * chance.randint(1, 40)

    texts = [
        make_repeated_text() + make_repeated_text() + make_repeated_text()
        for _ in range(200)
    ]
    encoded = codec.encode(pa.array(texts))
    assert [encoded[index].tolist() for index in range(len(texts))] == library.encode(
        texts
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(library, codec, chance):
    candidate_ids = [
        0,
        1,
        2,
        35,
        *range(3, 259, 5),
        *range(259, 300),
        library.piece_to_id("▁"),
    ]
    id_lists = [
        chance.choices(candidate_ids, k=chance.randint(0, 8)) for _ in range(8000)
    ]
    decoded = codec.decode(Ragged.from_lists(id_lists, ID_TYPE)).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


def test_round_trip_matches_sentencepiece_for_every_row(spark, library, rows):
    model_path = vocabulary_path(PIECE_MODEL)
    documents = make_documents_df(spark, rows).withColumn("ids", F.lit("clash"))
    result = decode_pieces(encode_pieces(documents, model_path), model_path).collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected[doc_id, tuple(ids), library.decode(ids)] += 1
    assert (
        Counter(
            (row.doc_id, tuple(unpack_token_ids(row.ids)), row.text) for row in result
        )
        == expected
    )


def test_rejects_non_bpe_model():
    model_bytes = Path(vocabulary_path(PIECE_MODEL)).read_bytes()
    # Append a synthetic trainer spec field that overrides the model type to unigram.
    with pytest.raises(ValueError, match="is not BPE"):
        PieceModel.parse(model_bytes + bytes([0x12, 2, 0x18, 1]))
