from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from playledger.llm.documents import read_table
from playledger.llm.jobs import WORD_VOCABULARY
from playledger.llm.tokenizing import vocabulary_path
from tests.llm.corpora import (
    make_labelled_corpus,
    make_edge_case_rows,
    random_prose,
    unpack_token_ids,
    write_corpus,
)


def test_packed_tokens_reflect_filtering_deduplication_and_redaction(
    spark, tmp_path, chance, words
):
    corpus = make_labelled_corpus(chance, words, 200)
    body, footer, other_body, secret_context = (
        random_prose(chance, words, 150).replace("\n", " ") for _ in range(4)
    )
    cases = {
        500: (f"{body}\n{footer}", f"{body}\n{footer}"),
        501: (f"{body}\n{footer}", None),
        502: (f"{body} and {footer}", None),
        503: (f"{other_body}\n{footer}!", other_body),
        # Fake password for this test.
        504: (f"{secret_context} password = hunter22", f"{secret_context} [SECRET]"),
    }
    rows = [row[:2] for row in corpus] + [
        (doc_id, texts[0]) for doc_id, texts in cases.items()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows + make_edge_case_rows(), [row[::2] for row in corpus]
    )

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(unpack_token_ids(piece.ids))
    assert tokens_by_doc.keys() == {doc_id for doc_id, _, label in corpus if label} | {
        500,
        503,
        504,
    }
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    for doc_id in 500, 503, 504:
        assert tokens_by_doc[doc_id] == [*tokenizer.encode(cases[doc_id][1]).ids, 2]


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, make_edge_case_rows(), [])
    documents = read_table(spark, corpus_dir, "documents")
    input_metadata = Counter(documents.drop("text", "n_chars").collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, documents, corpus_dir)
        assert result_df.dtypes == documents.dtypes
        assert Counter(result_df.drop("text", "n_chars").collect()) <= input_metadata


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
