"""End-to-end job tests on a sample corpus, one with edge-case rows and columns, and an empty one."""

import hashlib
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playledger.llm import jobs
from playledger.llm.tokenizing import vocabulary_path
from playledger.sql import load_statement
from tests.llm.brute_force import base_statistics, find_pattern_secrets
from tests.llm.corpora import make_edge_case_rows, write_corpus
from tests.support import get_physical_plan

LEADING_COLUMNS = {
    jobs.huffman_token_files: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.learned_quality_rules: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    jobs.shingle_jaccard_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    jobs.repeated_line_removal: "doc_id:bigint,text:string",
    jobs.attention_quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.balanced_packing: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,"
    "doc_tokens:bigint,sequence_id:bigint,offset:bigint",
    jobs.license_scan: "doc_id:bigint,n_licenses:int,licenses:string",
    jobs.sentencepiece_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,"
    "decoded_sha256:string",
    jobs.hilbert_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.secret_scan: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
}

JVM_ONLY_JOBS = (
    jobs.learned_quality_rules,
    jobs.repeated_line_removal,
    jobs.license_scan,
    jobs.secret_scan,
)


def column(folder: str, table_name: str, key_column: str, value_column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet").sort_by(key_column)
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def tokenize_texts(texts: dict, vocabulary: str) -> dict:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.values()
    )
    return {doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encodings)}


@pytest.fixture(scope="module")
def texts(sample) -> dict:
    return column(sample, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def labels(sample) -> dict:
    return column(sample, "labels", "doc_id", "quality")


@pytest.fixture(scope="module", params=["odd", "empty"])
def corpus(request, spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    rows = make_edge_case_rows() if request.param == "odd" else []
    labels = [
        (doc_id, [0, 1, None][index % 3]) for index, (doc_id, _) in enumerate(rows)
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels), rows


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_job_handles_edge_case_and_empty_corpora(spark, corpus, job):
    folder, rows = corpus
    result = job(spark, folder)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[job]}")
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(result))
    assert job not in JVM_ONLY_JOBS or not re.search(
        "Python|Pandas|Arrow", get_physical_plan(result)
    )
    actual_ids = [row[0] for row in result.collect()]
    if job is jobs.hilbert_neighbours:
        assert set(actual_ids) == {1000} & {doc_id for doc_id, _ in rows}
    else:
        assert sorted(actual_ids, key=repr) == sorted(
            (doc_id for doc_id, _ in rows), key=repr
        )


def test_token_files_match_reference_tokenizer(spark, sample, texts):
    ids_by_doc = tokenize_texts(texts, jobs.BYTE_VOCABULARY)
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert sorted(jobs.huffman_token_files(spark, sample).collect()) == [
        (doc_id, start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    ]


def test_packing_preserves_tokens_and_minimizes_sequence_count(spark, sample, texts):
    ids_by_doc = tokenize_texts(texts, jobs.WORD_VOCABULARY)
    chunks = jobs.balanced_packing(spark, sample).collect()
    for chunk in chunks:
        token_ids = ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(pack_token_ids(token_ids))
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len({chunk.sequence_id for chunk in chunks}) == -(-total_tokens // 4096)


def test_sentencepiece_round_trip_matches_reference(spark, sample, texts):
    processor = SentencePieceProcessor(model_file=vocabulary_path(jobs.PIECE_MODEL))
    encoded = processor.encode(list(texts.values()), add_bos=True, add_eos=True)
    assert sorted(jobs.sentencepiece_round_trip(spark, sample).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(processor.decode(ids).encode()),
        )
        for doc_id, ids in zip(texts, encoded)
    ]


def test_quality_rules_match_reference_statistics_and_labels(
    spark, sample, texts, labels
):
    results = sorted(jobs.learned_quality_rules(spark, sample).collect())
    assert [row[1:7] for row in results] == [
        base_statistics(text) for text in texts.values()
    ]
    predictions = [
        (row.kept, labels.get(row.doc_id)) for row in results if not row.base_failed
    ]
    assert (
        np.mean([pred == label for pred, label in predictions if label is not None])
        > 0.99
    )


def test_quality_scores_are_accurate_on_held_out_split(spark, sample, labels):
    scored = jobs.attention_quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97


def test_license_scan_flags_documents_with_license_notices(spark, sample, texts):
    pattern = re.compile(
        r"(?i)^.* under .*(license|4\.0).*$|^all rights reserved", re.MULTILINE
    )
    actual = {
        row.doc_id
        for row in jobs.license_scan(spark, sample).collect()
        if row.n_licenses
    }
    assert (
        actual
        == {doc_id for doc_id, text in texts.items() if pattern.search(text)}
        != set()
    )


def test_secret_scan_matches_reference_patterns(spark, sample, texts):
    for row in jobs.secret_scan(spark, sample).collect():
        spans = [
            ":".join(map(str, span)) for span in find_pattern_secrets(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and (spans or not row.spans)


def test_hilbert_neighbours_meet_recall_threshold(spark, sample):
    vectors = np.array(
        list(column(sample, "embeddings", "vec_id", "embedding").values())
    )
    scores = vectors @ vectors.T - 9 * np.eye(len(vectors))
    queries = range(0, len(vectors), 20)
    expected = {
        (query, vec_id)
        for query in queries
        for vec_id in np.argsort(-scores[query])[:20]
    }
    actual = [
        (row.query_id, row.vec_id)
        for row in jobs.hilbert_neighbours(spark, sample).collect()
    ]
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_jaccard_groups_match_duckdb(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(load_statement("shingle_jaccard_groups")).fetchall()
    assert sorted(jobs.shingle_jaccard_groups(spark, sample).collect()) == sorted(
        expected
    )
