"""Jobs that run each operator with its production settings on the full tables of a corpus.

The corpus directory holds ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
Jobs return compact audit output, with checksums in place of token ids and text. Call the operators
directly to get the content.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.documents import select_id_and_text, read_table
from playledger.llm.licenses import scan_licenses
from playledger.llm.line_dedup import dedupe_lines
from playledger.llm.markov import generate_training_samples, train_randomness_model
from playledger.llm.near_duplicates import near_duplicate_groups
from playledger.llm.neighbours import nearest_neighbours
from playledger.llm.packing import pack_documents
from playledger.llm.pieces import decode_pieces, encode_pieces
from playledger.llm.quality_classifier import score_quality, train_quality_classifier
from playledger.llm.quality_rules import evaluate_quality_rules, learn_quality_rules
from playledger.llm.secret_scans import RANDOM_KIND, scan_secrets
from playledger.llm.token_files import read_token_files, write_token_files
from playledger.llm.tokenizing import TextEncoder, vocabulary_path
from playledger.runtime import new_scratch_path

# Vocabulary files used by the jobs, and the end-of-document token id.
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def huffman_token_files(
    spark: SparkSession,
    corpus_dir: str,
    *,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids and read back a summary of each document.

    ``target`` defaults to a new scratch path in the shared directory.
    """
    target = target or new_scratch_path(spark, "tokens")
    encoder = TextEncoder(spark, vocabulary_path(BYTE_VOCABULARY, tokenizers), END_ID)
    write_token_files(read_table(spark, corpus_dir, "documents"), target, encoder)
    tokens_df = read_token_files(spark, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def learned_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's text statistics and evaluate the fixed and learned quality rules."""
    documents = select_id_and_text(read_table(spark, corpus_dir, "documents"))
    rules = learn_quality_rules(documents, read_table(spark, corpus_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = evaluate_quality_rules(documents, rules)
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def shingle_jaccard_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 over 4-word shingles."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), width=4, threshold=0.85
    )


def repeated_line_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line in the corpus."""
    return dedupe_lines(read_table(spark, corpus_dir, "documents"))


def attention_quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, and score every document."""
    documents = read_table(spark, corpus_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = read_table(spark, corpus_dir, "labels").where(~is_held_out)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_quality(
        documents, train_quality_classifier(documents, train_labels)
    )
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def balanced_packing(
    spark: SparkSession, corpus_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into cost-balanced 4,096-token sequences and return each chunk's position."""
    encoder = TextEncoder(spark, vocabulary_path(WORD_VOCABULARY, tokenizers), END_ID)
    chunks = pack_documents(read_table(spark, corpus_dir, "documents"), encoder)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's detected licences and its best licence template match."""
    scanned_df = scan_licenses(
        select_id_and_text(read_table(spark, corpus_dir, "documents"))
    )
    licenses_csv = F.array_join("licenses", ",").alias("licenses")
    best_match_df = scanned_df.withColumn("best", F.get("matches", 0))
    return best_match_df.select(
        "doc_id", F.size("licenses").alias("n_licenses"), licenses_csv, "best.*"
    )


def sentencepiece_round_trip(
    spark: SparkSession, corpus_dir: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and hash its token ids and decoded text."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizers)
    decoded_df = decode_pieces(
        encode_pieces(read_table(spark, corpus_dir, "documents"), model_path),
        model_path,
    )
    return decoded_df.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def hilbert_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern matches."""
    documents = select_id_and_text(read_table(spark, corpus_dir, "documents"))
    scanned_df = scan_secrets(
        documents, train_randomness_model(generate_training_samples(documents))
    )

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned_df.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(RANDOM_KIND),
    )
