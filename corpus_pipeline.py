"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns. See the underlying operators for how null, empty and
duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.documents import read_table
from playledger.llm.jobs import END_ID, WORD_VOCABULARY
from playledger.llm.line_dedup import drop_repeated_lines
from playledger.llm.markov import generate_training_samples, train_randomness_model
from playledger.llm.near_duplicates import drop_near_duplicates
from playledger.llm.packing import pack_documents
from playledger.llm.quality_rules import filter_by_rules, learn_quality_rules
from playledger.llm.secret_scans import redact_secrets
from playledger.llm.tokenizing import TextEncoder, vocabulary_path
from playledger.runtime import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the fixed quality rules and rules learned from the labels table."""
    return filter_by_rules(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and documents left with no words."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random-looking strings with a redaction marker."""
    return redact_secrets(docs, train_randomness_model(generate_training_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4,096-token sequences; one row per segment, with ids and checksum."""
    segments = pack_documents(
        docs, TextEncoder(spark, vocabulary_path(WORD_VOCABULARY), END_ID)
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
