"""Helpers for reading corpus tables and keying rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.keys import first_per_key

KEY_TYPE = "struct<anonymous: boolean, id: bigint, digest: bigint>"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a join key from the document id and a hash of its text.

    The key is never null, sorts by id with nulls last, and is identical for duplicate rows.
    """
    return F.struct(
        doc_id().isNull().alias("anonymous"),
        F.coalesce(doc_id(), F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    ).cast(KEY_TYPE)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))


def to_keyed_structs(documents: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid name collisions in joins, and add ``key``."""
    return documents.select(F.struct("*").alias("row"), document_key().alias("key"))


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once regardless of downstream use."""
    field_names = documents.select(struct_col).schema[0].dataType.names
    return documents.drop(*field_names).select("*", F.inline(F.array(struct_col)))


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn("n_chars", F.length("text").cast("long"))


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by taking those with the smallest hashes of ``key``.

    The sample is independent of row order and partitioning. Rows are pre-filtered on the map side,
    so only about ``max_rows`` rows are shuffled.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(key_hash <= min(fraction, 1.0) * 2.0**63)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for up to ``max_rows`` labelled ids.

    Null and non-binary labels are ignored, and ids with conflicting labels are excluded. Documents
    are deduplicated to one row per id.
    """
    valid_labels = (
        labels.select(
            doc_id().alias("doc_id"), F.col(label_col).cast("int").alias("label")
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .join(
            select_id_and_text(documents).select("doc_id").distinct(),
            "doc_id",
            "left_semi",
        )
        .drop("highest")
    )
    sampled_labels = bounded_sample(valid_labels, F.col("doc_id"), max_rows)
    labelled_docs = select_id_and_text(documents).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return first_per_key(labelled_docs, ["doc_id"], ["text"])
