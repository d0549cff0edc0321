"""Corpus-wide deduplication of lines that are identical or one edit apart.

Two lines are within one edit if and only if deleting at most one character from each, at the same
position, yields the same text. Each line therefore emits a hash of every deletion variant and its
position. Lines that share a key are compared only with the earliest one, which avoids generating
all pairs.

Emitting a key per character would produce many times the corpus size, so candidates are pruned
first. Each line is split into blocks, and a block remains a candidate only if its *context* (the
text before and after it) also surrounds a block of another line. Variants are generated only for
those blocks. This pruning causes no false negatives.

Only the DataFrame API is used. Skewed keys are only aggregated or joined to a single row.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.documents import (
    to_keyed_structs,
    document_key,
    text_or_empty,
    with_struct_fields,
    with_text,
)
from playledger.llm.expressions import index_range, has_word, let, split_into_lines
from playledger.operators.keys import join_skewed_aggregate, union_by_name
from playledger.runtime import materialize

# Each round splits candidate blocks into sub-blocks of about the square root of their length.
_REFINEMENT_ROUNDS = 2

# Each block costs a pass over its source text, so cap the count and widen blocks for long texts.
_MAX_BLOCKS = 128


def dedupe_lines(
    documents: DataFrame, max_edits: int = 1, min_fuzzy_length: int = 20
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and removed line numbers.

    A line is removed if any earlier line is within ``max_edits`` (0 or 1) character insertions,
    deletions or substitutions, even if that earlier line is also removed. Lines shorter than
    ``min_fuzzy_length`` must match exactly. Lines with no words are always kept. ``exact_lines``
    and ``near_lines`` hold the zero-based line numbers of the removed exact and near duplicates.

    Lines are ordered by ``doc_id``, then by line number. Null ids sort last, and different texts
    with the same id are ordered by hash. Duplicate rows count as one document, and each receives
    that document's result. Null text stays null.
    """
    results = _compute_dedup_results(
        documents.select("doc_id", "text"), max_edits, min_fuzzy_length
    )
    return results.select("row.doc_id", "text", "n_lines", "exact_lines", "near_lines")


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_fuzzy_length: int = 20
) -> DataFrame:
    """Deduplicate lines as in ``dedupe_lines`` and drop documents that lose all their words."""
    results = _compute_dedup_results(documents, max_edits, min_fuzzy_length)
    is_unchanged = F.size("exact_lines") + F.size("near_lines") == 0
    retained_df = results.where(is_unchanged | has_word(F.col("text")))
    updated_df = retained_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return with_text(updated_df.select("row.*"), F.col("text"))


def _compute_dedup_results(
    documents: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    if max_edits not in (0, 1):
        raise ValueError("the edit bound must be 0 or 1")
    first_occurrences = materialize(_first_occurrences(documents, min_fuzzy_length))
    # Both joins below read whole rows so that Spark can reuse a single shuffle of the text.
    keyed_df = to_keyed_structs(documents)
    near_duplicates = (
        _find_near_duplicate_lines(keyed_df, first_occurrences)
        if max_edits
        else first_occurrences.limit(0)
    )
    line_number_dfs = [
        first_occurrences.select("place.key", F.col("place.number").alias("first")),
        near_duplicates.select("place.key", F.col("place.number").alias("near")),
    ]
    line_numbers_by_doc = (
        union_by_name(line_number_dfs)
        .groupBy("key")
        .agg(
            F.collect_list("first").alias("first"), F.collect_set("near").alias("near")
        )
    )
    joined_df = join_skewed_aggregate(keyed_df, line_numbers_by_doc, ["key"], "left")
    return with_struct_fields(joined_df, let(_lines_of_row(), _apply_line_removals))


def _lines_of_row() -> Column:
    return let(
        F.col("row"), lambda row: split_into_lines(F.coalesce(row["text"], F.lit("")))
    )


def _first_occurrences(documents: DataFrame, min_fuzzy_length: int) -> DataFrame:
    """Return each distinct line's first position (``place``) and the ``contexts`` of its halves."""
    numbered_lines = F.posexplode(split_into_lines(text_or_empty())).alias(
        "number", "line"
    )
    line = F.col("line")
    half_contexts = _split_blocks(F.lit(0), line, _halves_grid)["context"]
    return (
        documents.select(document_key().alias("key"), "text")
        .select("key", numbered_lines)
        .where(has_word(line))
        .groupBy(
            F.unhex(F.md5(line)),
            F.when(F.length(line) >= min_fuzzy_length, half_contexts).alias("contexts"),
        )
        .agg(F.min(F.struct("key", "number")).alias("place"))
        .select("place", "contexts")
    )


def _find_near_duplicate_lines(
    keyed_df: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the ``place`` of each first occurrence that is one edit away from an earlier line."""
    halves = first_occurrences.select("place", F.explode("contexts").alias("context"))
    blocks = _attach_block_text(
        keyed_df, _filter_shared_contexts(halves, F.count("*") > 1)
    ).repartition("place")
    # Reference every column in the check so that both consumers of the blocks reuse one computation.
    row_hash = F.xxhash64("place", "block")
    for _ in range(_REFINEMENT_ROUNDS):
        sub_blocks = _split_blocks(F.col("context"), F.col("block"), _sqrt_grid)
        blocks = _filter_shared_contexts(
            _explode_structs(blocks, sub_blocks, "place"),
            F.min(row_hash) < F.max(row_hash),
        )

    join_keys = ["context", "variant"]
    variants = _explode_structs(
        blocks, _edit_variant_hashes(F.col("block")), "place", "context", "block"
    )
    earliest_df = variants.groupBy(*join_keys).agg(
        F.min(F.struct("place", "block")).alias("earliest")
    )
    # Lines that share a context have the same edit distance as their blocks.
    is_within_one_edit = F.levenshtein("block", "earliest.block", 1) >= 0
    is_later = F.col("place") > F.col("earliest.place")
    return (
        join_skewed_aggregate(variants, earliest_df, join_keys)
        .where(is_later & is_within_one_edit)
        .select("place")
    )


def _explode_structs(
    df: DataFrame, structs: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode an array of structs into rows, keeping ``passthrough_cols`` from the parent row.

    The passthrough columns are embedded in the structs before exploding. This stops Spark from
    pushing null filters inferred for one consumer down into ``df``, which would prevent other
    consumers from reusing its shuffles.
    """

    def add_passthrough_fields(element: Column) -> Column:
        return reduce(
            lambda struct, name: struct.withField(name, F.col(name)),
            passthrough_cols,
            element,
        )

    return df.select(F.inline(F.transform(structs, add_passthrough_fields)))


def _filter_shared_contexts(blocks: DataFrame, is_shared: Column) -> DataFrame:
    """Keep blocks whose context occurs in multiple lines, per the ``is_shared`` aggregate."""
    contexts = blocks.groupBy("context").agg(is_shared.alias("is_shared"))
    shared_contexts = contexts.where("is_shared").select("context")
    return join_skewed_aggregate(blocks, shared_contexts, ["context"], "left_semi")


def _attach_block_text(keyed_df: DataFrame, halves: DataFrame) -> DataFrame:
    """Join candidate line halves back to their documents to add their text as ``block``."""
    block_ref = F.struct("place.number", "context")
    refs_by_doc = halves.groupBy("place.key").agg(
        F.collect_list(block_ref).alias("wanted")
    )

    def extract_blocks(lines: Column) -> Column:
        def extract_block(ref: Column) -> Column:
            line_blocks = _split_blocks(
                F.lit(0), F.get(lines, ref["number"]), _halves_grid
            )
            matched_block = F.get(
                F.filter(line_blocks, lambda block: block["context"] == ref["context"]),
                0,
            )
            return matched_block.withField(
                "place", F.struct("key", ref["number"].alias("number"))
            )

        return F.transform("wanted", extract_block)

    return join_skewed_aggregate(keyed_df, refs_by_doc, ["key"]).select(
        F.inline(let(_lines_of_row(), extract_blocks))
    )


def _halves_grid(length: Column) -> Column:
    """Return a two-block grid, with the width rounded down so that one edit rarely changes it."""
    return F.struct(
        (F.floor(length / 16) * 8).cast("int").alias("width"), F.lit(2).alias("count")
    )


def _sqrt_grid(length: Column) -> Column:
    width = F.greatest(F.sqrt(length), length / _MAX_BLOCKS, F.lit(3)).cast("int")
    count = F.greatest((length / width).cast("int"), F.lit(1))
    return F.struct(width.alias("width"), count.alias("count"))


def _split_blocks(
    parent_context: Column, text: Column, grid_fn: Callable[[Column], Column]
) -> Column:
    """Split text into structs of a ``block`` and its ``context``, a hash of the surrounding text.

    A block's prefix is measured from the start of the text and its suffix from the end, so an edit
    inside the block changes neither. Two texts are matched on the shorter one's grid, so each text
    is split using both its own grid and the grid for a text one character shorter.
    """

    def split_by_grid(grid: Column, length: Column) -> Column:
        def build_block(index: Column) -> Column:
            prefix_len = index * grid["width"]
            suffix_len = (grid["count"] - 1 - index) * grid["width"]
            prefix = F.substring(text, 1, prefix_len)
            suffix = F.substring(text, length - suffix_len + 1, suffix_len)
            return F.struct(
                F.xxhash64(parent_context, grid, index, prefix, suffix).alias(
                    "context"
                ),
                F.substring(
                    text, prefix_len + 1, length - prefix_len - suffix_len
                ).alias("block"),
            )

        return F.transform(index_range(grid["count"]), build_block)

    def split_by_all_grids(length: Column) -> Column:
        grids = F.array(grid_fn(length), grid_fn(F.greatest(length - 1, F.lit(0))))
        return F.flatten(
            F.transform(
                F.array_distinct(grids), lambda grid: split_by_grid(grid, length)
            )
        )

    return let(F.length(text), split_by_all_grids)


def _edit_variant_hashes(text: Column) -> Column:
    """Hash each position with the text, both unchanged and with that character deleted."""

    def hash_variants(position: Column) -> Column:
        deletion_variant = F.overlay(text, F.lit(""), position, 1)
        return F.array(
            F.xxhash64(position, text), F.xxhash64(position, deletion_variant)
        )

    hashes = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), F.length(text) + 1), hash_variants))
    )
    return F.transform(
        hashes, lambda variant_hash: F.struct(variant_hash.alias("variant"))
    )


def _apply_line_removals(lines: Column) -> Column:
    first_occurrences, near_duplicates = (
        F.coalesce(name, F.array()) for name in ("first", "near")
    )
    line_numbers = index_range(F.size(lines))

    def build_result(exact_duplicates: Column) -> Column:
        retained_numbers = F.array_except(
            line_numbers, F.concat(exact_duplicates, near_duplicates)
        )
        text = F.array_join(
            F.transform(retained_numbers, lambda i: F.get(lines, i)), "\n"
        )
        return F.struct(
            F.when(F.col("row.text").isNotNull(), text).alias("text"),
            F.size(lines).alias("n_lines"),
            exact_duplicates.alias("exact_lines"),
            F.sort_array(near_duplicates).alias("near_lines"),
        )

    candidate_numbers = F.array_except(line_numbers, first_occurrences)
    return let(
        F.filter(candidate_numbers, lambda i: has_word(F.get(lines, i))), build_result
    )
