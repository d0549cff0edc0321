"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

1. Documents with identical shingles are deduplicated into one *set*, so copies add no more work.
2. The sets containing each shingle are counted. A shingle found in only one set cannot contribute
   to an intersection and is dropped. Shingles with the same posting list are merged into one
   weighted *atom*. Atoms are ordered globally by ascending frequency.
3. Prefix filtering: two matching sets share an atom in both of their prefixes. Each set is
   replicated to the *cell* of each of its prefix atoms. Prefix atoms with the same most central
   set share a cell, which limits replication.
4. The sets in a cell are joined using a prefix tree (``prefix_tree``), which yields a spanning
   forest instead of all pairs. The connected components of these forests are the duplicate groups.

Shingles and sets are compared by 64-bit hashes. Barring hash collisions, there are no false
negatives or false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.batches import Batches, Columns, map_batches
from playledger.llm.documents import to_keyed_structs, document_key, select_id_and_text
from playledger.llm.expressions import index_range
from playledger.llm.prefix_tree import ATOM_DTYPE, link_sets
from playledger.llm.ragged import Ragged, lengths_to_offsets, run_bounds
from playledger.llm.shingles import mix64, shingle_sets
from playledger.llm.slicing import bounded_slices, iter_groups
from playledger.operators.graphs import connected_components
from playledger.operators.keys import (
    first_per_key,
    join_skewed_aggregate,
    union_by_name,
)
from playledger.runtime import get_max_partitions, materialize


@dataclass(frozen=True)
class TaskSizes:
    """Settings that control how work is partitioned. They do not affect results."""

    # Target number of shingles per bucket when counting shingle frequencies.
    bucket_shingles: int = 2_500_000
    # A shingle at least this frequent is ordered by that count, and its posting list is never built.
    # These common shingles are broadcast; any beyond the most_common limit are counted normally.
    common_from: int = 20_000
    most_common: int = 1_000_000
    # A cell with more sets or atoms than this is joined in blocks.
    block_sets: int = 1500
    block_atoms: int = 1_000_000


def near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles`` with its group's ``component_id`` and size.

    A shingle is ``width`` consecutive words, with ASCII letters lowercased; a shorter text is one
    shingle. Two documents match if the Jaccard similarity of their shingles is at least
    ``threshold``. A group is a connected component of matches, identified by its smallest id, or
    null if all its ids are null. A text without words matches nothing. Duplicate rows match like
    any other identical texts.
    """
    members = _assign_components(documents, width, threshold, sizes)
    non_empty_groups = members.where("n_shingles > 0").groupBy("component")
    group_stats = non_empty_groups.agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("rows")
    )
    return join_skewed_aggregate(members, group_stats, ["component"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Null ids sort last. Ties are broken by a hash of the text, then by the other columns. Duplicate
    rows are reduced to one even if they have no words.
    """
    members = _assign_components(documents, width, threshold, sizes)
    empty_doc_key = F.when(F.col("n_shingles") == 0, F.col("key"))
    keys_to_keep = (
        members.groupBy("component", empty_doc_key)
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    deduplicated = first_per_key(
        to_keyed_structs(documents), ["key"], [F.xxhash64(F.to_json("row"))]
    )
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("row.*")


def _assign_components(
    documents: DataFrame, width: int, threshold: float, sizes: TaskSizes
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and ``component`` label."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(documents)
    summary = materialize(
        _summarize_shingles(texts.withColumn("key", document_key()), width)
    )
    doc_sets = summary.where(F.col("set_id").isNotNull()).drop("shingle", "count")
    common_bc = _broadcast_common_shingles(
        summary.where(F.col("set_id").isNull()), sizes
    )
    total_shingles = doc_sets.agg(F.sum("n_shingles")).first()[0] or 1
    n_buckets = math.ceil(total_shingles / sizes.bucket_shingles)
    n_buckets = max(n_buckets, documents.sparkSession.sparkContext.defaultParallelism)

    atoms = _shared_atoms(
        _build_postings(texts.select("text"), width, n_buckets, common_bc),
        n_buckets,
        common_bc,
    )
    sets = materialize(_ordered_sets(atoms, doc_sets, n_buckets, min_similarity))
    components = connected_components(
        _build_spanning_forests(sets, min_similarity, sizes)
    )
    labelled = join_skewed_aggregate(
        doc_sets, components.toDF("set_id", "component"), ["set_id"], "left"
    )
    component = F.coalesce("component", "set_id").alias("component")
    return materialize(labelled.select("key", "doc_id", "n_shingles", component))


def _summarize_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return two row types: documents with their set ids, and per-batch frequent shingle counts."""

    def summarize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in bounded_slices(batches):
            sets = shingle_sets(batch["text"], width)
            set_ids = sets.sums().view(np.int64)
            yield {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "set_id": set_ids,
                "n_shingles": sets.lengths,
            }
            sorted_shingles = np.sort(
                sets.take(np.unique(set_ids, return_index=True)[1]).values
            )
            bounds = run_bounds(sorted_shingles)
            frequent_idx = np.flatnonzero(np.diff(bounds) > 2)
            yield {
                "shingle": sorted_shingles[bounds[frequent_idx]].view(np.int64),
                "count": bounds[frequent_idx + 1] - bounds[frequent_idx],
            }

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, doc_id long, set_id long, n_shingles long, shingle long, count long"
    return map_batches(texts, summarize_batches, schema)


def _broadcast_common_shingles(batch_counts: DataFrame, sizes: TaskSizes) -> Broadcast:
    """Broadcast the sorted common shingles and their counts."""
    total_counts = batch_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    common = total_counts.where(F.col("count") >= sizes.common_from)
    table = (
        common.orderBy(F.desc("count"), "shingle").limit(sizes.most_common).toArrow()
    )
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    sc = batch_counts.sparkSession.sparkContext
    return sc.broadcast((shingles[order], table["count"].to_numpy()[order]))


def _lookup_shingle_counts(shingles: np.ndarray, common_bc: Broadcast) -> np.ndarray:
    """Return the broadcast count of each shingle, or 0 if it is not a common shingle."""
    common_shingles, counts = common_bc.value
    if not len(common_shingles):
        return np.zeros(len(shingles), np.int64)
    idx = common_shingles.searchsorted(shingles) % len(common_shingles)
    return np.where(common_shingles[idx] == shingles, counts[idx], 0)


def _build_postings(
    texts: DataFrame, width: int, n_buckets: int, common_bc: Broadcast
) -> DataFrame:
    """Return packed ``sets``, their ``shingles`` and their ``lengths`` per batch and ``bucket``."""

    def bucket_postings(batches: Batches) -> Iterator[Columns]:
        for batch in bounded_slices(batches):
            sets = shingle_sets(batch["text"], width)
            set_ids, first_idx = np.unique(sets.sums(), return_index=True)
            sets = sets.take(first_idx)
            owners = set_ids[sets.owners()]
            partition_keys = np.where(
                _lookup_shingle_counts(sets.values, common_bc) > 0, owners, sets.values
            )
            bucket = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
            order = np.argsort(bucket, kind="stable")
            bucket, owners = bucket[order], owners[order]
            set_bounds = run_bounds(bucket, owners)
            bucket_bounds = run_bounds(bucket[set_bounds[:-1]])
            yield {
                "bucket": bucket[set_bounds[bucket_bounds[:-1]]].astype(np.int32),
                "sets": Ragged(owners[set_bounds[:-1]], bucket_bounds).to_binary(),
                "lengths": Ragged(
                    np.diff(set_bounds).astype("<u4"), bucket_bounds
                ).to_binary(),
                "shingles": Ragged(
                    sets.values[order], set_bounds[bucket_bounds]
                ).to_binary(),
            }

    return map_batches(
        texts,
        bucket_postings,
        "bucket int, sets binary, lengths binary, shingles binary",
    )


def _partition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    n_partitions = min(n_buckets, get_max_partitions(df.sparkSession))
    return df.repartitionById(n_partitions, "bucket").sortWithinPartitions("bucket")


def _shared_atoms(
    postings: DataFrame, n_buckets: int, common_bc: Broadcast
) -> DataFrame:
    """Return packed ``atoms`` for shingles in multiple sets, bucketed by set id (``owners``)."""

    def build_atoms(batches: Batches) -> Iterator[Columns]:
        for _, slices in iter_groups(batches, ["bucket"]):
            set_ids, sets = _distinct_sets(pa.concat_batches(slices))
            owners, atoms = _atoms_of_bucket(set_ids, sets, common_bc)
            order = np.argsort(owners % n_buckets)
            owners, atoms = owners[order], atoms.take(order)
            bucket_bounds = run_bounds(owners % n_buckets)
            yield {
                "bucket": (owners[bucket_bounds[:-1]] % n_buckets).astype(np.int32),
                "owners": Ragged(
                    owners[atoms.owners()], atoms.offsets[bucket_bounds]
                ).to_binary(),
                "atoms": atoms.joined(bucket_bounds).to_binary(),
            }

    schema = "bucket int, owners binary, atoms binary"
    return map_batches(_partition_by_bucket(postings, n_buckets), build_atoms, schema)


def _distinct_sets(postings: pa.RecordBatch) -> tuple[np.ndarray, Ragged]:
    """Unpack and deduplicate postings, returning the set ids and their shingles in this batch."""
    set_ids, lengths, shingles = (
        Ragged.from_bytes(postings[name], dtype).values
        for name, dtype in (("sets", "<i8"), ("lengths", "<u4"), ("shingles", "<u8"))
    )
    set_ids, first_idx = np.unique(set_ids, return_index=True)
    return set_ids, Ragged(shingles, lengths_to_offsets(lengths)).take(first_idx)


def _atoms_of_bucket(
    set_ids: np.ndarray, sets: Ragged, common_bc: Broadcast
) -> tuple[np.ndarray, Ragged]:
    """Return the ids and atoms of the sets that share any of a bucket's shingles."""
    order = np.argsort(sets.values)
    bounds = run_bounds(sets.values[order])
    shingles = sets.values[order[bounds[:-1]]]
    common_counts = _lookup_shingle_counts(shingles, common_bc)
    shared_idx = np.flatnonzero((np.diff(bounds) > 1) | (common_counts > 0))
    postings = Ragged(sets.owners()[order], bounds).take(shared_idx)
    common_counts = common_counts[shared_idx]
    shingles = shingles[shared_idx]

    # An atom's top byte is its log-scaled frequency, and the rest is a hash of its posting list.
    posting_hashes = Ragged(mix64(set_ids)[postings.values], postings.offsets).sums()
    log_freq = (
        6 * np.log2(np.where(common_counts > 0, common_counts, postings.lengths))
    ).astype(np.uint64)
    atoms = np.repeat(
        log_freq << 56 | np.where(common_counts > 0, shingles, posting_hashes) >> 8,
        postings.lengths,
    )
    owners, merged = _merge_atoms(
        postings.values, atoms, np.ones(len(atoms), np.uint32)
    )
    return set_ids[owners], merged


def _merge_atoms(
    owners: np.ndarray, atoms: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    """Sum weights by owner and atom, returning the distinct owners and their sorted atoms."""
    order = np.lexsort((atoms, owners))
    owners, atoms = owners[order], atoms[order]
    bounds = run_bounds(owners, atoms)
    merged = np.empty(len(bounds) - 1, ATOM_DTYPE)
    merged["atom"], merged["weight"] = (
        atoms[bounds[:-1]],
        Ragged(weights[order], bounds).sums(),
    )
    owner_bounds = run_bounds(owners[bounds[:-1]])
    return owners[bounds[owner_bounds[:-1]]], Ragged(merged, owner_bounds)


def _ordered_sets(
    atoms: DataFrame, doc_sets: DataFrame, n_buckets: int, threshold: Fraction
) -> DataFrame:
    """Return sets with enough shared shingles to match, with their ``atoms`` and ``leading`` prefix.

    The first atom that two matching sets share is in both prefixes, and among the first
    ``n_foremost`` atoms of the smaller set. ``centrality`` is lowest for sets with the smallest
    fraction of unshared shingles.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def compute_prefixes(batches: Batches) -> Iterator[Columns]:
        for _, slices in iter_groups(batches, ["bucket"]):
            set_ids, n_shingles, sets = _assemble_sets(pa.concat_batches(slices))
            n_shared = np.diff(lengths_to_offsets(sets.values["weight"])[sets.offsets])
            eligible = np.flatnonzero(denominator * n_shared >= numerator * n_shingles)
            set_ids = set_ids[eligible]
            n_shingles = n_shingles[eligible]
            n_shared = n_shared[eligible]
            sets = sets.take(eligible)

            owners = sets.owners()
            cumulative_weights = lengths_to_offsets(sets.values["weight"])
            suffix_weights = (
                cumulative_weights[sets.offsets[1:]][owners] - cumulative_weights[:-1]
            )
            atom_ids = Ragged(sets.values["atom"].astype(np.int64), sets.offsets)
            prefixes = atom_ids.where(
                denominator * suffix_weights >= numerator * n_shingles[owners]
            )
            short_prefixes = atom_ids.where(
                (denominator + numerator) * suffix_weights
                >= 2 * numerator * n_shingles[owners]
            )
            yield {
                "set_id": set_ids,
                "n_shingles": n_shingles,
                "atoms": sets.to_binary(),
                "leading": pa.ListArray.from_arrays(prefixes.offsets, prefixes.values),
                "n_foremost": short_prefixes.lengths,
                "centrality": 1023 * (n_shingles - n_shared) // n_shingles << 53
                | set_ids & (1 << 53) - 1,
            }

    set_sizes = doc_sets.select("set_id", "n_shingles").distinct()
    atoms_and_sizes = union_by_name(
        [
            atoms,
            set_sizes.withColumn(
                "bucket", F.pmod("set_id", F.lit(n_buckets)).cast("int")
            ),
        ]
    )
    schema = (
        "set_id long, n_shingles long, atoms binary, leading array<long>, n_foremost long, "
        "centrality long"
    )
    return map_batches(
        _partition_by_bucket(atoms_and_sizes, n_buckets), compute_prefixes, schema
    )


def _assemble_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Combine packed atom rows and size rows into the id, size and atoms of each set with atoms."""
    atom_rows = batch.select(["owners", "atoms"]).drop_null()
    size_rows = batch.select(["set_id", "n_shingles"]).drop_null().sort_by("set_id")
    owners = Ragged.from_bytes(atom_rows["owners"], "<i8").values
    atoms = Ragged.from_bytes(atom_rows["atoms"], ATOM_DTYPE).values
    set_ids, sets = _merge_atoms(owners, atoms["atom"], atoms["weight"])
    size_idx = size_rows["set_id"].to_numpy().searchsorted(set_ids)
    return set_ids, size_rows["n_shingles"].to_numpy()[size_idx], sets


def _assign_cells(sets: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Return a row per ``cell`` and ``set_id``, with the cell's ``blocks`` count and ``pivot``."""
    n_atoms = (F.octet_length("atoms") / ATOM_DTYPE.itemsize).alias("n_atoms")
    prefix_atoms = sets.select(
        "set_id", "centrality", "n_foremost", n_atoms, "leading"
    ).select("*", F.posexplode("leading").alias("position", "atom"))
    atom_cells = (
        prefix_atoms.groupBy("atom")
        .agg(
            F.min("centrality").alias("cell"),
            (
                (F.count("*") > 1) & F.bool_or(F.col("position") < F.col("n_foremost"))
            ).alias("open"),
        )
        .where("open")
    )
    assignments = join_skewed_aggregate(prefix_atoms, atom_cells, ["atom"])
    members = materialize(
        assignments.select("cell", "set_id", "centrality", "n_atoms").distinct()
    )
    pivot = F.min(F.struct("centrality", "set_id"))["set_id"].alias("pivot")
    cells = members.groupBy("cell").agg(_block_count(sizes).alias("blocks"), pivot)
    return materialize(
        join_skewed_aggregate(members, cells, ["cell"]).drop("centrality")
    )


def _block_count(sizes: TaskSizes) -> Column:
    load = F.greatest(
        F.count("*") / sizes.block_sets, F.sum("n_atoms") / sizes.block_atoms
    )
    return F.ceil(load).cast("int")


def _build_spanning_forests(
    sets: DataFrame, threshold: Fraction, sizes: TaskSizes
) -> DataFrame:
    """Return distinct pairs of a set (``node``) and a group of sets it connects to (``clique``).

    Each block of a cell is first self-joined together with the cell's most central set, the pivot.
    Sets connected to the pivot need no further comparison with each other, so a very large group
    of near duplicates takes linear work. Only sets not connected to the pivot go on to probe all
    blocks of their cell.
    """
    members = _assign_cells(sets, sizes)

    def bucket_by_set_id(count_col: str) -> Column:
        return F.pmod("set_id", count_col).cast("int")

    is_pivot = F.col("set_id") == F.col("pivot")
    block_ids = F.when(is_pivot, index_range(F.col("blocks"))).otherwise(
        F.array(bucket_by_set_id("blocks"))
    )
    self_join_cols = {"visit": F.lit(0), "stored": F.lit(True), "probes": F.lit(True)}
    within_block = members.withColumn("block", F.explode(block_ids)).withColumns(
        self_join_cols
    )
    forests = [materialize(_join_tiles(within_block, sets, threshold))]

    pivot_matches = forests[0].selectExpr("cell", "node AS set_id", "clique AS pivot")
    multi_block = members.where(F.col("blocks") > 1)
    unmatched = materialize(
        multi_block.where(~is_pivot).join(
            pivot_matches, pivot_matches.columns, "left_anti"
        )
    )
    if not unmatched.isEmpty():
        probe_block_counts = unmatched.groupBy("cell").agg(
            _block_count(sizes).alias("visits")
        )
        build_side = join_skewed_aggregate(
            multi_block, probe_block_counts, ["cell"]
        ).withColumns(
            {
                "block": bucket_by_set_id("blocks"),
                "visit": F.explode(index_range(F.col("visits"))),
            }
        )
        probe_side = join_skewed_aggregate(
            unmatched, probe_block_counts, ["cell"]
        ).withColumns(
            {
                "block": F.explode(index_range(F.col("blocks"))),
                "visit": bucket_by_set_id("visits"),
            }
        )
        cross_block = union_by_name(
            side.withColumns(
                {
                    "stored": F.lit(side is build_side),
                    "probes": F.lit(side is probe_side),
                }
            )
            for side in (build_side, probe_side)
        )
        forests.append(_join_tiles(cross_block, sets, threshold))
    return materialize(union_by_name(forests).select("clique", "node").distinct())


def _join_tiles(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run the similarity join per tile. A clique containing its cell's pivot takes the pivot's id."""
    tile_keys = ["cell", "block", "visit"]

    def join_sets(batches: Batches) -> Iterator[Columns]:
        for _, slices in iter_groups(batches, tile_keys):
            tile = pa.concat_batches(slices)
            build_idx, probe_idx = (
                np.flatnonzero(tile[flag_col].to_numpy(zero_copy_only=False))
                for flag_col in ("stored", "probes")
            )
            atoms = Ragged.from_bytes(tile["atoms"], ATOM_DTYPE)
            n_shingles = tile["n_shingles"].to_numpy()
            labels = link_sets(atoms, n_shingles, build_idx, probe_idx, threshold)
            has_match = np.bincount(labels)[labels] > 1
            set_ids = tile["set_id"].to_numpy()
            yield {
                "cell": tile["cell"].to_numpy()[has_match],
                "clique": set_ids[labels[has_match]],
                "node": set_ids[has_match],
            }

    tiles = (
        assignments.join(sets.select("set_id", "n_shingles", "atoms"), "set_id")
        .repartition(get_max_partitions(sets.sparkSession), *tile_keys)
        .sortWithinPartitions(*tile_keys, F.col("set_id") != F.col("pivot"), "set_id")
        .select(*tile_keys, "set_id", "n_shingles", "atoms", "stored", "probes")
    )
    return map_batches(tiles, join_sets, "cell long, clique long, node long")
