from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playledger.llm import prefix_tree
from playledger.llm.near_duplicates import (
    TaskSizes,
    drop_near_duplicates,
    near_duplicate_groups,
)
from playledger.llm.prefix_tree import ATOM_DTYPE, link_sets
from playledger.llm.ragged import Ragged, lengths_to_offsets
from tests.llm import brute_force
from tests.llm.corpora import edit_words, make_documents_df, random_prose

TINY_TASKS = TaskSizes(
    bucket_shingles=9000, common_from=20, most_common=60, block_sets=12
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([0.3, 0.5, 0.8, 1]),
    st.sampled_from([20, 1 << 20]),
)
def test_prefix_tree_join_matches_brute_force_connected_components(
    members, threshold, table_cells
):
    atoms = np.array(
        [(atom, atom % 3 + 1) for atom_ids, _ in members for atom in sorted(atom_ids)],
        ATOM_DTYPE,
    )
    sets = Ragged(atoms, lengths_to_offsets([len(atom_ids) for atom_ids, _ in members]))
    expanded_sets = [
        frozenset([(atom, i) for atom in atom_ids for i in range(atom % 3 + 1)])
        | frozenset(("own", set_id, i) for i in range(num_unique))
        for set_id, (atom_ids, num_unique) in enumerate(members)
    ]
    set_ids = np.arange(len(members))
    sizes = np.array([len(elements) for elements in expanded_sets])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "_TABLE_CELLS", table_cells)
        labels = link_sets(sets, sizes, set_ids, set_ids, Fraction(str(threshold)))
    assert labels.tolist() == brute_force.connected_components(expanded_sets, threshold)


@pytest.fixture
def copies(rows, chance, words) -> list[tuple]:
    """Return the base rows plus a large loose cluster, an edit chain, duplicates, shared passages and borderline pairs."""
    original, passage, chain_text = (
        random_prose(chance, words, count) for count in (150, 60, 200)
    )
    texts = [edit_words(chance, original, chance.randint(0, 6)) for _ in range(120)]
    texts += [chain_text := edit_words(chance, chain_text, 2) for _ in range(25)]
    texts += [original.upper()] * 60
    texts += [
        f"{passage} {random_prose(chance, words, chance.randint(1, 40))}"
        for _ in range(60)
    ]
    texts += [edit_words(chance, text, 1) for _, text in rows if text]
    unique_words = [f"n{i}" for i in range(103)]
    texts += [" ".join(unique_words[:count]) for count in (103, 88, 75, 63)]
    chance.shuffle(texts)
    return [*rows, *enumerate(texts, 2000)]


@pytest.mark.parametrize(
    "width, threshold, sizes",
    [(4, 0.85, TaskSizes()), (4, 0.85, TINY_TASKS), (5, 0.8, TINY_TASKS)],
)
def test_groups_match_brute_force(spark, copies, width, threshold, sizes):
    documents = make_documents_df(spark, copies).withColumns(
        {"key": F.lit(1), "set_id": F.lit("clash")}
    )
    groups = near_duplicate_groups(documents, width, threshold, sizes).collect()
    assert Counter(map(tuple, groups)) == brute_force.near_duplicate_groups(
        copies, width, threshold
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark, copies):
    rows = [*copies, (7000, ""), (7000, "")]
    conflicting_columns = {"row": F.lit(1), "key": F.create_map(F.lit(1), "text")}
    documents = make_documents_df(spark, rows).withColumns(conflicting_columns)
    deduplicated_df = drop_near_duplicates(documents)
    groups = brute_force.near_duplicate_groups(list(dict.fromkeys(rows)), 5, 0.8)
    assert deduplicated_df.dtypes == documents.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        doc_id for doc_id, _, min_doc_id, _ in groups.elements() if doc_id == min_doc_id
    )
