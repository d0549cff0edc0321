"""Jaccard similarity join over a bounded number of sets, using a single prefix tree traversal.

A set is represented by its size and a sorted list of weighted *atoms*. An atom's weight is the
number of elements it represents; elements unique to one set are omitted and count only in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from playledger.llm.ragged import Ragged, lengths_to_offsets, iter_runs

ATOM_DTYPE = np.dtype([("atom", "<u8"), ("weight", "<u4")])

# Probes are batched so that the atom-by-probe membership matrix has at most this many cells.
_TABLE_CELLS = 1 << 25


@dataclass
class _Node:
    """A tree node holding the sets that share a prefix, which ends with the atoms in ``edge``."""

    edge: np.ndarray
    below: np.ndarray
    ending: np.ndarray
    # Pruning bounds over the sets in this subtree: the minimum cost (scaled set size), and the
    # maximum of a set's remaining weight minus its cost.
    least_demand: int
    most_spare: int
    children: list["_Node"] = field(default_factory=list)


def link_sets(
    sets: Ragged,
    sizes: np.ndarray,
    stored: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    A set in ``stored`` and one in ``probes`` are linked if their Jaccard similarity is at least
    ``threshold``. Probes traverse the tree together, so the overlap with a shared prefix is
    computed once. A subtree is pruned for a probe when the probe's suffix, or the suffix of every
    set in the subtree, is too short to reach the threshold, or when the probe is already connected
    to all those sets.
    """
    # For a threshold of p/q, two sets match if (p + q) * overlap >= p * (sum of their sizes).
    # Weights are scaled by (p + q), and a set's cost is its size scaled by p.
    _, first_indices, ranks = np.unique(
        sets.values["atom"], return_index=True, return_inverse=True
    )
    weights = sets.values["weight"][first_indices].astype(np.int64)
    weights *= threshold.numerator + threshold.denominator
    costs = sizes * threshold.numerator
    paths = Ragged(ranks, sets.offsets)

    labels = np.arange(len(sets))
    if len(stored):
        root = _build_tree(paths, stored, weights, costs)
        batch_size = max(1, _TABLE_CELLS // max(1, len(weights)))
        for start in range(0, len(probes), batch_size):
            batch = probes[start : start + batch_size]
            for linked in _probe_tree(
                root, paths.take(batch), batch, weights, costs, labels
            ):
                merge_mask = np.zeros(len(labels), bool)
                merge_mask[labels[linked]] = True
                labels[merge_mask[labels]] = merge_mask.argmax()
    return labels


def _build_tree(
    paths: Ragged, stored: np.ndarray, weights: np.ndarray, costs: np.ndarray
) -> _Node:
    """Build the prefix tree of the stored sets, compressing single-child chains into one edge."""
    sorted_ids = np.array(
        sorted(stored, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    )
    slack = Ragged(weights[paths.values], paths.offsets).sums() - costs
    lengths = paths.lengths
    roots: list[_Node] = []
    stack = [(sorted_ids, 0, roots)]
    while stack:
        set_ids, depth, siblings = stack.pop()
        first = paths[set_ids[0]]
        last = paths[set_ids[-1]]
        mismatches = np.flatnonzero(first[: len(last)] != last[: len(first)])
        end = mismatches[0] if len(mismatches) else len(first)
        ends_here = lengths[set_ids] == end
        max_slack = slack[set_ids].max() - weights[first[:end]].sum()
        node = _Node(
            first[depth:end],
            set_ids,
            set_ids[ends_here],
            costs[set_ids].min(),
            max_slack,
        )
        siblings.append(node)
        longer_ids = set_ids[~ends_here]
        for start, stop in iter_runs(paths.values[paths.offsets[longer_ids] + end]):
            stack.append((longer_ids[start:stop], end, node.children))
    return roots[0]


def _probe_tree(
    root: _Node,
    paths: Ragged,
    probes: np.ndarray,
    weights: np.ndarray,
    costs: np.ndarray,
    labels: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each matched stored set with its probes. ``labels`` may change between yields."""
    probe_indices = paths.owners()
    has_atom = np.zeros((len(weights), len(probes)), bool)
    has_atom[paths.values, probe_indices] = True
    atom_keys = probe_indices * len(weights) + paths.values
    cumulative_weights = lengths_to_offsets(weights[paths.values])
    end_weights = cumulative_weights[paths.offsets[1:]]

    # A probe's score is its scaled overlap with the current prefix, minus its own cost.
    stack = [(root, np.arange(len(probes)), -costs[probes])]
    while stack:
        node, active, scores = stack.pop()
        label = labels[node.below[0]]
        if (labels[node.below] == label).all():
            unlinked = labels[probes[active]] != label
            active, scores = active[unlinked], scores[unlinked]
        if len(active) and len(node.edge):
            scores = scores + np.einsum(
                "i,ij", weights[node.edge], has_atom[node.edge][:, active]
            )
            suffix_starts = atom_keys.searchsorted(
                active * len(weights) + node.edge[-1], "right"
            )
            remaining = end_weights[active] - cumulative_weights[suffix_starts]
            can_match = (
                scores + np.minimum(remaining - node.least_demand, node.most_spare) >= 0
            )
            active, scores = active[can_match], scores[can_match]
        if not len(active):
            continue
        for set_id in node.ending:
            matches = active[scores >= costs[set_id]]
            if len(matches):
                yield np.append(probes[matches], set_id)
        stack += [(child, active, scores) for child in node.children]
