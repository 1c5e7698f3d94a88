"""Build bottom-k sketches of shingle sets and compare blocks of sketches within a task.

A sketch holds the k smallest values of one hash function over a set. Together, the sketches of two sets contain all
hashes of their union up to some bound, which is a uniform sample of the union. The fraction of that sample present in
both sets estimates the Jaccard similarity. The comparison is exact when both sketches contain their entire sets.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from churnforge.llm.words import (
    TokenizedTexts,
    expand_group_indices,
    list_array,
    run_bounds,
    struct_array,
)

# Maximum probability that the sketch comparison rejects a pair whose similarity is at the threshold.
FALSE_NEGATIVE_RATE = 1e-9

_MATRIX_CELLS = 1 << 22


def sketch_texts(shingle_words: int, k: int | None, texts: list[bytes]) -> pa.Array:
    """Return each text's distinct shingle count as `size` and `k` smallest hashes (all if `k` is None) as `values`."""
    tokens = TokenizedTexts(texts, lower=True)
    shingle_starts, hashes = tokens.shingles(shingle_words)
    text_indices = tokens.owner[shingle_starts]
    hash_sets = [np.empty(0, np.int64)] * len(texts)
    bounds = run_bounds(text_indices).tolist()
    for start, end in zip(bounds, bounds[1:]):
        values = np.sort(hashes[start:end].view(np.int64))
        hash_sets[text_indices[start]] = values[run_bounds(values)[:-1]]
    sketches = [values[:k] for values in hash_sets]
    sketch_array = list_array(
        np.array([len(sketch) for sketch in sketches]), np.concatenate(sketches)
    )
    return struct_array(
        size=np.array([len(values) for values in hash_sets]), values=sketch_array
    )


def min_shared_values(sample_size: int, threshold: Fraction) -> int:
    """Return the overlap in a union sample that similar sets reach with probability >= `1 - FALSE_NEGATIVE_RATE`."""
    if threshold == 1:
        return sample_size
    cdf = 0.0
    for overlap in range(sample_size + 1):
        log_binom = (
            math.lgamma(sample_size + 1)
            - math.lgamma(overlap + 1)
            - math.lgamma(sample_size - overlap + 1)
        )
        cdf += math.exp(
            log_binom
            + overlap * math.log(threshold)
            + (sample_size - overlap) * math.log(1 - threshold)
        )
        if cdf > FALSE_NEGATIVE_RATE:
            return overlap
    return sample_size


def cluster_blocks(threshold: Fraction, k: int, blocks: pa.Array) -> pa.Array:
    """Cluster each list of `centrality, node, size, values` structs by similarity, dropping members with no match.

    Clusters are the connected components of similar pairs within a block. `root` is the cluster's first node in the
    list and `smallest` is its minimum node. Each member yields at most one row, regardless of the number of pairs.
    """
    min_overlap = np.array(
        [min_shared_values(sample_size, threshold) for sample_size in range(2 * k + 1)]
    )
    *fields, value_lists = blocks.flatten().flatten()
    centrality, nodes, sizes, values = (
        field.to_numpy() for field in (*fields, value_lists.flatten())
    )
    block_offsets, value_offsets = (
        lists.offsets.to_numpy() - lists.offsets[0].as_py()
        for lists in (blocks, value_lists)
    )
    roots = nodes.copy()
    min_nodes = nodes.copy()
    has_match = np.zeros(len(nodes), bool)
    for start, end in zip(block_offsets.tolist(), block_offsets[1:].tolist()):
        lengths = np.diff(value_offsets[start : end + 1])
        is_similar = _similar_pair_mask(
            values[value_offsets[start] : value_offsets[end]],
            lengths,
            sizes[start:end],
            threshold,
            min_overlap,
        )
        has_match[start:end] = is_similar.sum(axis=1) > 1
        root_indices = start + _label_components(is_similar)
        np.minimum.at(min_nodes, root_indices, nodes[start:end])
        roots[start:end], min_nodes[start:end] = (
            nodes[root_indices],
            min_nodes[root_indices],
        )
    counts = np.diff(np.concatenate([[0], np.cumsum(has_match)])[block_offsets])
    clustered = struct_array(
        centrality=centrality, node=nodes, root=roots, smallest=min_nodes
    )
    return list_array(counts, clustered.filter(has_match))


def _pairwise_intersection_sizes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in chunks."""
    order = np.argsort(values)
    value_counts = np.diff(run_bounds(values[order]))
    set_indices = expand_group_indices(lengths)[0][order][
        np.repeat(value_counts > 1, value_counts)
    ]
    value_indices, _ = expand_group_indices(value_counts[value_counts > 1])
    overlap = np.zeros((len(lengths), len(lengths)), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // len(lengths))
    chunk_bounds = run_bounds(value_indices // chunk_width).tolist()
    for start, end in zip(chunk_bounds, chunk_bounds[1:]):
        incidence = np.zeros(
            (len(lengths), value_indices[end - 1] % chunk_width + 1), np.float32
        )
        incidence[set_indices[start:end], value_indices[start:end] % chunk_width] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, lengths)
    return overlap


def _similar_pair_mask(
    values: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    min_overlap: np.ndarray,
) -> np.ndarray:
    """Flag pairs that may meet the Jaccard threshold based on their union sketch. Exact if both sets are complete."""
    overlap = _pairwise_intersection_sizes(values, lengths)
    is_complete = lengths == sizes
    exact_mask = threshold.denominator * overlap >= threshold.numerator * (
        sizes[:, None] + sizes - overlap
    )
    if is_complete.all():
        return exact_mask
    end_offsets = np.cumsum(lengths)
    upper_bounds = np.where(
        is_complete, np.iinfo(np.int64).max, values[end_offsets - 1]
    )
    sample_counts = np.array(
        [
            np.searchsorted(sketch, upper_bounds, "right")
            for sketch in np.split(values, end_offsets[:-1])
        ]
    )
    candidate_mask = overlap >= min_overlap[sample_counts + sample_counts.T - overlap]
    size_mask = threshold.denominator * sizes[:, None] >= threshold.numerator * sizes
    return np.where(
        is_complete[:, None] & is_complete,
        exact_mask,
        candidate_mask & size_mask & size_mask.T,
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
