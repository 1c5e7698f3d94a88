"""Histogram-based random forest training for large datasets.

MLlib stores two numbers per (row, tree) pair and processes each pair individually at every depth. Here each row is
stored once, in blocks, with one byte per feature. Each depth is one Spark job: tasks build histograms of their blocks
by tree, node, bin and class, and the histograms are then aggregated by tree to find each node's best split.

Only the smaller of two sibling nodes is counted, across all features; the other's histogram is derived by subtraction
from the parent's. If the matrix is too wide for that, every node is counted, but only for its candidate features.

All rows are used. A row's bootstrap count for each tree is derived from its id and the seed, and counts are integers,
so the forest is independent of row order and partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

import churnforge
from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.ml.baselines import ClassBalance
from churnforge.ml.trees import (
    MAX_DEPTH,
    PackedFeatureLayout,
    Node,
    weighted_gini_impurity,
    route_rows_to_nodes,
)
from churnforge.operators.ordering import with_running_totals
from churnforge.runtime.scratch import cached, checkpoint, materialize
from churnforge.runtime.session import session_defaults

# Blocks are small enough to distribute evenly across partitions. Each task holds about 200 MB of them.
_BLOCK_ROWS = 10_000
_CELLS_PER_TASK = 160_000_000

# With any lower byte limit, Spark recomputes the batch size after each row, which costs more than sending the row.
# Matrix rows are fixed-width, so the row count limit is sufficient.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BUILDING_BLOCKS = {
    _BATCH_BYTES: str(2**31 - 1),
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
}
_READING_BLOCKS = {_BATCH_BYTES: "1m"}

# Small chunks of rows fit in the CPU cache. The more nodes share a chunk, the larger it needs to be.
_STRETCH_ROWS = 2**16
_PRODUCT_ROWS = 2**9
# A bootstrap count fits in this many bits. Out-of-bag rows get a node index beyond all splittable nodes.
_TIMES_BITS = 4
_NOT_DRAWN = np.uint8(2 ** (MAX_DEPTH - 1))

# Features in a bundle are counted together, by bin combination. Each tree has this many counters per bundle,
# so with 100 trees a bundle takes about 6.5 MB per task.
_BUNDLE_COUNTERS = 2**14
_MAX_BUNDLES = 32

_BLOCK = "tickets binary, labels binary, bins binary"
_COUNTS = "tree bigint, counts binary"
_SPLITS = "tree bigint, node bigint, column bigint, last_bin bigint, below array<bigint>, above array<bigint>"

# A split is (feature index, last bin routed left). This leaf sentinel routes all rows left, as no bin exceeds 255.
_NO_SPLIT = (0, 255)


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes of all trees at one depth. Node n at depth d has children n and n + 2^d."""

    # One odd multiplier per tree, which maps a row hash to a tree-specific random number.
    multipliers: np.ndarray
    # Splits chosen so far, indexed by (tree, node) in level order.
    splits: np.ndarray
    # Candidate features for each node, indexed by (tree, slot, node).
    candidates: np.ndarray
    bins: int

    @property
    def shape(self) -> tuple[int, ...]:
        """Shape of the histogram array: (tree, slot, node, class, bin)."""
        return *self.candidates.shape, 2, self.bins


def fit_random_forest(
    matrix: DataFrame,
    balance: ClassBalance,
    estimator: RandomForestClassifier,
    values: DataFrame | None = None,
) -> list[Node]:
    """Fit a class-balanced forest on rows of `customer_id`, `churn` and any number of non-null feature columns.

    `estimator` supplies the number of trees, max depth (up to 8), min rows per leaf, max bins (up to 255) and the
    seed. Trees sample rows with replacement and split by Gini impurity, considering sqrt(num_features) per node.
    Pass precomputed `count_values` output for the numeric features as `values` to avoid an extra scan.
    """
    cloudpickle.register_pickle_by_value(churnforge)
    spark = matrix.sparkSession
    num_features = len(matrix.columns) - 2
    num_trees = estimator.getNumTrees()
    feature_cols = [f"cell_{index}" for index in range(num_features)]
    rows = matrix.toDF(CUSTOMER_ID, CHURN, *feature_cols)
    thresholds = _compute_split_thresholds(
        rows, feature_cols, balance, estimator.getMaxBins(), values
    )
    weights = np.array(balance.weights)
    min_leaf_rows = estimator.getMinInstancesPerNode()
    sizes = np.array([len(cuts) + 1 for cuts in thresholds])
    is_wide = len(_bundle_features(sizes, 2 ** (MAX_DEPTH - 1))) > _MAX_BUNDLES

    # The train/test split hashes the same seed and id; the salt keeps bootstrap sampling independent of it.
    row_hash = F.xxhash64(
        F.lit("resampling"), F.lit(estimator.getSeed()).cast("bigint"), CUSTOMER_ID
    )
    layout = PackedFeatureLayout(
        [data_type == "boolean" for _, data_type in rows.dtypes[2:]]
    )
    packed_df = rows.select(
        row_hash, CHURN, *layout.pack([F.col(name) for name in feature_cols])
    )
    binned_df = packed_df.mapInArrow(
        partial(_pack_binned_blocks, thresholds, layout), _BLOCK
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        balance.rows * num_features / _CELLS_PER_TASK / num_cores
    )

    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    multipliers = rng.integers(2**64, size=num_trees, dtype=np.uint64) | np.uint64(1)
    splits = np.empty((num_trees, 0, 2), np.int16)
    splits_by_node = {}
    parents = None
    left_is_smaller = np.empty((num_trees, 0), bool)
    with _cached_blocks(binned_df.repartition(num_partitions)) as blocks:
        for depth in range(estimator.getMaxDepth()):
            shuffled = (
                rng.random((num_trees, num_features, 2**depth))
                .argsort(axis=1)
                .astype(np.int16)
            )
            level = _TreeLevel(
                multipliers,
                splits,
                shuffled[:, : math.ceil(math.sqrt(num_features))],
                estimator.getMaxBins(),
            )
            if is_wide:
                best_splits_df = _split_level(blocks, level, weights, min_leaf_rows)
            else:
                histogram_fn = (
                    partial(_compute_smaller_child_histograms, left_is_smaller)
                    if depth
                    else _compute_root_histograms
                )
                counts_df = blocks.mapInArrow(
                    partial(histogram_fn, level, sizes), _COUNTS
                )
                parents = materialize(
                    _split_siblings(
                        counts_df, parents, level, sizes, weights, min_leaf_rows
                    ),
                    "nodes",
                )
                best_splits_df = parents.drop("counts")
            level_splits = np.full((num_trees, 2**depth, 2), _NO_SPLIT, np.int16)
            left_is_smaller = np.zeros((num_trees, 2**depth), bool)
            # Collects at most one row per node in this level.
            for split in best_splits_df.collect():
                level_splits[split.tree, split.node] = split.column, split.last_bin
                left_is_smaller[split.tree, split.node] = sum(split.below) < sum(
                    split.above
                )
                splits_by_node[split.tree, depth, split.node] = split
            splits = np.concatenate([splits, level_splits], axis=1)
            left_is_smaller &= level_splits[..., 1] != _NO_SPLIT[1]

    def build_subtree(tree: int, depth: int, node: int, counts: list[int]) -> Node:
        split = splits_by_node.get((tree, depth, node))
        if split is None:
            return Node.leaf(counts, weights)
        leaf = Node.leaf(np.add(split.below, split.above), weights)
        if (split.column, split.last_bin) == _NO_SPLIT:
            return leaf
        left = build_subtree(tree, depth + 1, node, split.below)
        right = build_subtree(tree, depth + 1, node + 2**depth, split.above)
        return leaf.divided(
            split.column, thresholds[split.column][split.last_bin], left, right
        )

    return [build_subtree(tree, 0, 0, [0, 0]) for tree in range(num_trees)]


def count_values(rows: DataFrame, numbers: list[str]) -> DataFrame:
    """Count `stayers` and `churners` per `value` of each numeric column. `place` is the column's index in `numbers`."""
    features = F.array(*(F.col(name).cast("double") for name in numbers)).cast(
        "array<double>"
    )
    class_counts = (
        F.count_if(F.col(CHURN) == label).alias(name)
        for label, name in enumerate(["stayers", "churners"])
    )
    return (
        rows.select(CHURN, F.posexplode(features).alias("place", "value"))
        .groupBy("place", "value")
        .agg(*class_counts)
    )


def _compute_split_thresholds(
    rows: DataFrame,
    feature_cols: list[str],
    balance: ClassBalance,
    bins: int,
    values: DataFrame | None = None,
) -> list[list[float]]:
    """Return each feature's midpoints between distinct values, or between quantiles if it has over `bins` values.

    Quantiles weight both classes equally. Boolean features use a fixed threshold and are not counted.
    """
    dtypes = dict(rows.dtypes)
    numeric_cols = [name for name in feature_cols if dtypes[name] != "boolean"]
    values = count_values(rows, numeric_cols) if values is None else values
    class_counts = (F.sum(name).alias(name) for name in ("stayers", "churners"))
    counts_df = checkpoint(
        values.groupBy("place", "value").agg(*class_counts).withColumn("one", F.lit(1))
    )
    running_totals = {
        "rank": "one",
        "stayers_so_far": "stayers",
        "churners_so_far": "churners",
    }
    stayers, churners = (
        F.col(f"{name}_so_far") - F.col(name) / 2 for name in ("stayers", "churners")
    )
    cdf = (stayers * balance.weights[0] + churners * balance.weights[1]) / balance.rows
    # Keep the lowest values separate and merge the rest by quantile, to collect at most 2 * `bins` rows per feature.
    ranges = (
        with_running_totals(counts_df, ["value"], running_totals, ["place"])
        .groupBy(
            "place",
            F.least("rank", F.lit(bins + 1)).alias("rank"),
            F.floor(cdf * bins).alias("quantile"),
        )
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .collect()
    )
    midpoints = {}
    for index, name in enumerate(numeric_cols):
        col_ranges = sorted(row for row in ranges if row.place == index)
        boundaries = (
            (a, b)
            for a, b in pairwise(col_ranges)
            if col_ranges[-1].rank <= bins or a.quantile != b.quantile
        )
        midpoints[name] = [(a.high + b.low) / 2 for a, b in boundaries]
    return [midpoints.get(name, [0.5]) for name in feature_cols]


def _bin_indices(cuts: list[float], values: np.ndarray) -> np.ndarray:
    """Count the `cuts` below each value, treating NaN as largest. With so few cuts, a scan beats binary search."""
    bins = np.zeros(len(values), np.uint8)
    for cut in filterfalse(math.isnan, np.array(cuts)):
        bins += (~(values <= cut)).view(np.uint8)
    return bins


def _pack_binned_blocks(
    thresholds: list[list[float]],
    layout: PackedFeatureLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each value with its bin index and pack the rows into columnar blocks.

    Block boundaries are independent of the input batch size, so a lost block is recomputed with the same rows.
    """

    def build_block(table: pa.Table) -> pa.RecordBatch:
        row_hashes, labels, *packed = (column.to_numpy() for column in table.columns)
        bins = np.stack(list(map(_bin_indices, thresholds, layout.unpack(packed))))
        arrays = {
            "tickets": row_hashes,
            "labels": labels.astype(np.uint8),
            "bins": bins,
        }
        return pa.RecordBatch.from_pydict(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= _BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            yield build_block(table.slice(0, _BLOCK_ROWS))
            buffer = table.slice(_BLOCK_ROWS).to_batches()
    if any(map(len, buffer)):
        yield build_block(pa.Table.from_batches(buffer))


@contextmanager
def _cached_blocks(blocks: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the blocks, and configure actions inside the context to read them in small Arrow batches."""
    with ExitStack() as stack:
        with session_defaults(blocks.sparkSession, _BUILDING_BLOCKS):
            stack.enter_context(cached(blocks)).count()
        with session_defaults(blocks.sparkSession, _READING_BLOCKS):
            yield blocks


def _split_siblings(
    counts_df: DataFrame,
    parents: DataFrame | None,
    level: _TreeLevel,
    sizes: np.ndarray,
    weights: np.ndarray,
    min_leaf_rows: int,
) -> DataFrame:
    """Return the same splits as `_split_level`, plus each node's `counts` for all features, by histogram subtraction.

    `counts_df` holds the smaller siblings' histograms. `parents` is the previous depth's result, or None for the roots.
    """
    total_bins = int(sizes.sum())
    bins = np.arange(level.bins)
    # Indexed by (feature, bin): whether the feature has that bin, and its offset in the concatenated histogram.
    bin_mask = bins < sizes[:, None]
    bin_offsets = ((sizes.cumsum() - sizes)[:, None] + bins) * bin_mask

    def select_splits(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        num_nodes = level.candidates.shape[2]
        counts = np.zeros((num_nodes, 2, total_bins), np.int64)
        left = counts[: num_nodes // 2]
        right = counts[num_nodes // 2 :]
        # Accumulate the partial histograms in the right half; each parent's split then determines the actual side.
        for partial_counts, node in zip(group["counts"], group["node"]):
            if not node.is_valid:
                right += np.frombuffer(partial_counts.as_buffer(), np.int32).reshape(
                    right.shape
                )
        for parent in group.filter(group["node"].is_valid()).to_pylist():
            node = parent["node"]
            smaller = right[node].copy()
            larger = (
                np.frombuffer(parent["counts"], np.int64).reshape(smaller.shape)
                - smaller
            )
            left_is_smaller = sum(parent["below"]) < sum(parent["above"])
            left[node], right[node] = (
                (smaller, larger) if left_is_smaller else (larger, smaller)
            )

        candidates = level.candidates[tree]
        candidate_counts = (
            counts[np.arange(num_nodes)[:, None], :, bin_offsets[candidates]]
            * bin_mask[candidates][..., None]
        )
        best_splits = _find_best_splits(
            candidate_counts.swapaxes(2, 3), candidates, weights, min_leaf_rows
        )
        serialized_counts = pa.array(
            [counts[node].tobytes() for node in best_splits["node"]], pa.binary()
        )
        return pa.table(
            {
                "tree": np.full(len(serialized_counts), tree),
                **best_splits,
                "counts": serialized_counts,
            }
        )

    histograms_df = counts_df.withColumn("node", F.lit(None).cast("bigint"))
    if parents is not None:
        histograms_df = histograms_df.unionByName(
            parents.filter(F.col("last_bin") != _NO_SPLIT[1]), allowMissingColumns=True
        )
    return _group_by_tree(histograms_df).applyInArrow(
        select_splits, f"{_SPLITS}, counts binary"
    )


def _split_level(
    blocks: DataFrame, level: _TreeLevel, weights: np.ndarray, min_leaf_rows: int
) -> DataFrame:
    """Return the best split for each non-empty node, with the class counts `below` and `above` the threshold."""

    def select_splits(group: pa.Table) -> pa.Table:
        counts = np.zeros(level.shape[1:], np.int64)
        for partial_counts in group["counts"]:
            counts += np.frombuffer(partial_counts.as_buffer(), np.int32).reshape(
                counts.shape
            )
        best_splits = _find_best_splits(
            counts,
            level.candidates[tree := group["tree"][0].as_py()],
            weights,
            min_leaf_rows,
        )
        return pa.table(
            {"tree": np.full(len(best_splits["node"]), tree), **best_splits}
        )

    return _group_by_tree(
        blocks.mapInArrow(partial(_count_sampled_rows, level), _COUNTS)
    ).applyInArrow(select_splits, _SPLITS)


def _group_by_tree(counts_df: DataFrame) -> GroupedData:
    # Repartition explicitly: the histograms compress so well that AQE would coalesce all trees into one partition.
    return counts_df.repartition(
        counts_df.sparkSession.sparkContext.defaultParallelism, "tree"
    ).groupBy("tree")


def _poisson_lookup_table() -> np.ndarray:
    """Build an inverse CDF table that maps a uniform 16-bit integer to a Poisson(1) bootstrap count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _bundle_features(sizes: np.ndarray, groups: int) -> list[list[int]]:
    """Bundle features with `sizes` bins, first-fit decreasing, within the counter limit for `groups` row groups."""
    bundles = []
    max_combinations = _BUNDLE_COUNTERS // groups
    for column in np.argsort(-sizes, kind="stable").tolist():
        first_fit = next(
            (
                bundle
                for bundle in bundles
                if sizes[bundle].prod() * sizes[column] <= max_combinations
            ),
            None,
        )
        if first_fit is None:
            bundles.append([column])
        else:
            first_fit.append(column)
    return bundles


def _compute_root_histograms(
    level: _TreeLevel, sizes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's root histogram for one partition, by (class, bin). The features' `sizes` bins are concatenated.

    Roots differ only in bootstrap counts, so one matrix product covers all trees. Its sums are small enough to be exact.
    """
    columns = np.arange(len(sizes)).repeat(sizes)
    bin_ids = np.concatenate(list(map(np.arange, sizes))).astype(np.uint8)
    counts = np.zeros((len(level.multipliers), 2, len(bin_ids)), np.int32)
    poisson_table = _poisson_lookup_table().astype(np.float32)
    for row_hashes, labels, bins in _iter_block_chunks(batches, _STRETCH_ROWS):
        edges = {
            *range(0, len(labels), _PRODUCT_ROWS),
            np.count_nonzero(labels == 0),
            len(labels),
        }
        for start, stop in pairwise(sorted(edges)):
            random_values = level.multipliers[:, None] * row_hashes[start:stop]
            random_values >>= np.uint64(48)
            in_bin = (bins[columns, start:stop] == bin_ids[:, None]).astype(np.float32)
            counts[:, labels[stop - 1]] += (
                poisson_table.take(random_values.view(np.int64)) @ in_bin.T
            ).astype(np.int32)
    yield from _to_count_batches(counts)


def _compute_smaller_child_histograms(
    left_is_smaller: np.ndarray,
    level: _TreeLevel,
    sizes: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's smaller-child histograms for one partition, indexed by (parent, class, bin).

    `left_is_smaller` is indexed by (tree, parent). The bin layout matches `_compute_root_histograms`.
    """
    num_trees, num_parents = left_is_smaller.shape
    bundles = _bundle_features(sizes, 2 * num_parents)
    poisson_table = _poisson_lookup_table().astype(np.int32)
    in_bag_threshold = np.uint64(np.count_nonzero(poisson_table == 0)) << np.uint64(48)
    max_combinations = max(sizes[bundle].prod() for bundle in bundles)
    counters = np.zeros(
        (num_trees, len(bundles), 2 * num_parents, max_combinations), np.int32
    )

    # Invert parent splits where needed, so the smaller children occupy the second half of the node indices.
    inverted = np.pad(
        left_is_smaller, ((0, 0), (level.splits.shape[1] - num_parents, 0))
    )
    unique_splits, split_indices = np.unique(
        np.dstack([level.splits, inverted]).reshape(-1, 3), axis=0, return_inverse=True
    )
    split_indices = split_indices.reshape(inverted.shape)
    for row_hashes, labels, bins in _iter_block_chunks(batches, 2 * _STRETCH_ROWS):
        masks = (
            bins[column] <= last_bin if invert else bins[column] > last_bin
            for column, last_bin, invert in unique_splits.tolist()
        )
        goes_right = np.array(list(map(np.packbits, masks)))
        combinations = np.array(
            [_encode_bundle_bins(bins[bundle], sizes[bundle]) for bundle in bundles]
        )
        random_values = np.empty_like(row_hashes)
        for tree, multiplier in enumerate(level.multipliers):
            nodes = route_rows_to_nodes(
                goes_right, split_indices[tree], len(row_hashes)
            )
            np.multiply(row_hashes, multiplier, out=random_values)
            rows = np.flatnonzero(
                (random_values >= in_bag_threshold) & (nodes >= num_parents)
            )
            bootstrap_counts = poisson_table.take(
                (random_values.take(rows) >> np.uint64(48)).view(np.int64)
            )
            groups = ((nodes - np.uint8(num_parents)) * np.uint8(2) + labels).take(rows)
            _add_combinations(
                counters[tree],
                groups,
                combinations.take(rows, axis=1, mode="wrap"),
                bootstrap_counts,
            )
    yield from _to_count_batches(
        _unbundle_counts(tree_counters, bundles, sizes) for tree_counters in counters
    )


def _encode_bundle_bins(bins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each row's bins for one feature bundle as a single mixed-radix integer."""
    codes = np.zeros(bins.shape[1], np.uint16)
    for feature_bins, size in zip(bins, sizes.tolist()):
        codes *= size
        codes += feature_bins
    return codes


def _add_combinations(
    counters: np.ndarray,
    groups: np.ndarray,
    combinations: np.ndarray,
    times: np.ndarray,
) -> None:
    """Add each row's bootstrap count (`times`) to one tree's counters, by bundle, group and bin combination."""
    offsets = groups.astype(np.uint16) * np.uint16(counters.shape[2])
    for bundle_counters, indices in zip(
        counters.reshape(len(counters), -1), combinations + offsets
    ):
        np.add.at(bundle_counters, indices.astype(np.intp), times)


def _unbundle_counts(
    counters: np.ndarray, bundles: list[list[int]], sizes: np.ndarray
) -> np.ndarray:
    """Marginalize (bundle, group, combination) counts into (group, bin) histograms, concatenated in feature order."""
    histograms = {}
    for bundle, bundle_counters in zip(bundles, counters):
        remaining = bundle_counters[:, : sizes[bundle].prod()]
        for column in bundle:
            remaining = remaining.reshape(len(bundle_counters), sizes[column], -1)
            histograms[column], remaining = remaining.sum(
                axis=2, dtype=np.int32
            ), remaining.sum(axis=1, dtype=np.int32)
    return np.concatenate([histograms[column] for column in range(len(sizes))], axis=1)


def _count_sampled_rows(
    level: _TreeLevel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's candidate feature histograms over its bootstrap sample of one partition."""
    counts = np.zeros(level.shape, np.int32)
    poisson_table = _poisson_lookup_table()
    unique_splits, split_indices = np.unique(
        level.splits.reshape(-1, 2), axis=0, return_inverse=True
    )
    split_indices = split_indices.reshape(level.splits.shape[:2])
    for row_hashes, labels, bins in _iter_block_chunks(
        batches, _STRETCH_ROWS * math.isqrt(level.candidates.shape[2])
    ):
        goes_right = np.array(
            [
                np.packbits(bins[column] > last_bin)
                for column, last_bin in unique_splits.tolist()
            ]
        )
        bits, flags = _pack_binary_features(bins)
        cells = bins + labels * np.array(
            [level.bins], np.min_scalar_type(2 * level.bins)
        )
        random_values = np.empty_like(row_hashes)
        for tree, multiplier in enumerate(level.multipliers):
            np.multiply(row_hashes, multiplier, out=random_values)
            random_values >>= np.uint64(48)
            bootstrap_counts = poisson_table.take(random_values.view(np.int64))
            nodes = route_rows_to_nodes(
                goes_right, split_indices[tree], len(row_hashes)
            )
            rows, edges = _group_sampled_rows(
                nodes, labels, bootstrap_counts, level.candidates.shape[2]
            )
            _add_counts(
                counts[tree],
                level.candidates[tree],
                rows,
                edges,
                bootstrap_counts.take(rows),
                cells,
                bits,
                flags,
            )
    yield from _to_count_batches(counts)


def _to_count_batches(counts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for tree, tree_counts in enumerate(counts):
        yield pa.RecordBatch.from_pydict(
            {"tree": [tree], "counts": [tree_counts.tobytes()]}
        )


def _iter_block_chunks(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield one partition's row hashes, labels and bins in chunks of several blocks, each sorted by label."""

    def concat_and_sort(buffer: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        row_hashes, labels, bins = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*buffer)
        )
        order = labels.argsort(kind="stable")
        return tuple(array.take(order, axis=-1) for array in (row_hashes, labels, bins))

    buffer, buffered_rows = [], 0
    for block in (block for batch in batches for block in zip(*batch.columns)):
        row_hashes, labels, bins = map(
            np.frombuffer,
            (field.as_py() for field in block),
            (np.uint64, np.uint8, np.uint8),
        )
        buffer.append((row_hashes, labels, bins.reshape(-1, len(row_hashes))))
        buffered_rows += len(row_hashes)
        if buffered_rows >= min_rows:
            yield concat_and_sort(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield concat_and_sort(buffer)


def _group_sampled_rows(
    nodes: np.ndarray, labels: np.ndarray, times: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return in-bag row indices grouped by (node, class), and the group boundaries. `labels` must be sorted ascending.

    NumPy's stable sort uses a linear-time radix sort for single bytes, and preserves class order within each node.
    """
    keys = nodes | (times == 0).view(np.uint8) * _NOT_DRAWN
    order = keys.argsort(kind="stable")
    groups = keys.astype(np.uint16) * np.uint16(2) + labels
    edges = groups.searchsorted(np.arange(2 * width + 1, dtype=np.uint16), sorter=order)
    return order[: edges[-1]], edges


def _pack_binary_features(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack as many binary features as fit into one word per row. Return the bitmasks (0 if not packed) and the words.

    Every mask exceeds the largest bootstrap count, so min(masked word, count) is the row's upper bin contribution.
    """
    bits = np.zeros(len(bins), np.uint32)
    flags = np.zeros(bins.shape[1], np.uint32)
    for bit_index, column in zip(
        range(_TIMES_BITS, 32), np.flatnonzero(bins.max(axis=1) <= 1)
    ):
        bits[column] = 2**bit_index
        flags |= bins[column].astype(np.uint32) << bit_index
    return bits, flags


def _add_counts(
    counts: np.ndarray,
    candidates: np.ndarray,
    rows: np.ndarray,
    edges: np.ndarray,
    times: np.ndarray,
    cells: np.ndarray,
    bits: np.ndarray,
    flags: np.ndarray,
) -> None:
    """Add one tree's in-bag `rows` to its histograms. Each (node, class) group is contiguous and bounded by `edges`."""
    group_sizes = np.diff(edges)
    times = times.astype(np.uint32)
    groups = np.flatnonzero(group_sizes)
    words = flags.take(rows)
    (nodes, labels), starts = np.divmod(groups, 2), edges[groups]

    # A bit-packed feature needs only one sum per group, which is much cheaper than binning row by row.
    totals = np.add.reduceat(times, starts, dtype=np.uint32)
    for slot_counts, masks in zip(counts, bits[candidates[:, nodes]]):
        upper = masks.repeat(group_sizes[groups])
        upper &= words
        upper = np.add.reduceat(
            np.minimum(upper, times, out=upper), starts, dtype=np.uint32
        )
        slot_counts[nodes, labels, 0] += (totals - upper) * (masks > 0)
        slot_counts[nodes, labels, 1] += upper

    bounds = edges[::2].tolist()
    weights = times.astype(np.float64)
    cell_counts = counts.reshape(*candidates.shape, -1)
    is_unpacked = bits[candidates] == 0
    histograms = []
    for node, column in zip(
        is_unpacked.nonzero()[1].tolist(), candidates[is_unpacked].tolist()
    ):
        node_slice = slice(bounds[node], bounds[node + 1])
        histograms.append(
            np.bincount(
                cells[column].take(rows[node_slice]),
                weights[node_slice],
                cell_counts.shape[2],
            )
        )
    cell_counts[is_unpacked] += np.array(histograms, np.int32).reshape(
        -1, cell_counts.shape[2]
    )


def _find_best_splits(
    counts: np.ndarray, candidates: np.ndarray, weights: np.ndarray, min_leaf_rows: int
) -> dict:
    """For each node of one tree, find the highest-gain split that leaves at least `min_leaf_rows` on both sides."""
    _, num_nodes, _, num_bins = counts.shape
    below = counts.cumsum(axis=3).transpose(1, 0, 3, 2).reshape(num_nodes, -1, 2)
    totals = below[:, -1:]
    above = totals - below
    gains = (
        weighted_gini_impurity(totals * weights)
        - weighted_gini_impurity(below * weights)
        - weighted_gini_impurity(above * weights)
    )
    # Force zero gain when both sides have the same churn rate, regardless of floating-point error.
    rates_differ = below[..., 0] * above[..., 1] != below[..., 1] * above[..., 0]
    gains *= rates_differ & (
        np.minimum(below.sum(axis=2), above.sum(axis=2)) >= min_leaf_rows
    )

    non_empty = np.flatnonzero(totals.any(axis=(1, 2)))
    best = gains[non_empty].argmax(axis=1)
    has_gain = gains[non_empty, best] > 0
    return {
        "node": non_empty,
        "column": np.where(
            has_gain,
            candidates[best // num_bins, non_empty].astype(np.int64),
            _NO_SPLIT[0],
        ),
        "last_bin": np.where(has_gain, best % num_bins, _NO_SPLIT[1]),
        "below": pa.array(below[non_empty, best].tolist(), pa.list_(pa.int64())),
        "above": pa.array(above[non_empty, best].tolist(), pa.list_(pa.int64())),
    }
