"""Random forest trees: serialization in MLlib's format and vectorized batch scoring."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import churnforge
from churnforge.operators.selection import unique_column_name
from churnforge.runtime import files
from churnforge.runtime.scratch import new_scratch_path

# A node's index within its level must fit in one byte.
MAX_DEPTH = 8

_FLAGS_PER_WORD = 31
_BUCKET_BITS_PER_WORD = 63

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def weighted_gini_impurity(weighted_counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity times the total weight, given the two classes' weighted counts along the last axis."""
    negatives = weighted_counts[..., 0]
    positives = weighted_counts[..., 1]
    return (
        2
        * negatives
        * positives
        / np.maximum(negatives + positives, np.finfo(float).tiny)
    )


@dataclass(frozen=True)
class PackedFeatureLayout:
    """Layout for transferring features to Python: numeric features are unchanged and boolean flags are bit-packed.

    Packing pays off because every value costs about the same to transfer.
    """

    is_flag: Sequence[bool]

    def pack(self, feature_cols: Sequence[Column]) -> list[Column]:
        numeric_cols = [
            col for col, is_flag in zip(feature_cols, self.is_flag) if not is_flag
        ]
        flags = [col for col, is_flag in zip(feature_cols, self.is_flag) if is_flag]
        bits = [
            F.shiftleft(flag.cast("int"), i % _FLAGS_PER_WORD)
            for i, flag in enumerate(flags)
        ]
        bit_groups = (
            bits[start : start + _FLAGS_PER_WORD]
            for start in range(0, len(bits), _FLAGS_PER_WORD)
        )
        return numeric_cols + [
            reduce(lambda word, bit: word.bitwiseOR(bit), group) for group in bit_groups
        ]

    def unpack(self, arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
        numeric_arrays = iter(arrays)
        words = arrays[self.is_flag.count(False) :]
        flags = ((word & 2**i) > 0 for word in words for i in range(_FLAGS_PER_WORD))
        return [next(flags if is_flag else numeric_arrays) for is_flag in self.is_flag]


@dataclass(frozen=True)
class BucketLayout:
    """A `PackedFeatureLayout` that also bit-packs numeric features, as bucket indices between their split thresholds.

    Each value is unpacked as its bucket's lower bound, which is on the same side of every threshold as the original.
    """

    plain: PackedFeatureLayout
    # Bucket lower bounds for each numeric feature. The last bucket is reserved for NaN.
    lowest: Sequence[list[float]]

    @classmethod
    def around(
        cls, base_layout: PackedFeatureLayout, thresholds: Sequence[Sequence[float]]
    ) -> "BucketLayout":
        """Build the layout from the split thresholds of every matrix column."""

        def get_lower_bounds(splits: Sequence[float]) -> list[float]:
            bounds = (math.nextafter(threshold, math.inf) for threshold in splits)
            # `Bucketizer` requires two buckets even for a column without thresholds, so always add a boundary at 1.
            return [*sorted({-math.inf, 1.0, *filter(math.isfinite, bounds)}), math.nan]

        return cls(
            base_layout,
            [
                get_lower_bounds(splits)
                for splits, is_flag in zip(thresholds, base_layout.is_flag)
                if not is_flag
            ],
        )

    @property
    def _bits(self) -> int:
        return max(map(len, self.lowest), default=1).bit_length()

    @property
    def _per_word(self) -> int:
        return _BUCKET_BITS_PER_WORD // self._bits

    def pack(
        self, df: DataFrame, feature_cols: Sequence[Column]
    ) -> tuple[DataFrame, list[Column]]:
        """Return `df` with bucket columns added, and the packed word expressions to select from it."""
        packed = self.plain.pack(feature_cols)
        per_word = self._per_word
        if not self.lowest:
            return df, packed
        input_cols, bucket_cols = (
            [unique_column_name(f"{prefix}_{i}", df) for i in range(len(self.lowest))]
            for prefix in ("number", "bucket")
        )
        splits = [[*bounds[:-1], math.inf] for bounds in self.lowest]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=input_cols,
            outputCols=bucket_cols,
            handleInvalid="keep",
        )
        bucketed_df = bucketizer.transform(
            df.withColumns(dict(zip(input_cols, packed)))
        )
        bits = [
            f"shiftleft(bigint({name}), {i % per_word * self._bits})"
            for i, name in enumerate(bucket_cols)
        ]
        words = [
            F.expr(" | ".join(bits[start : start + per_word]))
            for start in range(0, len(bits), per_word)
        ]
        return bucketed_df, words + packed[len(input_cols) :]

    def unpack(self, arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
        bits, per_word = self._bits, self._per_word
        numeric_arrays = [
            np.take(
                bounds, (arrays[i // per_word] >> (i % per_word * bits)) & (2**bits - 1)
            )
            for i, bounds in enumerate(self.lowest)
        ]
        return self.plain.unpack(
            [*numeric_arrays, *arrays[math.ceil(len(numeric_arrays) / per_word) :]]
        )


@dataclass(frozen=True)
class Node:
    """A tree node with its sampled row count and weighted class counts. Values at or below the threshold go left."""

    rows: int
    weighed: list[float]
    mass: float
    column: int | None = None
    threshold: float | None = None
    children: tuple["Node", ...] = ()

    @classmethod
    def leaf(cls, counts: Sequence[int], weights: np.ndarray) -> "Node":
        weighted_counts = weights * counts
        return cls(
            int(sum(counts)),
            weighted_counts.tolist(),
            float(weighted_gini_impurity(weighted_counts)),
        )

    @property
    def prediction(self) -> float:
        return float(self.weighed[1] > self.weighed[0])

    def divided(
        self, column: int, threshold: float, left: "Node", right: "Node"
    ) -> "Node":
        """Return this node with a split. As in MLlib, a split into two leaves that predict the same class is pruned."""
        if (
            not left.children
            and not right.children
            and left.prediction == right.prediction
        ):
            return self
        return replace(self, column=column, threshold=threshold, children=(left, right))


def write_mllib_forest(
    spark: SparkSession,
    roots: Sequence[Node],
    num_features: int,
    estimator: RandomForestClassifier,
) -> str:
    """Write the trees as a forest model that MLlib can load. The returned directory is removed on application exit."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def build_metadata(class_name: str, uid: str, param_map: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        shape = {"numFeatures": num_features, "numClasses": 2, **extra}
        return json.dumps(
            {
                **header,
                "uid": uid,
                "paramMap": param_map,
                "defaultParamMap": {},
                **shape,
            }
        )

    path = new_scratch_path(spark, "grown-forest")
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", estimator.uid, params, numTrees=len(roots)
    )
    trees = [
        (
            tree_id,
            build_metadata("DecisionTreeClassificationModel", f"tree_{tree_id}", {}),
            1.0,
        )
        for tree_id in range(len(roots))
    ]
    nodes = [
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in _flatten_subtree(root, 0)
    ]
    files.write_text(spark, f"{path}/metadata/part-00000", forest_metadata)
    files.remove_temp_folder(spark, path, at_exit=True)
    for folder, rows, ddl in (
        ("treesMetadata", trees, _TREE_METADATA_SCHEMA),
        ("data", nodes, _NODE_DATA_SCHEMA),
    ):
        schema = StructType.fromDDL(ddl)
        table = pa.table([list(values) for values in zip(*rows)], schema.names)
        spark.createDataFrame(table, schema).coalesce(1).write.parquet(
            f"{path}/{folder}"
        )
    return path


def _flatten_subtree(node: Node, node_id: int) -> list[dict]:
    """Flatten a subtree into MLlib node records in pre-order, with ids starting at `node_id`."""
    total_weight = sum(node.weighed) or 1
    record = {
        "id": node_id,
        "prediction": node.prediction,
        "impurity": node.mass / total_weight,
    }
    record |= {"impurityStats": node.weighed, "rawCount": node.rows}
    if not node.children:
        split = {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        }
        return [
            {**record, "gain": -1.0, "leftChild": -1, "rightChild": -1, "split": split}
        ]
    left = _flatten_subtree(node.children[0], node_id + 1)
    right = _flatten_subtree(node.children[1], node_id + 1 + len(left))
    gain = (node.mass - node.children[0].mass - node.children[1].mass) / total_weight
    split = {
        "featureIndex": node.column,
        "leftCategoriesOrThreshold": [node.threshold],
        "numCategories": -1,
    }
    record |= {
        "gain": gain,
        "leftChild": left[0]["id"],
        "rightChild": right[0]["id"],
        "split": split,
    }
    return [record, *left, *right]


def route_rows_to_nodes(
    split_masks: np.ndarray, split_ids: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the index of the node each row reaches after applying one tree's splits.

    `split_masks` holds one bit per row for each distinct split, set if the row goes right. `split_ids` maps each
    node to its split.
    """
    nodes = np.zeros(num_rows, np.uint8)
    node_masks = np.empty((len(split_ids) // 2 + 1, (num_rows + 7) // 8), np.uint8)
    node_masks[0] = 255
    for width in (2**depth for depth in range(len(split_ids).bit_length())):
        right_masks = split_masks[split_ids[width - 1 : 2 * width - 1]]
        right_masks &= node_masks[:width]
        nodes += np.unpackbits(
            np.bitwise_or.reduce(right_masks), count=num_rows
        ) * np.uint8(width)
        if width < len(node_masks):
            node_masks[:width] ^= right_masks
            node_masks[width : 2 * width] = right_masks
    return nodes


@dataclass(frozen=True)
class PackedForest:
    """An array-based forest for batch scoring. Its probabilities are bit-for-bit identical to MLlib's."""

    # Distinct (column, threshold) pairs. The first entry is a sentinel for "no split".
    splits: list[tuple[int, float]]
    # Split ids by tree and node, as expected by `route_rows_to_nodes`. Below a leaf, all rows go left.
    tests: np.ndarray
    # Each class's fraction of the leaf weight, indexed by tree, last-level node and class.
    shares: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PackedForest":
        """Load a forest saved in MLlib's format. Its depth must not exceed `MAX_DEPTH`."""
        nodes_df = (
            spark.read.schema(_NODE_DATA_SCHEMA)
            .parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
        )
        nodes = {
            (node["treeID"], node["id"]): node
            for node in nodes_df.toArrow().to_pylist()
        }
        num_trees = 1 + max(tree_id for tree_id, _ in nodes)
        splits = {(-1, np.inf): 0}
        split_ids = np.zeros((num_trees, 2**MAX_DEPTH - 1), np.int32)
        leaf_probs = np.zeros((num_trees, 2**MAX_DEPTH, 2))
        stack = [(tree_id, 0, 0, 1) for tree_id in range(num_trees)]
        while stack:
            tree_id, node_id, offset, width = stack.pop()
            node = nodes[tree_id, node_id]
            if node["leftChild"] < 0:
                leaf_probs[tree_id, offset] = np.divide(
                    node["impurityStats"], sum(node["impurityStats"]) or 1
                )
                continue
            split = (
                node["split"]["featureIndex"],
                node["split"]["leftCategoriesOrThreshold"][0],
            )
            split_ids[tree_id, width - 1 + offset] = splits.setdefault(
                split, len(splits)
            )
            stack.append((tree_id, node["leftChild"], offset, 2 * width))
            stack.append((tree_id, node["rightChild"], offset + width, 2 * width))
        return cls(list(splits), split_ids, leaf_probs)

    def probabilities(self, columns: list[np.ndarray]) -> np.ndarray:
        num_rows = len(columns[0])
        # NaN goes right at a split, but must not move once it has reached a leaf.
        split_masks = np.array(
            [
                ~np.packbits(columns[column] <= threshold)
                for column, threshold in self.splits
            ]
        )
        split_masks[0] = 0
        votes = np.zeros((num_rows, 2))
        for split_ids, leaf_probs in zip(self.tests, self.shares):
            votes += leaf_probs.take(
                route_rows_to_nodes(split_masks, split_ids, num_rows), axis=0
            )
        return votes[:, 1] / votes.sum(axis=1)


def predict_forest_probability(
    forest: PackedForest,
    df: DataFrame,
    feature_cols: Sequence[Column],
    base_layout: PackedFeatureLayout,
) -> tuple[DataFrame, Column]:
    """Return `df` with helper columns, and an expression over it for the mean churn probability across trees."""
    thresholds = [[] for _ in feature_cols]
    for column, threshold in forest.splits[1:]:
        thresholds[column].append(threshold)
    layout = BucketLayout.around(base_layout, thresholds)

    def score(*arrays: pa.Array) -> pa.Array:
        columns = layout.unpack(
            [array.to_numpy(zero_copy_only=False) for array in arrays]
        )
        return pa.array(forest.probabilities(columns))

    cloudpickle.register_pickle_by_value(churnforge)
    bucketed_df, words = layout.pack(df, feature_cols)
    return bucketed_df, F.arrow_udf(score, "double")(*words)
