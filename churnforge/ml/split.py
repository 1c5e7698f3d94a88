"""A stratified train/test split with exact counts, without sorting or shuffling the table.

Each row gets a 64-bit hash of the seed and its customer id. Within each class, the rows with the lowest hashes
form the test set. Only the threshold hash has to be found, by counting hashes in progressively narrower ranges;
the split is then a per-row comparison. The hash is one-to-one on 64-bit ids, so there are no collisions.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.functions.labels import map_labels
from churnforge.functions.values import any_of
from churnforge.operators.aggregation import ROW_COUNT, Measure, summarize

SEED = 42
TEST_FRACTION = 0.2
SPLIT, TRAIN, TEST = "split", "train", "test"

# Each pass divides a class's hash range into 2^10 buckets and collects at most that many rows per class.
_BUCKET_BITS = 10
_HASH_BITS = 64


@dataclass(frozen=True)
class SplitResult:
    """The rows with their `split` column, and the train and test row counts per label."""

    rows: DataFrame
    train_sizes: Counter[int]
    test_sizes: Counter[int]


@dataclass(frozen=True, order=True)
class _HashBucket:
    """A range of hashes within one class: its minimum, maximum and row count (`tickets`)."""

    low: int
    high: int
    tickets: int


def allocate_test_counts(
    class_sizes: Mapping[int, int], test_fraction: float = TEST_FRACTION
) -> dict[int, int]:
    """Return the number of test rows for each class.

    The test set gets `test_fraction` of all rows, rounded up. Training rows are allocated to the classes
    proportionally by the largest remainder method, with ties going to the higher label.
    """
    num_rows = sum(class_sizes.values())
    num_train = num_rows - math.ceil(num_rows * Fraction(str(test_fraction)))
    quotas = {
        label: divmod(num_train * size, num_rows) for label, size in class_sizes.items()
    }
    num_unallocated = num_train - sum(quotient for quotient, _ in quotas.values())
    rounded_up = sorted(
        quotas, key=lambda label: (quotas[label][1], label), reverse=True
    )[:num_unallocated]
    return {
        label: size - quotas[label][0] - (label in rounded_up)
        for label, size in class_sizes.items()
    }


def stratified_split(
    df: DataFrame,
    key: str = CUSTOMER_ID,
    label: str = CHURN,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add the `split` column. The assignment depends only on the keys, labels and seed. Keys must be unique."""
    return stratified_split_with_counts(df, key, label, test_fraction, seed).rows


def stratified_split_with_counts(
    df: DataFrame,
    key: str = CUSTOMER_ID,
    label: str = CHURN,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> SplitResult:
    """Like `stratified_split`, but also return the per-class counts computed while splitting."""
    if not 0 < test_fraction < 1:
        raise ValueError(f"the test share lies between 0 and 1, not at {test_fraction}")
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), key)
    hashes_df = df.select(F.col(label).alias("label"), key_hash.alias("ticket"))
    buckets = _count_hash_buckets(hashes_df, _HASH_BITS - _BUCKET_BITS)
    if None in buckets:
        raise ValueError("rows without a label cannot be stratified")
    sizes = Counter(
        {
            label: sum(b.tickets for b in class_buckets)
            for label, class_buckets in buckets.items()
        }
    )
    test_sizes = Counter(allocate_test_counts(sizes, test_fraction))
    thresholds = _find_test_hash_thresholds(hashes_df, buckets, +test_sizes)
    is_test = key_hash <= map_labels(F.col(label), thresholds)
    return SplitResult(
        df.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAIN)),
        sizes - test_sizes,
        test_sizes,
    )


def _find_test_hash_thresholds(
    hashes_df: DataFrame, buckets: dict[int, list[_HashBucket]], ranks: dict[int, int]
) -> dict[int, int]:
    """Find each class's k-th smallest hash, with k given by `ranks`, by refining the `buckets` of the first pass."""
    ignored_bits = _HASH_BITS - _BUCKET_BITS
    thresholds = {}
    while True:
        unresolved = {}
        for label, rank in ranks.items():
            cumulative_counts = list(
                accumulate(bucket.tickets for bucket in buckets[label])
            )
            index = bisect_left(cumulative_counts, rank)
            bucket, surplus = buckets[label][index], cumulative_counts[index] - rank
            if surplus == 0:
                thresholds[label] = bucket.high
            elif bucket.low == bucket.high:
                raise ValueError("a repeated key keeps the split from being exact")
            else:
                unresolved[label] = bucket, bucket.tickets - surplus
        if not unresolved:
            return thresholds

        ranks = {label: rank for label, (_, rank) in unresolved.items()}
        all_buckets_small = all(
            bucket.tickets <= 2**_BUCKET_BITS for bucket, _ in unresolved.values()
        )
        ignored_bits = 0 if all_buckets_small else max(ignored_bits - _BUCKET_BITS, 0)
        in_unresolved_bucket = any_of(
            (F.col("label") == label) & F.col("ticket").between(bucket.low, bucket.high)
            for label, (bucket, _) in unresolved.items()
        )
        buckets = _count_hash_buckets(
            hashes_df.filter(in_unresolved_bucket), ignored_bits
        )


def _count_hash_buckets(
    hashes_df: DataFrame, ignored_bits: int
) -> dict[int, list[_HashBucket]]:
    """Return each class's buckets in ascending order. Hashes in a bucket differ only in their lowest `ignored_bits`."""
    grouped = hashes_df.groupBy("label", F.shiftright("ticket", ignored_bits))
    buckets = defaultdict(list)
    for label, _, low, high, count in grouped.agg(
        F.min("ticket"), F.max("ticket"), F.count("*")
    ).collect():
        buckets[label].append(_HashBucket(low, high, count))
    return {label: sorted(class_buckets) for label, class_buckets in buckets.items()}


def get_train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col(SPLIT) == TRAIN)


def get_test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col(SPLIT) == TEST)


def summarize_split(split_df: DataFrame) -> DataFrame:
    """Return `row_count, churn_count, churn_rate` for the train and test sets."""
    measures = [
        ROW_COUNT,
        Measure("churn_count", CHURN, "sum"),
        Measure("churn_rate", CHURN, "mean"),
    ]
    return summarize(split_df, [SPLIT], measures)
