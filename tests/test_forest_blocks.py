"""Tests for per-task grouping and counting of row blocks, using synthetic rows."""

import numpy as np
import pyarrow as pa
import pytest

from churnforge.ml import forest


@pytest.mark.parametrize("width", [1, 128])
@pytest.mark.parametrize("mean_draws", [0, 1])
def test_sampled_rows_are_grouped_by_node_and_class(width, mean_draws):
    rng = np.random.default_rng(4)
    nodes = rng.integers(width, size=900, dtype=np.uint8)
    sample_counts = rng.poisson(mean_draws, 900).astype(np.uint8)
    labels = (np.arange(900) >= 700).astype(np.uint8)
    indices, offsets = forest._group_sampled_rows(nodes, labels, sample_counts, width)
    masks = [
        (sample_counts > 0) & (nodes == node) & (labels == label)
        for node in range(width)
        for label in (0, 1)
    ]
    assert [group.tolist() for group in np.split(indices, offsets[1:-1])] == [
        np.flatnonzero(m).tolist() for m in masks
    ]


def test_task_counts_blocks_incrementally(monkeypatch):
    block = pa.record_batch(
        [[bytes(80_000)], [bytes(10_000)], [bytes(10_000)]],
        ["tickets", "labels", "bins"],
    )
    level = forest._TreeLevel(
        np.array([3], np.uint64),
        np.empty((1, 0, 2), np.int16),
        np.zeros((1, 1, 1), np.int16),
        2,
    )
    events = []
    monkeypatch.setattr(forest, "_add_counts", lambda *_: events.append("count"))
    list(
        forest._count_sampled_rows(
            level, (events.append("read") or block for _ in range(30))
        )
    )
    assert events.count("read") == 30 and events.index("count") < 10
