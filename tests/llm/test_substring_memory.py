"""Packing repeated passages needs memory for one slice of texts, however many a task reads."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from mandi.llm import substring_duplicates

NO_HEAVY = np.zeros((0, 3), dtype=np.int64)


def _batches(count):
    random = np.random.default_rng(5)
    for i in range(count):
        text = " ".join(map(str, random.integers(0, 10**6, 60_000)))
        yield pa.record_batch([pa.array([i], pa.int64()), pa.array([i], pa.int64()), pa.array([text])],
                              names=["doc_id", "text_hash", "text"])


def _peak(step, count):
    batches = list(_batches(count))
    tracemalloc.start()
    try:
        for _ in step(iter(batches)):
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("step", [lambda batches: substring_duplicates.measure(batches, 5),
                                  lambda batches: substring_duplicates.pack(batches, 5, NO_HEAVY)])
def test_one_slice_in_memory(step):
    _peak(step, 1)  # what the first call loads and keeps is not counted
    assert _peak(step, 4) < 1.1 * _peak(step, 1)
