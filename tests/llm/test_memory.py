"""Text work inside tasks needs little memory, however many texts a batch holds."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tollgate.llm import near_duplicates, repeated_passages


class _Rows:
    """Stands for a table of texts; gives back the function that tasks would run."""

    schema = {"row": type("Field", (), {"dataType": type("Type", (), {"simpleString": lambda self: "long"})()})()}

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


@pytest.mark.parametrize("work", [
    lambda: repeated_passages._stretches(_Rows(), 200),
    lambda: near_duplicates._sketch(_Rows(), with_sets=False),
])
def test_memory_of_a_batch(work):
    letters = np.random.default_rng(5).integers(97, 123, (1500, 2000), np.uint8)  # made-up texts
    letters[:, ::6] = 32
    batch = pa.RecordBatch.from_pydict({"row": list(range(1500)), "text": [t.tobytes().decode() for t in letters]})
    repeated_passages._powers.cache_clear()
    tracemalloc.start()
    for _ in work()(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000
