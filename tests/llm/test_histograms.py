"""The histogram test of the near-duplicate join never rules out a pair that links."""

import numpy as np
import pytest

from aircast.llm.jaccard import _difference, _histogram


@pytest.mark.parametrize("sizes", [(0, 1), (5, 7), (500, 530), (2000, 2700), (40_000, 52_000), (3, 60_000)])
@pytest.mark.parametrize("spread", [1 << 63, 1 << 17])
def test_difference_is_a_lower_bound(sizes, spread):
    draw = np.random.default_rng(sum(sizes))
    shared = draw.integers(0, spread, min(sizes), dtype=np.uint64)
    more = draw.integers(0, spread, max(sizes) - min(sizes), dtype=np.uint64)
    x, y = np.unique(shared), np.unique(np.concatenate([shared[len(shared) // 5:], more]))
    found = _difference(*(np.frombuffer(_histogram(v), np.uint8) for v in (x, y)))
    assert found <= len(np.setxor1d(x, y))


def test_runs_in_one_cell_are_capped_alike():
    x, y = (np.arange(n, dtype=np.uint64) << np.uint64(40) for n in (1000, 3000))
    assert _difference(*(np.frombuffer(_histogram(v), np.uint8) for v in (x, y))) == 0
