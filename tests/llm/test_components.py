"""Connected components, settled by one task or in rounds."""

from __future__ import annotations

import random

import pytest

from aircast.llm import components as module
from aircast.llm.components import components


@pytest.mark.parametrize("at_once", [1 << 18, 40])
def test_components_of_chains_and_stars(spark, monkeypatch, at_once):
    monkeypatch.setattr(module, "AT_ONCE", at_once)
    rng = random.Random(1)
    nodes = list(range(300))
    rng.shuffle(nodes)
    links = list(zip(nodes[:60], nodes[1:60])) + [(nodes[60], x) for x in nodes[61:150]] + [(nodes[200], nodes[201])] * 3
    least = {}
    for group in (nodes[:60], nodes[60:150], nodes[200:202]):
        least.update({x: min(group) for x in group if x != min(group)})
    found = components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert {r.node: r.root for r in found} == least and len(found) == len(least)
