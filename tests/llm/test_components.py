"""Components of links against a plain search."""

import random

import pytest

from sproutline.llm.components import connected_components, near_components


@pytest.mark.parametrize("links", [
    [], [(3, 3)], [(1, 2), (1, 3), (1, 4)], [(1, 3), (2, 3)], [(i, i + 1) for i in range(40)],
    [(random.Random(i).randrange(90), random.Random(-i - 1).randrange(90)) for i in range(70)]])
def test_components(spark, links):
    component = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in component:
        for a, b in links:
            if a != b:
                component[a] = component[b] = min(component[a], component[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(component)
    assert {r.node: r.component for r in found} == component
    near = {r.node: r.component for r in near_components(spark.createDataFrame(links, "a long, b long").where("a <> b")).collect()}
    assert near.keys() == component.keys()
    assert all(near[node] <= node and component[near[node]] == component[node] for node in near)
