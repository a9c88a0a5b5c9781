from __future__ import annotations

from tickwright.functions.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(5000, 5000), (7001, 7000), (None, 3)]
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 5000: 5000, 7000: 7000, 7001: 7000}
