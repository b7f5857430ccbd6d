"""Check the similarity joins' overlap counts and connected components against brute force."""

import random

import numpy as np

from reviewflow.llm.arrays import Ragged
from reviewflow.llm.components import connected_components
from reviewflow.llm.overlaps import overlap_counts
from tests.llm.support import expected_clusters_and_degrees, make_df
from tests.support.tables import sorted_rows


def test_overlap_counts_with_rare_and_common_values(monkeypatch):
    monkeypatch.setattr("reviewflow.llm.overlaps._PAIRS_AT_ONCE", 50)
    monkeypatch.setattr("reviewflow.llm.overlaps._COLUMNS_AT_ONCE", 3)
    rng = random.Random(0)
    sets = [{int(rng.paretovariate(0.4)) for _ in range(n % 30)} for n in range(150)]

    def to_ragged(rows):
        return Ragged.from_lengths(
            np.array([v for row in rows for v in row]), list(map(len, rows))
        )

    expected = [[len(left & right) for right in sets[70:]] for left in sets[:70]]
    assert (
        overlap_counts(to_ragged(sets[:70]), to_ragged(sets[70:])).tolist() == expected
    )


def test_connected_components_with_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 199)),
        (300, 300),
        (100, 199),
    ]
    node_ids = {node for edge in edges for node in edge}
    expected = [
        (node, root)
        for node, root, _ in expected_clusters_and_degrees(node_ids, edges)
        if node != root
    ]
    assert (
        sorted_rows(connected_components(make_df(spark, edges, "a long, b long")))
        == expected
    )
