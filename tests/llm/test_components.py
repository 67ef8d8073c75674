"""Test connected components against an in-memory reference implementation."""

import random

from playtally.llm.components import connected_components
from playtally.session import create_local_dataframe
from tests.llm.support import find_connected_components
from tests.support import rows


def test_handles_shuffled_path_hub_and_degenerate_edges(spark, as_if_large):
    rng = random.Random(1)
    path = rng.sample(range(-40, 0), 40)
    edges = [*zip(path, path[1:]), *((900, n) for n in range(100, 600))]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    edges += [(1, 1), (None, 2), (3, None), (None, None), *edges[:5]]
    roots = connected_components(create_local_dataframe(spark, edges, "a long, b long"))
    assert rows(roots) == sorted(expected)


def test_empty_graph_returns_no_rows(spark):
    assert (
        rows(
            connected_components(
                create_local_dataframe(spark, [], "a string, b string")
            )
        )
        == []
    )
