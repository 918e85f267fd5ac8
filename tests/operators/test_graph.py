from collections import defaultdict
from random import Random

import pytest

from rowtide.execution import create_small_dataframe
from rowtide.operators import graph
from tests.support.results import to_multiset, collect_rows, settings


def find_expected_components(edges):
    """Compute connected components by merging sets for each (member, token) edge."""
    component_by_member = {member: {member} for member, _ in edges}
    first_member_by_token = {}
    for member, token in edges:
        if token is not None:
            merged = (
                component_by_member[member]
                | component_by_member[first_member_by_token.setdefault(token, member)]
            )
            component_by_member.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_member.values()))


def find_expected_chain_end(links, origin):
    visited, node = set(), origin
    while node in links:
        if node in visited:
            return None, None
        visited.add(node)
        node = links[node]
    return node, len(visited)


@pytest.mark.parametrize("edges_per_chunk", [4, 10_000])
def test_finds_connected_components_in_chain_star_and_random_graphs(
    spark, monkeypatch, edges_per_chunk
):
    rng = Random(7)
    chain_edges = [
        (member + step, f"link{member}") for member in range(300) for step in (0, 1)
    ]
    star_edges = [(member, "shared") for member in range(1000, 1500)]
    random_edges = [
        (rng.randrange(2000, 2300), f"t{rng.randrange(300)}") for _ in range(350)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges,
        (-1, None),
        (-2, None),
        (2**63 - 1, "link0"),
    ]

    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", edges_per_chunk)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_chunk)}
    ):
        edges_df = create_small_dataframe(spark, edges, "member bigint, token string")
        labelled_members = graph.group_by_shared_tokens(edges_df).collect()

    members_by_component = defaultdict(set)
    for member, component in labelled_members:
        members_by_component[component].add(member)
    assert set(
        map(frozenset, members_by_component.values())
    ) == find_expected_components(edges)
    assert all(
        component == min(members) for component, members in members_by_component.items()
    )
    assert len(labelled_members) == len({member for member, _ in edges})


def test_resolves_link_chains_and_detects_cycles(spark):
    links = {origin: origin + 1 for origin in range(70)}
    links |= {100: 101, 101: 102, 102: 103, 103: 101, 110: 111, 111: 110}
    links |= dict.fromkeys(range(200, 300), 35)
    links_df = create_small_dataframe(
        spark, links.items(), "origin bigint, destination bigint"
    )
    expected = [(origin, *find_expected_chain_end(links, origin)) for origin in links]
    assert collect_rows(graph.resolve_link_chains(links_df)) == to_multiset(*expected)
