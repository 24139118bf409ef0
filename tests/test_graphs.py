"""Tests comparing graph operators with brute-force results on chains, stars, high-degree hubs and random graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from riskfeeds.analytics import contacts
from riskfeeds.operators import graph, hub_network
from riskfeeds.operators.similarity import find_similar_sets
from riskfeeds.providers.feeds import PerProvider
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lines import landed, table, tz_line

EDGE_SCHEMA = "node string, other string"
LINK_SCHEMA = "node string, hub string, side boolean"


def collect_groups(memberships):
    groups = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    return {frozenset(group) for group in groups.values()}


def find_connected_components(edges):
    components = set()
    for endpoints in map(frozenset, edges):
        overlapping = {component for component in components if component & endpoints}
        components = components - overlapping | {endpoints.union(*overlapping)}
    return components


def generate_random_links(seed, num_nodes=60, num_hubs=70):
    """Generate sparse links plus two overlapping high-degree hubs with nodes on both sides."""
    rng = random.Random(seed)
    sparse_links = {
        (
            f"n{rng.randrange(num_nodes)}",
            f"h{rng.randrange(num_hubs)}",
            rng.random() < 0.5,
        )
        for _ in range(150)
    }
    dense_links = {
        (f"n{rng.randrange(20)}", rng.choice("XY"), rng.random() < 0.5)
        for _ in range(40)
    }
    return sorted(sparse_links | dense_links)


def build_adjacency_map(links):
    neighbours = defaultdict(set)
    for node, hub, side in links:
        neighbours[node] |= {
            other
            for other, other_hub, other_side in links
            if (other_hub, other_side) == (hub, not side)
        } - {node}
    return neighbours


def solve_exactly(priors, neighbours, pull):
    node_index = {node: index for index, node in enumerate(priors)}
    coefficients = np.eye(len(priors))
    for node in priors:
        for other in neighbours[node] or [node]:
            coefficients[node_index[node], node_index[other]] -= pull / max(
                len(neighbours[node]), 1
            )
    return dict(
        zip(
            priors,
            np.linalg.solve(
                coefficients, (1 - pull) * np.array(list(priors.values()))
            ).tolist(),
        )
    )


def test_finds_connected_components_in_long_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    chain = list(pairwise(f"c{i:04}" for i in range(400)))
    star = [("centre", f"s{i}") for i in range(200)]
    random_edges = [
        tuple(f"r{endpoint}" for endpoint in rng.sample(range(300), 2))
        for _ in range(150)
    ]
    edges = chain + star + random_edges
    components_df = graph.connected_components(
        table(spark, [*edges, *star, ("loop", "loop")], EDGE_SCHEMA)
    )
    assert collect_groups(collect_rows(components_df)) == find_connected_components(
        edges
    )


def test_communities_are_capped_connected_and_cannot_be_merged_further(spark):
    rng, max_size = random.Random(2), 8
    edges = [
        (f"r{rng.randrange(90)}", f"r{i}", rng.choice((0.3, 1.0))) for i in range(90)
    ]
    edges = [edge for edge in edges if edge[0] != edge[1]] + [
        ("centre", f"s{n}", 1.0) for n in range(30)
    ]
    labels = dict(
        collect_rows(
            graph.find_capped_communities(
                table(spark, edges, f"{EDGE_SCHEMA}, weight double"), max_size
            )
        )
    )
    sizes = Counter(labels.values())
    assert max(sizes.values()) == max_size
    internal_edges = [(a, b) for a, b, _ in edges if labels[a] == labels[b]]
    assert find_connected_components(internal_edges) == {
        group for group in collect_groups(labels.items()) if len(group) > 1
    }
    assert all(
        labels[a] == labels[b] or sizes[labels[a]] + sizes[labels[b]] > max_size
        for a, b, _ in edges
    )


def test_recovers_planted_communities_despite_shared_service_number_and_cross_links(
    spark,
):
    rng = random.Random(3)
    planted_groups = [[f"p{rng.random()}" for _ in range(8)] for _ in range(6)]
    lines = [
        tz_line(
            person,
            related=[
                "service",
                *(f"{group_id}-{phone}" for phone in rng.sample(range(6), 5)),
            ],
        )
        for group_id, group in enumerate(planted_groups)
        for person in group
    ]
    for prev_group, next_group in pairwise(planted_groups):
        lines += [
            tz_line(prev_group[0], mobile=prev_group[0]),
            tz_line(next_group[1], related=[prev_group[0]]),
        ]
    noise_nodes = [f"stranger{i}" for i in range(20)]
    lines += [tz_line(node, related=["service"]) for node in noise_nodes]
    communities_df = contacts.detect_communities(
        PerProvider(landed(spark, []), landed(spark, lines), landed(spark, [])),
        max_size=10,
    )
    groups = collect_groups(
        collect_rows(communities_df.select("idCard", "community_id"))
    )
    assert_same_rows(
        communities_df,
        [(person, min(group), len(group)) for group in groups for person in group],
    )
    assert {group.difference(noise_nodes) for group in groups} - {frozenset()} == set(
        map(frozenset, planted_groups)
    )
    assert max(map(len, groups)) <= 10 and sum(map(len, groups)) == 68


def test_high_degree_phones_form_communities_and_people_sharing_several_are_grouped(
    spark,
):
    lines = [
        tz_line(f"{size}-{i}", mobile=f"mobile{size}")
        for size in (33, 200)
        for i in range(size)
    ]
    lines += [
        tz_line(f"m{i}-{phone}", related=[f"common{phone}"])
        for phone in range(6)
        for i in range(38)
    ]
    lines += [
        tz_line(person, related=[f"common{phone}" for phone in range(6)])
        for person in "az"
    ]
    communities_df = contacts.detect_communities(
        PerProvider(landed(spark, []), landed(spark, lines), landed(spark, []))
    )
    groups = collect_groups(
        collect_rows(communities_df.select("idCard", "community_id"))
    )
    groups_per_mobile = Counter(min(group).partition("-")[0] for group in groups)
    assert (
        max(map(len, groups)) <= 30
        and groups_per_mobile["33"] <= 3
        and groups_per_mobile["200"] <= 13
    )
    assert any(group >= {"a", "z"} for group in groups)


def test_dense_core_prunes_until_convergence(spark):
    core_links = [
        (f"a{person}", f"x{phone}") for person in range(3) for phone in range(3)
    ]
    peripheral_links = [
        (f"b{person}", f"y{person + offset}")
        for person in range(8)
        for offset in range(3)
    ]
    links_df = table(
        spark,
        [*core_links, *peripheral_links, ("a0", "y4")],
        "person string, phone string",
    )
    assert_same_rows(
        graph.dense_core(links_df, {"person": 3, "phone": 3}).select("person", "phone"),
        core_links,
    )


def test_nearest_source_matches_breadth_first_search(spark):
    chain = [
        link
        for n in range(7)
        for link in ((f"t{n}", f"tail{n}", True), (f"t{n + 1}", f"tail{n}", False))
    ]
    links = generate_random_links(4) + chain
    sources = ["n50", "n41", "t0", "unlinked"]
    neighbours = build_adjacency_map(links)
    expected = {source: (0, source) for source in sources}
    for hops in range(1, len(neighbours)):
        for node in set(neighbours) - set(expected):
            candidates = [
                expected[other][1]
                for other in neighbours[node]
                if expected.get(other, [hops])[0] < hops
            ]
            if candidates:
                expected[node] = (hops, min(candidates))
    nearest_df = hub_network.find_nearest_source(
        table(spark, links, LINK_SCHEMA), table(spark, zip(sources), "node string")
    )
    assert_same_rows(
        nearest_df, [(node, *nearest) for node, nearest in expected.items()]
    )


@pytest.mark.parametrize("crowded_above", [0, 3, 1000])
def test_counts_each_neighbour_once_regardless_of_hub_degree_threshold(
    spark, crowded_above
):
    links = generate_random_links(5)
    neighbours = build_adjacency_map(links)
    values = {node: 2**i for i, node in enumerate(neighbours)}
    sums_df = hub_network.NeighbourAggregator(
        table(spark, links, LINK_SCHEMA), crowded_above
    ).sums(table(spark, values.items(), "node string, value bigint"))
    assert_same_rows(
        sums_df,
        [
            (node, sum(map(values.get, adjacent)))
            for node, adjacent in neighbours.items()
            if adjacent
        ],
    )


def test_high_degree_hub_storage_scales_linearly_with_links(spark):
    def count_stored_rows(num_nodes):
        rng = random.Random(num_nodes)
        global_hub_links = [
            (f"n{node}", "everyone", rng.random() < 0.5) for node in range(num_nodes)
        ]
        node_sides = product(range(num_nodes), (False, True))
        local_hub_links = [
            (f"n{node}", f"h{rng.randrange(num_nodes // 40)}", side)
            for node, side in node_sides
        ]
        aggregator = hub_network.NeighbourAggregator(
            table(spark, global_hub_links + local_hub_links, LINK_SCHEMA)
        )
        return sum(
            df.count()
            for df in (aggregator.pairs, aggregator.terms, aggregator.overlaps)
        )

    assert count_stored_rows(4000) <= 2.3 * count_stored_rows(2000)


def test_score_propagation_through_high_degree_hubs_matches_exact_solution(spark):
    links = generate_random_links(7)
    neighbours = build_adjacency_map(links)
    priors = {node: float(i % 5 == 0) for i, node in enumerate([*neighbours, "alone"])}
    expected = solve_exactly(priors, neighbours, pull=0.15)
    scores_df = hub_network.propagate_scores(
        table(spark, links, LINK_SCHEMA),
        table(spark, priors.items(), "node string, prior double"),
        0.15,
        crowded_above=3,
    )
    assert_same_rows(scores_df.select("node", "value"), expected.items())


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.5, 3), (0.3, 1)])
def test_similar_sets_match_all_pairs_comparison(
    spark, any_skew, min_jaccard, min_shared
):
    rng = random.Random(6)
    items = [f"i{i}" for i in range(40)]
    weights = [1 / (rank + 1) for rank in range(40)]
    sets = {
        f"s{i:03}": set(rng.choices(items, weights, k=rng.randrange(1, 25)))
        for i in range(120)
    }
    sets |= {
        "long": {f"own{n}" for n in range(200)},
        "longer": {f"own{n}" for n in range(400)},
    }
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    pairs = [
        (a, b, num_shared, num_shared / union_size)
        for a, b, num_shared, union_size in overlaps
        if num_shared >= min_shared
    ]
    expected = [pair for pair in pairs if pair[-1] >= min_jaccard]
    rows = [(name, item) for name, members in sets.items() for item in members]
    memberships_df = table(spark, rows, "holder string, item string")
    assert len(expected) > 50
    assert_same_rows(
        find_similar_sets(memberships_df, min_jaccard, min_shared), expected
    )
