"""Tests for the account hierarchy and name matching, checked against brute-force Python versions."""

import itertools
import random
import re
from collections import Counter

import pytest

from tallyhouse.operators import graphs, hierarchy, matching, similarity
from tallyhouse.sources.scratch import Scratch
from tests.support import make_account, make_fact, frame, make_star, values


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


@pytest.fixture(scope="module")
def parents():
    """Return a parent map with a long chain, cycles of length 1, 2 and 5, and random descendants."""
    rng = random.Random(4)
    chain = {0: None} | {node: node - 1 for node in range(1, 20)}
    cycles = {20: 20, 21: 22, 22: 21} | {23 + n: 23 + (n + 1) % 5 for n in range(5)}
    return chain | cycles | {node: rng.randrange(node) for node in range(28, 90)}


def ancestry(parents, node):
    """Return the path from the root to the node, and whether the node is part of a cycle."""
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    if node is not None:
        path = path[: path.index(node) + 1]
    return path[::-1], node == path[0]


def make_account_tree(parents):
    return [
        make_account(node, f"N{node}", parent=f"n{parent}")
        for node, parent in parents.items()
    ]


def test_hierarchy_handles_chains_and_cycles(spark, any_size, parents):
    expected = []
    for node in parents:
        lineage, in_cycle = ancestry(parents, node)
        path = " > ".join(f"N{ancestor}" for ancestor in lineage)
        expected.append(
            (node, [None, *lineage][-2], lineage[0], len(lineage) - 1, path, in_cycle)
        )
    actual = hierarchy.account_hierarchy(
        make_star(spark, make_account_tree(parents)).accounts
    )
    assert sorted(values(actual)) == expected


def test_parent_resolves_to_lowest_key_with_same_source_and_type(spark):
    accounts = [
        make_account(1, "Top", source="rootfi"),
        make_account(2, "Top", "cogs"),
        make_account(4, "TOP"),
        make_account(3, "top"),
        make_account(5, "Child", parent="Top"),
        make_account(6, "Padded", parent=" Top"),
    ]
    actual = hierarchy.account_hierarchy(make_star(spark, accounts).accounts).where(
        "depth > 0"
    )
    assert values(actual, "account_key", "parent_key", "path") == [
        (5, 3, "top > Child")
    ]


def test_rollup_counts_every_fact_once_per_ancestor(spark, any_size, parents):
    fact_rows = [(node, 2023 + node % 2, node + 1) for node in parents if node % 3]
    direct_amounts = Counter()
    amounts = Counter()
    counts = Counter()
    for node, year, amount in fact_rows:
        direct_amounts[node, year] += amount
        for ancestor in ancestry(parents, node)[0]:
            amounts[ancestor, year] += amount
            counts[ancestor, year] += 1
    facts = [
        make_fact(node, f"{year}-01", amount)
        for node, year, amount in [*fact_rows, (999, 2024, 5)]
    ]
    actual = hierarchy.hierarchy_rollup(
        make_star(spark, make_account_tree(parents), facts)
    )
    assert sorted(values(actual)) == sorted(
        (*k, direct_amounts[k], amounts[k], counts[k]) for k in counts
    )


def test_connected_components_of_shuffled_chain_and_sparse_graph(spark):
    rng = random.Random(5)
    edges = list(itertools.pairwise(rng.sample(range(150), 150)))
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    edges_df = frame(
        spark, {"low": "bigint", "high": "bigint"}, [sorted(edge) for edge in edges]
    )
    with Scratch(spark, "test") as scratch:
        actual = sorted(values(graphs.connected_components(edges_df, scratch)))
    labels = components(range(400), edges)
    assert actual == [(node, labels[node]) for node in labels if node > labels[node]]


def within_one_edit(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right, strict=True)) <= 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_groups_name_variants_by_edit_distance(spark, any_size):
    rng = random.Random(6)
    names = ["".join(rng.choices("abÉ雑1 -", k=rng.randint(4, 8))) for _ in range(120)]
    names += ["", "!!", "?", "xy", "yx", "z" * 450, "z" * 449 + "q"]
    accounts = [
        make_account(n, name, "cogs" if n < 30 else "expense")
        for n, name in enumerate(names)
    ]
    normalized = [re.sub(r"\W", "", name.lower()) for name in names]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(names)), 2)
        if (a < 30) == (b < 30)
        and normalized[a]
        and normalized[b]
        and within_one_edit(normalized[a], normalized[b])
    ]
    groups = components(range(len(names)), edges)
    sizes = Counter(groups.values())
    fact_counts = Counter(groups[key] for key in groups if key % 2)

    facts = [make_fact(key, "2024-01", 1) for key in groups if key % 2]
    assert sorted(
        values(matching.group_name_variants(make_star(spark, accounts, facts)))
    ) == [
        (key, group, names[group], sizes[group], fact_counts[group])
        for key, group in groups.items()
    ]


@pytest.mark.parametrize(
    ("threshold", "common_token_sets"), [(0.8, 0), (0.8, 150), (0.5, 0)]
)
def test_jaccard_pairs_match_brute_force(spark, threshold, common_token_sets):
    rng = random.Random(7)
    tokens = [str(n) for n in range(40)]
    sizes = [1, 2, 4, 5, 9, 30]
    base_sets = [set(rng.sample(tokens, rng.choice(sizes))) for _ in range(60)]
    token_sets = [
        rng.choice(base_sets) ^ set(rng.sample(tokens, rng.randint(0, 3)))
        for _ in range(600)
    ]
    scored = [
        (
            a,
            b,
            len(token_sets[a] & token_sets[b])
            / max(len(token_sets[a] | token_sets[b]), 1),
        )
        for a, b in itertools.product(range(300), range(300, 600))
        if a % 2 == b % 2
    ]
    expected = [pair for pair in scored if pair[2] >= threshold]
    assert any(score == threshold for _, _, score in expected)

    schema = {
        "id": "bigint",
        "block": "int",
        "is_left": "boolean",
        "tokens": "array<string>",
    }
    df = frame(
        spark,
        schema,
        [(n, n % 2, n < 300, sorted(s)) for n, s in enumerate(token_sets)],
    )
    with Scratch(spark, "test") as scratch:
        actual = values(
            similarity.jaccard_pairs(df, threshold, scratch, common_token_sets)
        )
    assert sorted(actual) == expected


def test_matches_names_across_both_sources_within_account_type(spark, any_size):
    accounts = [
        make_account(1, "Café & Catering"),
        make_account(2, "café_catering"),
        make_account(3, "CAFÉ CATERINGS!", source="rootfi"),
        make_account(4, "Café Catering", "cogs", source="rootfi"),
        make_account(5, "Café Catering", source="till_feed"),
        make_account(6, "IT"),
        make_account(7, "IT", source="rootfi"),
    ]
    actual = matching.match_names(make_star(spark, accounts).accounts)
    assert sorted(values(actual)) == [(1, 3, 11 / 12), (2, 3, 11 / 12)]
