"""Test weighted source mixing on synthetic documents."""

import random
from collections import Counter
from itertools import cycle
from statistics import mean

import pytest

from tallyhouse.llm import mixing
from tests.llm.support import bag, make_corpus, with_conflicting_columns


def make_document(doc_id, num_words, source):
    return doc_id, "word " * num_words, None, source


def test_caps_oversized_targets_and_redistributes_excess(spark, any_size):
    sizes = {"B": 2, "a": 60, "é": 300, "🎪": 400, None: 238}
    docs = make_corpus(
        spark,
        [
            make_document(n, size, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    allocations_df = mixing.allocate_copies(docs, mixing.cycling_weights([5, 2, 1]))
    expected = {"B": 6, "a": 180, "é": 814 / 8, "🎪": 814 * 5 / 8, None: 814 * 2 / 8}
    assert dict(bag(allocations_df, "source", "target").keys()) == pytest.approx(
        expected
    )


def test_each_source_is_within_half_a_document_of_target(spark, any_size, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_SIZE", 12)
    rng = random.Random(4)
    sources = ["hot"] * 6 + ["warm", "warm", "cold", None]
    rows = [
        make_document(n, rng.randrange(40), rng.choice(sources)) for n in range(3000)
    ]
    weights = mixing.named_weights({"hot": 2, "warm": 5, None: 0.7}, others=1)
    allocations = mixing.allocate_copies(make_corpus(spark, rows), weights).collect()

    allocated_words = Counter()
    for row in allocations:
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            or row.copies == row.size == 0
        )
        allocated_words[row.source, row.target] += row.copies * row.size
    assert len(allocations) == len(rows)
    assert all(
        abs(num_words - target) < 20
        for (_, target), num_words in allocated_words.items()
    )

    hot_rows = [row for row in allocations if row.source == "hot"]
    for size_range in (range(1, 10), range(30, 40)):
        copies = [row.copies for row in hot_rows if row.size in size_range]
        assert mean(copies) == pytest.approx(
            hot_rows[0].target / hot_rows[0].source_size, abs=0.07
        )


def test_mix_depends_on_seed_but_not_row_order(spark):
    rows = [make_document(n, 1 + n % 7, "only") for n in range(40)]

    def run_mix(rows, num_partitions, seed):
        docs = make_corpus(spark, rows, num_partitions)
        return bag(
            mixing.mix(docs, mixing.named_weights({"only": 1}), share=1.5, seed=seed)
        )

    assert run_mix(rows, 1, 0) == run_mix(rows[::-1], 4, 0) != run_mix(rows, 1, 1)


def test_mix_handles_edge_cases_and_preserves_columns(spark):
    rows = [
        make_document(None, 3, None),
        make_document(1, 50_000, "a"),
        *[make_document(2, 4, "a")] * 2,
    ]
    rows += [
        make_document(2, 4, "unwanted"),
        (3, None, None, "a"),
        (4, " ", None, "empty"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    weights = mixing.named_weights({"unwanted": 0}, 1)
    mixed_df = mixing.mix(docs, weights, share=100)
    eligible_df = docs.where("length(text) > 1 AND source IS DISTINCT FROM 'unwanted'")
    assert mixed_df.columns == docs.columns
    assert bag(mixed_df) == {row: 3 * count for row, count in bag(eligible_df).items()}
    allocations_df = mixing.allocate_copies(docs, weights, share=100)
    assert bag(allocations_df, "copies") == {(3,): 4, (0,): 3}


@pytest.mark.parametrize("share", [0.45, 1.45])
def test_meets_target_when_one_third_of_rows_are_duplicates(spark, large_tables, share):
    rows = [make_document(n, 10, "only") for n in range(200)]
    rows += [(None, "word " * 10, ("en", "de")[n % 2], "only") for n in range(100)]
    weights = mixing.named_weights({"only": 1})
    id_counts = bag(mixing.mix(make_corpus(spark, rows), weights, share), "doc_id")
    assert id_counts.total() == round(300 * share)
    assert id_counts[None,] == pytest.approx(100 * share, abs=1)

    allocations = mixing.allocate_copies(
        make_corpus(spark, rows[::-1], 5), weights, share
    ).collect()
    assert len(allocations) == len(rows)
    assert all(abs(row.copies - share) < 1 for row in allocations)
    assert (
        Counter((row.doc_id,) for row in allocations for _ in range(row.copies))
        == id_counts
    )


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix(make_corpus(spark, []), mixing.cycling_weights([1])).isEmpty()


def reference_targets(sizes, weights, max_copies):
    """Cap per-source targets and redistribute the excess until no target exceeds its cap."""
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = {
            source
            for source in uncapped_weights
            if targets[source] > max_copies * sizes[source]
        }
        if not sources_over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: max_copies * sizes[source] for source in sources_over_cap
        }


def test_targets_for_many_sources_match_reference(spark):
    rng = random.Random(6)
    sizes = {f"s{n:02}": int(rng.lognormvariate(4, 2)) + 1 for n in range(40)}
    docs = make_corpus(
        spark,
        [
            make_document(n, size, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    allocations_df = mixing.allocate_copies(docs, mixing.cycling_weights([5, 2, 1]))
    expected = reference_targets(
        sizes, dict(zip(sizes, cycle([5, 2, 1]))), max_copies=3
    )
    assert dict(bag(allocations_df, "source", "target").keys()) == pytest.approx(
        expected
    )


def reference_outcomes(sizes, allocations):
    """Return each final allocation's probability by enumerating both outcomes of every pivotal step."""
    fractional_indices = [
        n for n, allocation in enumerate(allocations) if 0 < allocation < sizes[n]
    ]
    if len(fractional_indices) < 2:
        return {tuple(allocations): 1.0}
    (a, b), probabilities = fractional_indices[:2], Counter()
    increase = min(sizes[a] - allocations[a], allocations[b])
    decrease = min(allocations[a], sizes[b] - allocations[b])
    for delta, probability in (
        (increase, decrease / (increase + decrease)),
        (-decrease, increase / (increase + decrease)),
    ):
        updated = [
            allocation + delta * ((n == a) - (n == b))
            for n, allocation in enumerate(allocations)
        ]
        probabilities.update(
            {
                outcome: probability * p
                for outcome, p in reference_outcomes(sizes, updated).items()
            }
        )
    return probabilities


def test_pivotal_rounding_matches_reference_distribution(spark):
    sizes = (100, 40, 70, 10)
    allocations = (31, 23, 52, 6)
    num_trials = 20_000
    unit_exprs = [
        f"struct(xxhash64(id, {n}) AS lot, {size}L AS size, {allocation}D AS claim)"
        for n, (size, allocation) in enumerate(zip(sizes, allocations, strict=True))
    ]
    groups_df = spark.range(num_trials).selectExpr(
        f"array({', '.join(unit_exprs)}) AS units"
    )
    frequencies = Counter()
    for (rounded_units,) in groups_df.select(
        mixing._run_pivotal_round(groups_df.units, 0)
    ).collect():
        frequencies[
            tuple(map({unit.size: unit.claim for unit in rounded_units}.get, sizes))
        ] += (1 / num_trials)
    assert dict(frequencies) == pytest.approx(
        dict(reference_outcomes(sizes, allocations)), abs=0.012
    )
