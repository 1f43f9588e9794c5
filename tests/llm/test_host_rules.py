"""Test document quality rules and host-level filtering on synthetic texts and URLs."""

import random
from statistics import mean, variance

import pytest

from tallyhouse.llm import host_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bag,
    make_corpus,
    repeated_word_positions,
    random_text,
    with_conflicting_columns,
    split_words,
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_word_positions([text], 3)[0]),
    )


def make_pages(host, num_passing, num_failing):
    texts = [random_text(60, f"{host}{n}") for n in range(num_passing)] + [
        "short"
    ] * num_failing
    return [(text, None, host) for text in texts]


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "ab ",
        "🎪 ",
        "#",
        "<b> ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(150_000, 1, vocabulary=200),
        "again " * 50_000,
    ]
    evaluated_df = host_rules.evaluate_documents(
        with_conflicting_columns(make_corpus(spark, texts))
    )
    assert sorted(bag(evaluated_df, "doc_id", *host_rules.METRIC_COLUMNS)) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_thresholds_are_inclusive(spark):
    def make_repetitive_text(num_unique, num_repeated):
        return " ".join(
            map(
                str,
                [
                    *range(num_repeated),
                    *range(100, 100 + num_unique),
                    *range(num_repeated),
                ],
            )
        )

    texts = [
        make_repetitive_text(49, 0),
        make_repetitive_text(50, 0),
        make_repetitive_text(30, 15),
        make_repetitive_text(29, 15),
    ]
    evaluated_df = host_rules.evaluate_documents(make_corpus(spark, texts))
    assert [is_kept for _, is_kept in sorted(bag(evaluated_df, "doc_id", "kept"))] == [
        False,
        True,
        True,
        False,
    ]


def test_smoothing_rejects_large_low_quality_host_but_keeps_small_one(spark, any_size):
    rows = [
        row for n in range(12) for row in make_pages(f"usual{n}", 18 + n % 2, 2 - n % 2)
    ]
    rows += (
        make_pages("hot", 700, 70)
        + make_pages("spam", 20, 40)
        + make_pages("tiny", 1, 2)
        + make_pages(None, 1, 30)
    )
    evaluated_df = host_rules.evaluate_documents(
        make_corpus(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert bag(evaluated_df.where("NOT base_failed AND NOT kept"), "host") == {
        ("spam",): 20
    }
    assert evaluated_df.where("base_failed AND kept").isEmpty()
    rates = dict(bag(evaluated_df, "host", "host_failure_rate").keys())
    assert rates["hot"] == pytest.approx(1 / 11, abs=0.005)
    assert rates["hot"] < rates["tiny"] < 0.5 < rates["spam"] < 2 / 3
    assert rates[None] is None


def test_filter_preserves_passing_rows_with_null_or_duplicate_ids(spark, any_size):
    valid_text = random_text(60, 1)
    rows = [
        (None, valid_text),
        (None, "short"),
        (1, valid_text),
        (1, valid_text),
        (1, None),
        (2, valid_text, "en", "a", 5),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    filtered_df = host_rules.filter_documents(docs)
    assert filtered_df.columns == docs.columns
    assert bag(filtered_df) == bag(docs.where(docs.text == valid_text))


def test_empty_input_returns_no_rows(spark):
    assert host_rules.filter_documents(make_corpus(spark, [])).isEmpty()


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://blog.example.org./",
        "no address",
        None,
    ]
    hosts = bag(make_corpus(spark, urls), host_rules.extract_host("text"))
    assert hosts == {("example.org",): 1, ("blog.example.org",): 1, (None,): 2}


def reference_host_rates(failed_by_host):
    """Return the mean failure rate and per-host posterior means under a moment-matched beta prior."""
    rates = [mean(failed) for failed in failed_by_host.values()]
    prior_mean = mean(rates)
    mean_inverse_size = mean(1 / len(failed) for failed in failed_by_host.values())
    correlation = (
        variance(rates) / (prior_mean * (1 - prior_mean)) - mean_inverse_size
    ) / (1 - mean_inverse_size)
    alpha = prior_mean * (1 / correlation - 1)
    beta = (1 - prior_mean) * (1 / correlation - 1)
    return prior_mean, {
        host: (alpha + sum(failed)) / (alpha + beta + len(failed))
        for host, failed in failed_by_host.items()
    }


def test_smoothed_rates_and_filtering_match_reference(spark, any_size):
    rng, failed_by_host = random.Random(8), {}
    for host in range(60):
        rate = rng.betavariate(0.8, 2)
        failed_by_host[f"h{host}"] = [rng.random() < rate for _ in range(1 + host % 25)]
    flags = [
        (host, failed)
        for host, host_flags in failed_by_host.items()
        for failed in host_flags
    ]
    rows = [
        (n, random_text(10 if failed else 60, n), None, host)
        for n, (host, failed) in enumerate(flags)
    ]
    prior_mean, rates = reference_host_rates(failed_by_host)
    accepted_hosts = {
        host for host, rate in rates.items() if 1 - rate >= (1 - prior_mean) / 2
    }
    expected_ids = {
        n
        for n, (host, failed) in enumerate(flags)
        if host in accepted_hosts and not failed
    }
    assert 0 < len(expected_ids) < sum(not failed for _, failed in flags)

    evaluated_df = host_rules.evaluate_documents(make_corpus(spark, rows))
    assert dict(bag(evaluated_df, "host", "host_failure_rate").keys()) == pytest.approx(
        rates
    )
    assert {
        doc_id for doc_id, is_kept in bag(evaluated_df, "doc_id", "kept") if is_kept
    } == expected_ids
    assert {
        row[0] for row in bag(host_rules.filter_documents(make_corpus(spark, rows)))
    } == expected_ids
