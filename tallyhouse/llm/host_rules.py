"""Rule-based quality filtering for documents and their source hosts.

Each host's failure rate is shrunk towards the mean host rate using a beta prior fitted to all
hosts. A small host is therefore not rejected over a few bad pages, while a large low-quality host
is dropped entirely, including its passing pages. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once
from tallyhouse.llm import documents
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Too few words or too many repeated words are *base* failures, which reject the document and
    count towards its host's failure rate. Excess symbols (as a percentage of words) and duplicate
    lines only count towards that rate. A host is rejected if its pass rate is below
    ``min_host_ratio`` times the mean pass rate across hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    min_host_ratio: float = 0.5


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without ``www.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.|\.$", ""
    )


def evaluate_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and the host results for each document.

    A document is kept unless it has a base failure or its host is rejected; values exactly at a
    threshold pass. Null or empty text scores 0 on every metric and fails. A document with a null
    host is evaluated on its own. Rows with null or duplicate ids all count, and empty input gives
    empty output. Other columns are ignored regardless of name. Each text is processed in full, and
    must fit in task memory along with its word array.
    """
    scratch = Scratch(docs.sparkSession, "host-rules")
    checked_docs = scratch.keep(_checked(docs, documents.doc_id(), host, rules))
    host_results = scratch.keep(evaluate_hosts(checked_docs, rules, scratch))
    is_kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return lookup_join(
        checked_docs, host_results, "host", "left", frequency="host_docs"
    ).withColumn("kept", is_kept)


def filter_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``evaluate_documents`` keeps, with all columns unchanged.

    Documents are materialized with their failure flags, so only the rejected hosts need joining.
    """
    scratch = Scratch(docs.sparkSession, "host-rules")
    checked_docs = scratch.keep(_checked(docs, F.struct("*").alias("row"), host, rules))
    rejected_hosts = scratch.keep(
        evaluate_hosts(checked_docs, rules, scratch).where("NOT host_kept")
    )
    passing_docs = checked_docs.where("NOT base_failed")
    return lookup_join(
        passing_docs, rejected_hosts, "host", "left_anti", frequency="host_docs"
    ).select("row.*")


def _checked(
    docs: DataFrame, passthrough_col: Column, host: str, rules: QualityRules
) -> DataFrame:
    host_col = documents.quoted_col(host).cast("string").alias("host")
    texts = docs.select(passthrough_col, host_col, documents.text())
    return _with_failure_flags(measure(texts).drop("text"), rules)


def measure(texts: DataFrame) -> DataFrame:
    """Add ``METRIC_COLUMNS`` and ``n_lines``, computed per row from ``text`` without a shuffle.

    Only lines containing a word are counted. ``n_repeat_words`` counts the words covered by any
    n-gram of ``REPEAT_NGRAM_SIZE`` words that occurs more than once in the text.
    """
    tokenized = with_columns_once(
        texts,
        words=F.regexp_extract_all("text", F.lit(documents.WORD_PATTERN), 0),
        lines=F.filter(
            F.split("text", "\n"), lambda line: line.rlike(documents.WORD_PATTERN)
        ),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
    }
    return tokenized.select(
        *texts.columns,
        *[expr.cast("bigint").alias(name) for name, expr in metrics.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Integers sort much faster than strings, so each n-gram is packed into a long with its hash in
    the high bits and its position in the low bits. Only n-grams sharing a hash are compared as text.
    """
    position_mask = (1 << 32) - 1

    def encode_ngram(last_word: Column, position: Column) -> Column:
        leading_words = [
            F.get(words, position + offset) for offset in range(REPEAT_NGRAM_SIZE - 1)
        ]
        return (
            F.xxhash64(*leading_words, last_word)
            .bitwiseAND(~position_mask)
            .bitwiseOR(position.cast("bigint"))
        )

    def decode_ngram(ngram: Column) -> Column:
        position = ngram.bitwiseAND(position_mask).cast("int")
        ngram_text = F.array_join(F.slice(words, position + 1, REPEAT_NGRAM_SIZE), " ")
        return F.struct(ngram_text.alias("spelling"), position.alias("place"))

    def count_covered_words(positions: Column) -> Column:
        def count_new_words(position: Column, i: Column) -> Column:
            return F.least(F.lit(REPEAT_NGRAM_SIZE), position - F.get(positions, i - 1))

        return F.aggregate(
            F.transform(positions, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    ngrams = F.transform(F.slice(words, REPEAT_NGRAM_SIZE, F.size(words)), encode_ngram)
    candidates = _filter_to_duplicate_keys(
        ngrams, lambda ngram: F.shiftright(ngram, 32)
    )
    duplicates = _filter_to_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["spelling"]
    )
    return _evaluate_once(F.sort_array(duplicates["place"]), count_covered_words)


def _filter_to_duplicate_keys(values: Column, key_fn) -> Column:
    """Keep array elements whose key is duplicated. Keys must sort in the same order as values."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            prev_value = F.get(sorted_values, i - 1)
            next_value = F.get(sorted_values, i + 1)
            return (key_fn(value) == key_fn(prev_value)) | (
                key_fn(value) == key_fn(next_value)
            )

        return F.filter(sorted_values, has_duplicate_key)

    return _evaluate_once(F.sort_array(values), filter_sorted)


def _evaluate_once(value: Column, fn) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once however often nested lambdas reference it."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def _with_failure_flags(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    symbols_failed = exceeds_percent("n_symbols", rules.max_symbol_percent, "n_words")
    lines_failed = exceeds_percent("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "any_failed": base_failed | symbols_failed | lines_failed,
        }
    )


def evaluate_hosts(
    checked_docs: DataFrame, rules: QualityRules, scratch: Scratch
) -> DataFrame:
    """Aggregate (host, any_failed) rows into (host, host_docs, host_failure_rate, host_kept).

    The failure rate is the host's posterior mean.
    """
    agg_exprs = F.count("*").alias("host_docs"), F.count_if("any_failed").alias(
        "failures"
    )
    host_stats = scratch.keep(
        checked_docs.where(F.isnotnull("host")).groupBy("host").agg(*agg_exprs)
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats)
    failure_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("host_docs") + prior_strength
    )
    is_kept = (
        F.round(1 - failure_rate - rules.min_host_ratio * (1 - prior_mean), 12) >= 0
    )
    return host_stats.withColumns(
        {"host_failure_rate": failure_rate, "host_kept": is_kept}
    ).drop("failures")


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so the largest does not dominate. The prior's variance is the
    variance of the observed rates in excess of sampling noise.
    """
    failure_rate = F.col("failures") / F.col("host_docs")
    moments = host_stats.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("host_docs"))
    ).first()
    # Round away floating-point differences caused by partition aggregation order.
    mean, variance, mean_inv_size = (round(moment or 0.0, 10) for moment in moments)
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean * (1 - mean) * mean_inv_size
    if excess_variance <= 0 or mean_inv_size == 1:
        return mean, max_strength
    return mean, min(
        max(
            mean * (1 - mean) * (1 - mean_inv_size) / excess_variance - 1, min_strength
        ),
        max_strength,
    )
