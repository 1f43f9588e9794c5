"""A document quality model trained on pairwise preferences.

In the Bradley-Terry model, the log odds that one document is preferred to another equal the
difference of their raw scores (the ``merit`` column). Raw scores are linear in the text features,
so the weights minimise the logistic loss on feature differences. Raw scores only define a ranking;
the acceptance cutoff is a quantile of the raw scores across the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import documents, tasks
from tallyhouse.llm.words import WordArray, flatten_strings
from tallyhouse.sources.scratch import materialize

WORD_BUCKETS = 256
MAX_WORD_LENGTH = 16
BYTE_CLASSES = (
    b"a-z",
    b"A-Z",
    b"0-9",
    b"!-/",
    b":-@",
    b"[-`",
    b"{-~",
    b"\t-\r",
    b"\x80-\xff",
)
NUM_FEATURES = 256 + WORD_BUCKETS + MAX_WORD_LENGTH + len(BYTE_CLASSES) + 5

NEWTON_ITERATIONS = 25
# Raw scores are rounded and clipped so that their exact histogram has at most 200,001 rows.
RAW_SCORE_DECIMALS = 3
RAW_SCORE_LIMIT = 100.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits for training on the driver, and the L2 regularization strength."""

    max_labelled_rows: int = 10_000
    max_pairs: int = 20_000
    penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class Ranker:
    """Linear ranker. A document with raw score m is acceptable with log odds ``slope * m + offset``."""

    weights: np.ndarray
    slope: float
    offset: float

    def merits(self, texts: pa.Array) -> np.ndarray:
        raw_scores = (extract_features(texts) * self.weights).sum(axis=1)
        return raw_scores.clip(-RAW_SCORE_LIMIT, RAW_SCORE_LIMIT).round(
            RAW_SCORE_DECIMALS
        )


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a row per full text: byte, word and word-length frequencies, repetition and size."""
    words, (data, offsets) = WordArray(texts), flatten_strings(texts)

    def compute_frequencies(
        doc_indices: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            doc_indices * num_bins + values, minlength=len(texts) * num_bins
        )
        counts = counts.reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_repetition_ratio(ngram_size: int) -> np.ndarray:
        keys = np.sort(
            words.owners << 40 | (words.gram_hashes(ngram_size) >> 24).view(np.int64)
        )
        return compute_frequencies(keys >> 40, tasks.mark_group_starts(keys), 2)[:, 0]

    byte_freqs = compute_frequencies(
        np.repeat(np.arange(len(texts)), np.diff(offsets)), data, 256
    )
    frequencies = [
        byte_freqs,
        compute_frequencies(
            words.owners, (words.hashes % WORD_BUCKETS).view(np.int64), WORD_BUCKETS
        ),
        compute_frequencies(
            words.owners,
            np.minimum(words.lengths, MAX_WORD_LENGTH) - 1,
            MAX_WORD_LENGTH,
        ),
        *[
            byte_freqs[:, first : last + 1].sum(axis=1)
            for first, _, last in BYTE_CLASSES
        ],
    ]
    size_features = [np.log1p(words.counts) / 10, 1 / np.sqrt(1 + words.counts)]
    columns = [
        *map(np.sqrt, frequencies),
        *map(compute_repetition_ratio, (1, 2, 3)),
        *size_features,
    ]
    return np.column_stack(columns).astype(np.float32)


def fit(
    docs_df: DataFrame, grades_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Ranker:
    """Train a ranker on (doc_id, grade) labels. Higher grades are better; above 0 is acceptable.

    Samples the ``max_labelled_rows`` labelled documents with the lowest id hashes and pairs them
    randomly across grades. Null ids, null grades and grades for unknown documents are ignored.
    Duplicate ids use the mean grade and the text that sorts first. With fewer than two distinct
    grades, all raw scores are 0.
    """
    valid_grades_df = grades_df.select(
        documents.doc_id(), F.col("grade").cast("double")
    ).dropna()
    mean_grades_df = valid_grades_df.groupBy("doc_id").agg(
        F.avg("grade").alias("grade")
    )
    matched_grades_df = mean_grades_df.join(
        docs_df.select(documents.doc_id()), "doc_id", "left_semi"
    )
    sample_hash = F.xxhash64("doc_id", F.lit(config.seed))
    sampled_grades_df = matched_grades_df.orderBy(sample_hash, "doc_id").limit(
        config.max_labelled_rows
    )
    texts_df = docs_df.select(documents.doc_id(), documents.text()).join(
        F.broadcast(sampled_grades_df), "doc_id"
    )
    sample_df = texts_df.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))

    def serialize_features(texts: pa.Array) -> tasks.Columns:
        return {
            "features": [
                row.tobytes() for row in extract_features(texts).astype(np.float16)
            ]
        }

    table = (
        tasks.annotate(sample_df, serialize_features, "features binary")
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("doc_id")
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float16)
    features = features.reshape(-1, NUM_FEATURES).astype(np.float32)
    return _fit_sample(features, table["grade"].to_numpy(), config)


def _fit_sample(
    features: np.ndarray, grades: np.ndarray, config: TrainingConfig
) -> Ranker:
    preferred, rejected = _sample_preference_pairs(grades, config)
    weights = fit_logistic(features[preferred] - features[rejected], config.penalty)
    signs = np.where(grades > 0, 1.0, -1.0)
    calibration_features = np.column_stack([features @ weights * signs, signs])
    slope, offset = fit_logistic(calibration_features, config.penalty)
    return Ranker(weights, float(slope), float(offset))


def _sample_preference_pairs(
    grades: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Sample (preferred, rejected) document indices, where the rejected one has a lower grade."""
    order = np.argsort(grades, kind="stable")
    num_lower = np.searchsorted(grades[order], grades)
    rng = np.random.default_rng(config.seed)
    preferred = rng.choice(
        np.flatnonzero(num_lower), min(config.max_pairs, 4 * num_lower.sum())
    )
    return preferred, order[rng.integers(num_lower[preferred])]


def fit_logistic(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Find the w that minimises mean log(1 + exp(-d.w)) plus an L2 penalty, by Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + l2_penalty / 2 * weights @ weights
        )

    num_rows, num_features = differences.shape
    weights = np.zeros(num_features, differences.dtype)
    for _ in range(NEWTON_ITERATIONS if num_rows else 0):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_probs @ differences / num_rows
        scaled = (
            differences * np.sqrt(error_probs * (1 - error_probs) / num_rows)[:, None]
        )
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(num_features), gradient
        )
        step = step.astype(weights.dtype)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if step @ gradient < 1e-7:
            break
    return weights


def score(
    docs_df: DataFrame,
    ranker: Ranker,
    drop_share: float | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return (doc_id, merit, score, accepted) per row. ``score`` rises from 0 to 1 with ``merit``.

    The ``drop_share`` quantile of the raw scores maps to ``threshold``, and documents at or above
    it are accepted. ``drop_share`` defaults to the fraction of the corpus that the ranker predicts
    is low quality. Documents with equal raw scores are accepted or rejected together.

    Null text is scored as empty text. Ids don't affect scoring and may be null or duplicated.
    Empty input gives empty output, and other columns are ignored. Texts are never truncated, and
    each needs about 30 times its size in task memory.
    """
    texts_df = docs_df.select(documents.doc_id(), documents.text())
    scored_df = tasks.annotate(
        texts_df, lambda texts: {"merit": ranker.merits(texts)}, "merit double"
    )
    raw_scores_df = materialize(scored_df.drop("text"), "merits")
    calibrated = _calibrate_score(
        F.col("merit") - _quantile(raw_scores_df, ranker, drop_share), threshold
    )
    return raw_scores_df.withColumns(
        {"score": calibrated, "accepted": calibrated >= threshold}
    )


def _quantile(
    raw_scores_df: DataFrame, ranker: Ranker, drop_share: float | None
) -> float:
    """Return a cutoff between raw scores that drops as close to ``drop_share`` as ties allow."""
    histogram = raw_scores_df.groupBy("merit").count().toArrow().sort_by("merit")
    values = histogram["merit"].to_numpy()
    counts = histogram["count"].to_numpy()
    if not len(values):
        return 0.0
    low_quality_probs = np.exp(-np.logaddexp(0, ranker.slope * values + ranker.offset))
    target_drop_count = (
        counts * (low_quality_probs if drop_share is None else drop_share)
    ).sum()
    cutoff_index = np.argmin(np.abs(np.cumsum([0, *counts]) - target_drop_count))
    edges = [values[0] - 1, *values, values[-1] + 1]
    return float(edges[cutoff_index] + edges[cutoff_index + 1]) / 2


def _calibrate_score(margin: Column, threshold: float) -> Column:
    """Apply a sigmoid, shifted so that a margin of 0 maps to ``threshold``."""
    return threshold / (threshold + (1 - threshold) * F.exp(-margin))
