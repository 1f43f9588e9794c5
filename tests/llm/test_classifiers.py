"""Test the quality ranker and language identification on synthetic texts and languages."""

import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tallyhouse.llm import language, quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bag,
    make_corpus,
    random_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo",
    "bb": "schö ber ung zei tä lich",
    "cc": "при вет да ко ни",
}


def make_language_text(lang, num_words, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def graded_text(key):
    """Generate a text for `key`; every fifth key gets one of three low-quality variants."""
    text = make_language_text("aa", 30 + key % 50, key)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text[:8] * 40,
    ]
    return text if key % 5 else low_quality_texts[key % 3]


def make_grades_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def ranker(spark):
    docs = make_corpus(
        spark,
        [
            *[(doc_id, graded_text(doc_id)) for doc_id in range(300)],
            (1, None),
            (None, "x"),
        ],
    )
    grade_rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(150)]
    grade_rows += [(2, 1), (3, None), (None, 0), (999, 0)]
    config = quality_model.TrainingConfig(max_labelled_rows=120)
    return quality_model.fit(
        with_conflicting_columns(docs), make_grades_df(spark, grade_rows), config
    )


def test_fit_logistic_recovers_weights_from_pairwise_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    is_preferred = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = quality_model.fit_logistic(
        np.where(is_preferred[:, None], differences, -differences), 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_held_out_low_quality_documents_score_below_threshold(spark, ranker):
    docs = make_corpus(
        spark, [(doc_id, graded_text(doc_id)) for doc_id in range(150, 450)]
    )
    scored_rows = quality_model.score(docs, ranker, threshold=0.3).collect()
    assert sum(row.accepted != (row.doc_id % 5 > 0) for row in scored_rows) <= 3
    assert all(row.accepted == (row.score >= 0.3) for row in scored_rows)


@pytest.mark.parametrize(("share", "accepted"), [(0.0, 40), (0.25, 30), (1.0, 0)])
def test_rejects_requested_fraction_of_documents(spark, ranker, share, accepted):
    scored_df = quality_model.score(
        make_corpus(spark, list(map(graded_text, range(40)))), ranker, share
    )
    assert scored_df.where("accepted").count() == accepted


def test_score_depends_only_on_full_text(spark, ranker):
    long_text = make_language_text("aa", 40_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + long_text.upper().replace(" ", "!! "),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*enumerate(texts), *enumerate(texts), (None, "x")])
    )
    row_counts = bag(quality_model.score(docs, ranker), "doc_id", "score")
    scores = dict(row_counts.keys())
    assert sorted(row_counts.values()) == [1] + [2] * len(texts)
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[0], scores[None]) == (scores[1], scores[3])
    assert scores[len(texts) - 1] < scores[len(texts) - 2]


@pytest.mark.parametrize(
    ("rows", "accepted"), [([], 2), ([(0, 1)], 2), ([(0, 0), (1, 0)], 0)]
)
def test_documents_rank_equally_without_preference_pairs(spark, rows, accepted):
    docs = make_corpus(spark, ["one text", "ANOTHER!!"])
    ranker = quality_model.fit(docs, make_grades_df(spark, rows))
    assert not ranker.merits(pa.array(["anything"])).any()
    assert quality_model.score(docs, ranker).where("accepted").count() == accepted
    assert quality_model.score(make_corpus(spark, []), ranker).isEmpty()


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (0, make_language_text(lang, 60, n), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    rows += [
        *[rows[0]] * 500,
        (1, None, "dd"),
        (2, "1 2 3", "dd"),
        (None, random_text(50, 1), None),
    ]
    return language.train_dictionaries(
        with_conflicting_columns(make_corpus(spark, rows)),
        language.SamplingConfig(passages=50),
    )


def test_dictionaries_are_size_bounded_and_deduplicated(dictionaries):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert all(8000 < len(content) <= 50 * 256 for content in dictionaries.values())
    assert dictionaries["aa"].count(make_language_text("aa", 10, 0).encode()) <= 1


def test_held_out_texts_of_any_length_are_identified(spark, dictionaries):
    lengths = (2, 4, 10, 100, 30_000)
    rows = [
        (None, make_language_text(lang, n, 1000 + n), lang)
        for lang in SYLLABLES
        for n in lengths
    ]
    rows += [(1, text.upper().replace(" ", "!! "), lang) for _, text, lang in rows]
    predictions = language.identify_languages(
        with_conflicting_columns(make_corpus(spark, rows)), dictionaries
    ).collect()
    assert len(predictions) == len(rows)
    assert all(row.language == row.best_guess == row.lang for row in predictions)
    assert all(0.5 < row.confidence <= 1 and row.score == "mine" for row in predictions)


def test_texts_without_letters_or_with_low_margin_are_undetermined(spark, dictionaries):
    docs = make_corpus(spark, [None, "", " 12 ½ 🎪 \u0301", "漢字仮名交じり文"])
    assert bag(
        language.identify_languages(docs, dictionaries),
        "best_guess",
        "language",
        "confidence",
    ) == {
        ("und", "und", 0): 3,
        (next(iter(dictionaries)), "und", 1 / 3): 1,
    }


def test_handles_zero_one_or_too_many_languages(spark, dictionaries):
    docs = make_corpus(spark, [make_language_text("bb", 30, 999), "漢字"])
    predictions_df = language.identify_languages(docs, {"bb": dictionaries["bb"]})
    assert bag(predictions_df, "best_guess", "language") == {
        ("bb", "bb"): 1,
        ("bb", "und"): 1,
    }
    assert language.train_dictionaries(make_corpus(spark, [])) == {}
    assert bag(language.identify_languages(docs, {}), "best_guess", "confidence") == {
        ("und", 0): 2
    }
    assert language.identify_languages(make_corpus(spark, []), dictionaries).isEmpty()
    two_language_df = make_corpus(spark, [(0, "a", "a"), (1, "b", "b")])
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.train_dictionaries(
            two_language_df, language.SamplingConfig(max_languages=1)
        )


def test_ranking_and_cutoff_match_reference_pairwise_gradient_descent(spark):
    texts = list(map(graded_text, range(200)))
    features = quality_model.extract_features(pa.array(texts)).astype(np.float64)
    positives = features[:40][np.arange(40) % 5 > 0]
    negatives = features[:40:5]
    differences = (positives[:, None] - negatives).reshape(-1, features.shape[1])
    weights = np.zeros(features.shape[1])
    for _ in range(2000):
        misrank_probs = 1 / (1 + np.exp(differences @ weights))
        weights += 0.5 * (
            misrank_probs @ differences / len(differences) - 0.01 * weights
        )
    raw_scores = features @ weights

    docs = make_corpus(spark, texts)
    grades_df = make_grades_df(spark, [(n, int(n % 5 > 0)) for n in range(40)])
    ranker = quality_model.fit(
        docs, grades_df, quality_model.TrainingConfig(penalty=0.01)
    )
    scored_rows = sorted(quality_model.score(docs, ranker, drop_share=0.2).collect())
    assert np.corrcoef([row.merit for row in scored_rows], raw_scores)[0, 1] > 0.999
    assert [row.accepted for row in scored_rows] == list(
        raw_scores > np.quantile(raw_scores, 0.2)
    )


def test_predictions_match_reference_compression_and_overwrite_conflicting_columns(
    spark, dictionaries
):
    def compressed_size(text, content):
        compression_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        block = language.BLOCK_FRAME % text.encode()
        return len(
            zstandard.ZstdCompressor(
                language.COMPRESSION_LEVEL, compression_dict
            ).compress(block)
        )

    def reference_prediction(text):
        sizes = {
            lang: compressed_size(text, content)
            for lang, content in dictionaries.items()
        }
        best_lang, (best_size, second_size, *_) = min(sizes, key=sizes.get), sorted(
            sizes.values()
        )
        is_confident = second_size - best_size >= max(2, 0.02 * second_size)
        return (
            text,
            best_lang,
            best_lang if is_confident else "und",
            (second_size - best_size) / second_size,
        )

    texts = [
        f"{make_language_text('aa', n, n)} {make_language_text('bb', 41 - n, n)}"
        for n in range(1, 41)
    ]
    predictions_df = language.identify_languages(
        with_conflicting_columns(make_corpus(spark, texts)), dictionaries
    )
    expected = set(map(reference_prediction, texts))
    assert (
        bag(predictions_df, "text", "best_guess", "language", "margin").keys()
        == expected
    )
    assert {row[2] for row in expected} == {"aa", "bb", "und"}
