"""Test the plans on sample data and the pipeline on synthetic documents with known edge cases."""

import zlib
from collections import Counter
from statistics import mean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import plans
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    bag,
    make_corpus,
    pack_token_ids,
    random_text,
    load_tokenizers,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

STATED_IN_SQL = {
    "rule_verdicts": plans.RULE_MEASURES_SQL,
    "repeated_passages": plans.REPEATED_PASSAGES_SQL,
    "near_duplicate_groups": plans.NEAR_DUPLICATE_GROUPS_SQL,
    "near_copy_verdicts": plans.NEAR_COPY_VERDICTS_SQL,
}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def read_column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(STATED_IN_SQL[name])
        actual = getattr(plans, name)(spark, data_dir)
        assert_same_rows(values(actual, *expected.columns), expected.fetchall())


def test_token_file_and_packed_piece_checksums_match_token_ids(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = read_column(data_dir, "documents", "text")
    word_tokenizer, _ = load_tokenizers(spark, "word_bpe_49k.json")
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        token_bytes = pack_token_ids(word_tokenizer, text, 1)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert sorted(values(plans.token_file_digests(spark, data_dir))) == expected

    byte_tokenizer, _ = load_tokenizers(spark, "byte_bpe_50k.json")
    encoded_docs = {
        doc_id: pack_token_ids(byte_tokenizer, text, 0)
        for doc_id, text in texts.items()
    }
    pieces = plans.packed_pieces(spark, data_dir).collect()
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            encoded_docs[doc_id][4 * start : 4 * (start + length)]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert 4 * total_tokens == sum(map(len, encoded_docs.values()))
    assert total_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})


def test_source_mix_approximately_preserves_total_word_count(spark, data_dir):
    by_source = plans.source_mix(spark, data_dir).toPandas().groupby("source")
    targets = by_source["target"].first()
    max_sizes = by_source["size"].max()
    assert targets.sum() == pytest.approx(by_source["size"].sum().sum())
    assert list(targets[:4] / targets.iloc[2]) == pytest.approx([5, 2, 1, 5])
    assert ((by_source["taken"].sum() - targets).abs() <= max_sizes / 2).all()


def test_quality_classifier_accuracy_on_held_out_documents(spark, data_dir):
    labels = read_column(data_dir, "labels", "quality")
    scored = plans.quality_scores(spark, data_dir)
    held_out = values(scored.where("held_out"), "doc_id", "predicted")
    assert (
        mean(
            labels[doc_id] == predicted
            for doc_id, predicted in held_out
            if doc_id in labels
        )
        >= 0.95
    )


def test_language_classifier_accuracy_on_held_out_documents(spark, data_dir):
    labels = read_column(data_dir, "documents", "lang")
    predictions = plans.languages(spark, data_dir)
    held_out = values(predictions.where("held_out"), "doc_id", "lang_pred")
    assert mean(labels[doc_id] == predicted for doc_id, predicted in held_out) >= 0.98


def test_nearest_vectors_recall_is_at_least_90_percent(spark, data_dir):
    vectors = read_column(data_dir, "embeddings", "embedding")
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    scores = np.where(ids[:, None] == ids, -np.inf, points @ points.T)
    nearest = zip(ids, ids[scores.argsort()[:, -20:]], strict=True)
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in nearest
        if query_id % 20 == 0
        for vec_id in vec_ids
    }
    actual = values(plans.nearest_vectors(spark, data_dir), "query_id", "vec_id")
    assert len(actual) == len(expected)
    assert len(expected & set(actual)) >= 0.9 * len(expected)


def test_detects_documents_with_license_mentions(spark, data_dir):
    texts = read_column(data_dir, "documents", "text")
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "Licens" in text or "rights reserved" in text
    }
    actual = plans.license_findings(spark, data_dir).where("n_matches > 0")
    assert {doc_id for (doc_id,) in values(actual, "doc_id")} == expected_ids


def run_stages(spark, docs):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, "unused"), name))
    return results


def test_each_stage_processes_previous_stage_output(spark):
    tokenizer, _ = load_tokenizers(spark, "byte_bpe_50k.json")
    clean_texts = {doc_id: random_text(80, doc_id) + "\n" for doc_id in range(20)}
    passage = random_text(55, 100)
    texts = clean_texts | {
        20: None,
        21: "spam " * 80,
        22: clean_texts[1],
        23: f"{clean_texts[2]} more",
        24: f"{random_text(60, 24)} {passage}",
        25: f"{passage} {random_text(60, 25)}",
        26: passage,
        None: random_text(70, 27),
    }
    rows = [
        (doc_id, text, None, ("a", None)[(doc_id or 0) % 2], 0)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(make_corpus(spark, [*rows, rows[3]]))
    *stage_outputs, pieces = run_stages(spark, docs)
    filtered, deduplicated, trimmed, mixed = stage_outputs

    assert all(output.columns == docs.columns for output in stage_outputs)
    assert (bag(docs, "doc_id") - bag(filtered, "doc_id")).keys() == {(20,), (21,)}
    assert (bag(filtered, "doc_id") - bag(deduplicated, "doc_id")).keys() == {
        (3,),
        (22,),
        (23,),
    }
    assert (bag(deduplicated, "doc_id") - bag(trimmed, "doc_id")).keys() == {(26,)}
    assert {row[:2] + row[4:5] for row in bag(trimmed) - bag(deduplicated)} == {
        (doc_id, random_text(60, doc_id), len(random_text(60, doc_id)))
        for doc_id in (24, 25)
    }
    assert bag(mixed).keys() <= bag(trimmed).keys()
    word_counts, token_counts = Counter(), Counter()
    for row in mixed.collect():
        word_counts[row.source] += len(row.text.split())
        token_counts[row.doc_id] += len(pack_token_ids(tokenizer, row.text, 0)) // 4
    assert word_counts == pytest.approx({"a": 1790 * 5 / 7, None: 1790 * 2 / 7}, abs=40)
    assert dict(values(pieces.groupBy("doc_id").sum("length"))) == token_counts


def test_each_stage_handles_null_empty_and_long_texts_in_isolation(spark):
    tokenizer, _ = load_tokenizers(spark, "byte_bpe_50k.json")
    texts = [None, "", random_text(300_000, 1)]
    docs = with_conflicting_columns(make_corpus(spark, texts))
    *stage_outputs, pieces = [
        stage(spark, docs, "unused") for _, stage in corpus_pipeline.STAGES
    ]
    all_rows = bag(docs)
    long_text_rows = bag(docs.where("doc_id = 2"))
    assert list(map(bag, stage_outputs)) == [
        long_text_rows,
        all_rows,
        all_rows,
        long_text_rows,
    ]
    assert dict(values(pieces.groupBy("doc_id").sum("length"))) == {
        doc_id: len(pack_token_ids(tokenizer, text, 0)) // 4
        for doc_id, text in enumerate(texts)
    }


def test_pipeline_handles_empty_table(spark, tmp_path):
    load_tokenizers(spark, "byte_bpe_50k.json")
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
