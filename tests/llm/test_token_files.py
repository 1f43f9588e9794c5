"""Test lossless token file round trips with synthetic texts and simulated file corruption."""

import io
import shutil
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tallyhouse.llm import token_files
from tallyhouse.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from tallyhouse.session import using_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bag,
    make_corpus,
    pack_token_ids,
    random_text,
    load_tokenizers,
    with_conflicting_columns,
)

SMALL_LAYOUT = token_files.ShardLayout(
    frame_tokens=100, shard_tokens=2000, shard_docs=9
)


@pytest.fixture(scope="module")
def tokenizers(spark):
    return load_tokenizers(spark, "word_bpe_49k.json")


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_round_trips_all_documents_in_id_order(spark, tokenizers, tmp_path, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(60_000, 0),
        *[random_text(n, n) for n in range(60)],
    ]
    rows = [(3 * index - 20, text) for index, text in enumerate(texts)]
    output_dir = str(tmp_path / "with space")
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs = with_conflicting_columns(make_corpus(spark, rows[::-1]))
        manifest = token_files.write_token_files(
            docs, output_dir, tokenizers[1], end_id, SMALL_LAYOUT
        )
    encoded_docs = [pack_token_ids(tokenizers[0], text, end_id) for text in texts]
    lengths = [len(token_bytes) // 4 for token_bytes in encoded_docs]
    expected = zip(
        [doc_id for doc_id, _ in rows], accumulate([0, *lengths]), lengths, encoded_docs
    )
    assert sorted(
        bag(token_files.read_token_files(spark, output_dir)).elements()
    ) == list(expected)
    assert manifest.count() > 8


def test_write_and_lookup_handle_null_and_duplicate_ids(spark, tokenizers, tmp_path):
    rows = [
        (None, "no id"),
        (None, None),
        (0, "zero"),
        *[(5, "same")] * 25,
        (5, "other"),
        (6, ""),
    ]
    token_files.write_token_files(
        make_corpus(spark, rows), str(tmp_path), tokenizers[1], 1, SMALL_LAYOUT
    )
    stored = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    requested_ids = make_corpus(spark, [(5,), (5,), (0,), (4,), (99,), (None,)])
    actual = token_files.read_token_files(spark, str(tmp_path), requested_ids)
    assert actual.orderBy("start").collect() == [
        row for row in stored if row.doc_id in (0, 5)
    ]


def test_reads_only_frames_of_requested_documents(spark, tokenizers, tmp_path):
    texts = [random_text(80, seed) for seed in range(5)]
    layout = token_files.ShardLayout(frame_tokens=1)
    token_files.write_token_files(
        make_corpus(spark, texts), str(tmp_path), tokenizers[1], 1, layout
    )
    (shard,) = (tmp_path / "shards").iterdir()
    content = bytearray(shard.read_bytes())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    encoded_docs = [pack_token_ids(tokenizers[0], text, 1) for text in texts]
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        encoded_docs
    )

    shutil.copy(shard, shard.with_name("left-by-a-lost-task.zst"))
    content[30] ^= 1
    shard.write_bytes(content)
    actual = token_files.read_token_files(
        spark, str(tmp_path), make_corpus(spark, [(3,)])
    )
    assert bag(actual, "ids") == {(encoded_docs[3],): 1}
    with pytest.raises(PythonException, match="DamagedFileError"):
        token_files.read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tokenizers, tmp_path):
    token_files.write_token_files(
        make_corpus(spark, []), str(tmp_path), tokenizers[1], 1
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            make_corpus(spark, ["late"]), str(tmp_path), tokenizers[1], 1
        )
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    assert token_files.read_token_files(
        spark, str(tmp_path), make_corpus(spark, [(1,)])
    ).isEmpty()


def test_detects_checksum_mismatch_and_truncated_file():
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=1)
    writer.add(b"content")
    writer.finish(b"note")
    content = bytearray(stream.getvalue())
    content[-9 - 12 - 1] ^= 1
    reader = FrameReader(io.BytesIO(content), len(content))
    assert reader.note() == b"note"
    with pytest.raises(DamagedFileError, match="checksum"):
        reader.frame(0)
    for length in (3, len(content) - 1):
        with pytest.raises(DamagedFileError):
            FrameReader(io.BytesIO(content[:length]), length)
