"""Compressed token id files with random access to individual documents.

A corpus is a directory containing ``shards`` in the Zstandard seekable format and a Parquet
``manifest`` that lists them in order. Each frame stores whole documents as little-endian token ids,
16-bit if the vocabulary fits. Each shard ends with a document index and the seek table.

Each task attempt writes to unique file names, and only shards from successful attempts are
committed to the manifest. Orphaned files from a lost executor are never read.
"""

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm import documents, tasks
from tallyhouse.llm.seekable import FrameReader, FrameWriter
from tallyhouse.llm.tokenizing import ID_TYPE, encoder_for
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.files import StoragePath

SHARD_SCHEMA = "file string, id_bytes int, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint"
MANIFEST_SCHEMA = f"{SHARD_SCHEMA}, start bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "<i8"), ("frame", "<i8"), ("n_tokens", "<i8")]
)


@dataclass(frozen=True)
class ShardLayout:
    """Soft size limits: a frame or shard rolls over after the document that reaches its limit."""

    frame_tokens: int = 1 << 15
    shard_tokens: int = 1 << 27
    shard_docs: int = 1 << 20
    level: int = 3


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer: Broadcast,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Tokenize documents, write them to shards sorted by doc_id and return the manifest.

    Each document is terminated by ``end_id``, so a null or empty text encodes to ``end_id`` alone.
    Every row is written: null doc ids sort first, and ties are broken by text hash. Empty input
    gives an empty manifest, and the write fails if ``corpus_dir`` already has a manifest. Other
    columns are ignored. Each text is encoded whole regardless of length, and needs roughly 30x its
    size in task memory.
    """
    spark = docs.sparkSession
    root = StoragePath(spark, corpus_dir)
    (root / "shards").make_folder()
    # Order among duplicate rows doesn't matter, so salt with the source partition id to let range
    # partitioning split them.
    sorted_docs = (
        docs.select(
            *documents.row_key(),
            documents.text(),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*documents.ROW_KEY, "origin")
        .sortWithinPartitions(*documents.ROW_KEY)
    )
    write_partition = partial(_write_shards, root.uri, tokenizer, end_id, layout)
    shards = tasks.map_partitions(sorted_docs, write_partition, SHARD_SCHEMA)
    # There is only one row per file, so a single-partition window is safe.
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.withColumn("start", token_offset).write.parquet(f"{root.path}/manifest")
    return read_manifest(spark, corpus_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per shard, with its doc_id range and global token offset."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{corpus_dir}/manifest")


def read_token_files(
    spark: SparkSession, corpus_dir: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for all documents, or the doc ids in ``requested_docs``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
    integers. Only frames containing a requested document are read. Unknown and null doc ids are
    ignored, and repeated requests are deduplicated. A corrupt frame fails the job.
    """
    shards = read_manifest(spark, corpus_dir)
    if requested_docs is not None:
        shards = shards.join(_requests_by_shard(shards, requested_docs), "file")
    read_partition = partial(_read_shards, StoragePath(spark, corpus_dir).uri)
    return tasks.map_partitions(
        shards.repartition(get_shuffle_partitions(spark)),
        read_partition,
        DOCUMENT_SCHEMA,
    )


def _requests_by_shard(shards: DataFrame, requested_docs: DataFrame) -> DataFrame:
    """Return (file, wanted) with the requested doc ids in each shard's range, using binary search.

    The manifest is safe to broadcast: like any scan's file listing, it has one row per file.
    """
    id_ranges = shards.where(F.isnotnull("last_id")).select(
        "file", "first_id", "last_id"
    )
    broadcast_ranges = shards.sparkSession.sparkContext.broadcast(
        id_ranges.toArrow().sort_by("file")
    )

    def route_to_shards(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        files, first_ids, last_ids = (
            column.to_numpy() for column in broadcast_ranges.value.columns
        )
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            shard_indices = np.searchsorted(last_ids, doc_ids)
            stops = np.searchsorted(first_ids, doc_ids, "right")
            while (in_range := shard_indices < stops).any():
                yield {
                    "file": files[shard_indices[in_range]],
                    "doc_id": doc_ids[in_range],
                }
                shard_indices += 1

    requested_ids = requested_docs.select(documents.doc_id()).dropna()
    routed_ids = tasks.map_partitions(
        requested_ids, route_to_shards, "file string, doc_id bigint"
    )
    return routed_ids.groupBy("file").agg(F.collect_set("doc_id").alias("wanted"))


def _shard_path(root: str, filename: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a shard under the Hadoop URI ``root``."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), os.path.join(
            re.sub("^file:/+", "/", root), "shards", filename
        )
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", f"{root}/shards/{filename}")
    )


def _write_shards(
    root: str,
    tokenizer: Broadcast,
    end_id: int,
    layout: ShardLayout,
    batches: tasks.Batches,
) -> Iterator[tasks.Columns]:
    encoded_docs = _encode_documents(tokenizer, end_id, batches)
    for shard_number, first_doc in zip(count(), encoded_docs):
        filename = f"{TaskContext.get().partitionId():08}-{shard_number:06}-{uuid.uuid4().hex}.zst"
        filesystem, path = _shard_path(root, filename)
        with filesystem.open_output_stream(path, compression=None) as stream:
            index = _write_shard(
                FrameWriter(stream, layout.level),
                chain([first_doc], encoded_docs),
                layout,
            )
        doc_ids = index["doc_id"][index["has_id"] == 1].tolist() or [None]
        yield {
            "file": [filename],
            "id_bytes": [first_doc[1].itemsize],
            "first_id": doc_ids[:1],
            "last_id": doc_ids[-1:],
            "n_docs": [len(index)],
            "n_tokens": [int(index["n_tokens"].sum())],
        }


def _encode_documents(
    tokenizer: Broadcast, end_id: int, batches: tasks.Batches
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in tasks.split_batches(batches):
        encoder = encoder_for(tokenizer.value)
        token_ids, doc_offsets = encoder.encode(batch["text"], end_id)
        if max(encoder.highest_id, end_id) < 1 << 16:
            token_ids = token_ids.astype("<u2")
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(token_ids, doc_offsets[1:-1]),
            strict=True,
        )


def _write_shard(
    writer: FrameWriter,
    encoded_docs: Iterator[tuple[int | None, np.ndarray]],
    layout: ShardLayout,
) -> np.ndarray:
    """Write documents until the input is exhausted or the shard is full, and return its index."""
    entries = array("q")
    frame_buffer = []
    total_tokens = 0
    flushed_tokens = 0
    for num_docs, (doc_id, token_ids) in enumerate(encoded_docs, 1):
        entries.extend((doc_id or 0, doc_id is not None, len(writer), len(token_ids)))
        frame_buffer.append(token_ids)
        total_tokens += len(token_ids)
        if total_tokens - flushed_tokens >= layout.frame_tokens:
            writer.add(b"".join(frame_buffer))
            frame_buffer, flushed_tokens = [], total_tokens
        if total_tokens >= layout.shard_tokens or num_docs >= layout.shard_docs:
            break
    if frame_buffer:
        writer.add(b"".join(frame_buffer))
    index = np.array(entries, "<i8").view(INDEX_DTYPE)
    writer.finish(index.tobytes())
    return index


def _read_shards(root: str, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = _shard_path(root, shard["file"])
        with filesystem.open_input_file(path) as stream:
            yield from _decode_frames(FrameReader(stream, stream.size()), shard)


def _decode_frames(reader: FrameReader, shard: dict) -> Iterator[tasks.Columns]:
    index = np.frombuffer(reader.note(), INDEX_DTYPE)
    doc_offsets = np.cumsum(index["n_tokens"]) - index["n_tokens"]
    frame_offsets = doc_offsets[tasks.mark_group_starts(index["frame"])]
    if "wanted" in shard:
        is_requested = np.isin(index["doc_id"], shard["wanted"]) & (
            index["has_id"] == 1
        )
        index = index[is_requested]
        doc_offsets = doc_offsets[is_requested]
    for start, stop in tasks.runs(index["frame"]):
        entries = index[start:stop]
        frame_number = index["frame"][start]
        token_ids = np.frombuffer(
            reader.frame(frame_number), f"<u{shard['id_bytes']}"
        ).astype(ID_TYPE)
        doc_slices = zip(
            doc_offsets[start:stop] - frame_offsets[frame_number],
            entries["n_tokens"],
            strict=True,
        )
        yield {
            "doc_id": np.ma.array(entries["doc_id"], mask=entries["has_id"] == 0),
            "start": shard["start"] + doc_offsets[start:stop],
            "n_tokens": entries["n_tokens"],
            "ids": [
                token_ids[offset : offset + length].tobytes()
                for offset, length in doc_slices
            ],
        }
