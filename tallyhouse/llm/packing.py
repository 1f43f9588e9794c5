"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open and places every piece in the best fit.
When none has enough capacity, the fullest is closed. Windows still open at the end of a partition
are leftovers, and are merged with those of neighbouring partitions. Only leftovers are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count
from operator import attrgetter
from typing import NamedTuple

from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import documents, tasks
from tallyhouse.llm.tokenizing import ID_TYPE, encoder_for
from tallyhouse.sources.scratch import materialize

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint, merge_group int"
)
PARTITIONS_PER_MERGE = 8
# The low bits of a sequence id are a counter. The high bits identify the task that closed it.
COUNTER_BITS = 32


@dataclass(frozen=True)
class WindowConfig:
    """Sequence length, maximum number of open windows, and padding allowed when closing one."""

    length: int = 1024
    open: int = 64
    max_padding: int = 8

    def __post_init__(self):
        if min(self.length, self.open) < 1 or self.max_padding < 0:
            raise ValueError(f"can't pack into {self}")


class Piece(NamedTuple):
    """A span of ``length`` token ids from a document, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(
            self.doc_id, self.start + start, stop - start, self.doc_tokens, ids
        )


@dataclass(slots=True)
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class Packer:
    """Best-fit packing with a bounded number of open windows."""

    def __init__(self, windows: WindowConfig):
        self._windows = windows
        self._by_room: list[_Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces of any length, yielding each sequence as it is completed."""
        length = self._windows.length
        for piece in pieces:
            aligned_length = piece.length - piece.length % length
            for start in range(0, aligned_length, length):
                yield [piece.part(start, start + length)]
            if aligned_length < piece.length:
                yield from self._place(piece.part(aligned_length, piece.length))

    def leftovers(self) -> list[list[Piece]]:
        """Return the pieces of each window that is still open, fullest window first."""
        return [window.pieces for window in self._by_room]

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        best_fit = bisect_left(self._by_room, piece.length, key=attrgetter("room"))
        if best_fit < len(self._by_room):
            window = self._by_room.pop(best_fit)
        else:
            window = _Window(self._windows.length)
            if len(self._by_room) == self._windows.open:
                fullest = self._by_room.pop(0)
                if fullest.room > self._windows.max_padding:
                    fullest.pieces.append(piece.part(0, fullest.room))
                    piece = piece.part(fullest.room, piece.length)
                yield fullest.pieces
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(self._by_room, window, key=attrgetter("room"))
        else:
            yield window.pieces


def pack(
    docs: DataFrame,
    tokenizer: Broadcast,
    end_id: int,
    windows: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences.

    Returns (doc_id, start, length, doc_tokens, ids, sequence_id, offset) for every piece.

    A document is encoded as its token ids plus ``end_id``, and each token is in exactly one piece.
    ``ids`` holds little-endian 32-bit integers. A document is split only if it is longer than a
    window, or to fill one that would otherwise close with more than ``max_padding``. Sequence ids
    are unique but not consecutive.

    A null or empty text encodes to just ``end_id``. Every row is packed, including those with null
    or duplicate ids, and empty input gives empty output. Best-fit ties go to the window that
    reached that fill level first. Other columns are ignored. Text length is not limited, and each
    text uses about 30 times its size in task memory.
    """
    spark = docs.sparkSession
    texts = docs.select(documents.doc_id(), documents.text())
    pack_partition = partial(_pack_partition, tokenizer, end_id, windows)
    packed = materialize(
        tasks.map_partitions(texts, pack_partition, PIECE_SCHEMA), "packed"
    )
    leftovers = packed.where(F.isnotnull("merge_group"))
    merged = tasks.map_groups(
        leftovers, "merge_group", partial(_merge_leftovers, windows), PIECE_SCHEMA
    )
    return packed.where(F.isnull("merge_group")).unionByName(merged).drop("merge_group")


def assemble_sequences(
    pieces: DataFrame, windows: WindowConfig = WindowConfig(), pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from ``pack`` into (sequence_id, n_tokens, offsets, ids) rows.

    ``offsets`` holds the start of each piece. ``ids`` is padded to the window length, unless the
    token count is a power of two, since those sequences can be batched without padding.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        windows.length - F.col("n_tokens")
    )
    pad_hex = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex())
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
    )


def _pack_partition(
    tokenizer: Broadcast, end_id: int, windows: WindowConfig, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    partition_id = TaskContext.get().partitionId()
    packer = Packer(windows)
    sequence_ids = count(2 * partition_id << COUNTER_BITS)
    for batch in tasks.split_batches(batches):
        ids, bounds = encoder_for(tokenizer.value).encode(batch["text"], end_id)
        spans = zip(batch["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist())
        doc_pieces = (
            Piece(doc_id, 0, b - a, b - a, ids[a:b].tobytes()) for doc_id, a, b in spans
        )
        yield _build_piece_rows(packer.pack(doc_pieces), sequence_ids)
    yield _build_piece_rows(
        packer.leftovers(), sequence_ids, partition_id // PARTITIONS_PER_MERGE
    )


def _merge_leftovers(
    windows: WindowConfig, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Repack leftovers with best-fit decreasing, then compact the rest using one open window."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    rows.sort(key=lambda row: (-row["length"], row["sequence_id"], row["offset"]))
    sequence_ids = count((2 * rows[0]["merge_group"] + 1) << COUNTER_BITS)
    packer = Packer(windows)
    final_packer = Packer(replace(windows, open=1))
    yield _build_piece_rows(
        packer.pack(Piece(*map(row.get, Piece._fields)) for row in rows), sequence_ids
    )
    for window in packer.leftovers():
        yield _build_piece_rows(final_packer.pack(window), sequence_ids)
    yield _build_piece_rows(final_packer.leftovers(), sequence_ids)


def _build_piece_rows(
    sequences: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    merge_group: int | None = None,
) -> tasks.Columns:
    rows = []
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset, merge_group))
            offset += piece.length
    column_names = (*Piece._fields, "sequence_id", "offset", "merge_group")
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
