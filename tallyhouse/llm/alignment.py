"""Cross-tokenizer alignment: match token ids that encode the same bytes and count each id pair.

1. A first pass aligns all documents, and each task computes partial document counts per pair.
2. The distinct pairs are sharded by their A token id, and each shard gets a minimal perfect hash.
3. Partial counts become dense vectors indexed by that hash, which are summed by tree aggregation.
4. A second pass realigns the documents and looks up their links, verifying every key.

No documents are shuffled as long as the count tables are small enough to broadcast. A frequent pair
takes one row per partial aggregate and one element per vector, so it does not cause task skew.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import documents, tasks
from tallyhouse.llm.documents import ROW_KEY
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.token_groups import ID_BITS, TokenizerDefinitions, aligner_for
from tallyhouse.llm.tokenizing import FOLDER_VARIABLE
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, materialize

HASH_SCHEMA = "shard bigint, size bigint, pilots binary, keys binary"
VECTOR_SCHEMA = "shard bigint, lane bigint, counts binary"
ALIGNMENT_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
)
SCORE_COLUMNS = ("n_best", "count_sum")


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that bound memory usage without affecting the result.

    A shard holds at most its share of all possible pairs: 3.2 million for vocabularies of 50,000
    and 32,000. A task flushes its partial counts at ``tally_pairs`` rows, and each aggregation tree
    node sums ``fan_in`` vectors. Each pair takes 21 bytes in a broadcast.
    """

    shards: int = 512
    tally_pairs: int = 1 << 21
    fan_in: int = 4
    max_broadcast_pairs: int = 1 << 22


@dataclass(frozen=True)
class PairCounts:
    """Document frequencies of ``size`` pairs, stored as a perfect hash and a vector per shard."""

    tables: DataFrame
    size: int

    def pairs(self) -> DataFrame:
        """Return (a_id, b_id, documents, is_best); is_best flags each a_id's most frequent pairs."""
        schema = "a_id bigint, b_id bigint, documents bigint, is_best boolean"
        return tasks.map_partitions(self.tables, _unpack_pair_counts, schema)


def broadcast_tokenizers(
    spark: SparkSession,
    byte_level_path: str,
    sentence_piece_path: str,
    base_dir: str | None = None,
) -> Broadcast:
    """Broadcast tokenizer A's JSON file and B's model. ``base_dir`` defaults to $TOKENIZER_DIR."""
    a_path, b_path = (
        (
            Path(path)
            if os.path.isabs(path)
            else Path(base_dir or os.environ[FOLDER_VARIABLE], path)
        )
        for path in (byte_level_path, sentence_piece_path)
    )
    return spark.sparkContext.broadcast(
        TokenizerDefinitions(a_path.read_text(encoding="utf-8"), b_path.read_bytes())
    )


def align(
    docs: DataFrame, tokenizers: Broadcast, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add each text's aligned token id ``groups``, as ``a1,a2|b1;a3|b2,b3``, and its link scores.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``count_sum`` is
    the sum of the links' document frequencies, and ``n_best`` counts the links that are the most
    frequent pair for their A id, including ties. Both tokenizers encode the text with a leading
    space. A text that is null or empty, or whose bytes either one alters, gets zeros and no groups.

    Every row counts as a document, including duplicates and rows with a null id. Empty input gives
    empty output. The added columns replace existing columns of the same name. Each text is loaded
    in full regardless of length, and needs roughly sixty times its size in task memory.
    """
    pair_counts = count_pairs(docs, tokenizers, config)
    if pair_counts.size > config.max_broadcast_pairs:
        return _score_alignments_by_join(docs, tokenizers, pair_counts)
    tables = docs.sparkSession.sparkContext.broadcast(
        _PairCountLookup(pair_counts.tables, config.shards)
    )
    schema = ", ".join(
        [ALIGNMENT_SCHEMA, *[f"{name} bigint" for name in SCORE_COLUMNS]]
    )
    return tasks.annotate(docs, partial(_score_alignments, tokenizers, tables), schema)


def count_pairs(
    docs: DataFrame, tokenizers: Broadcast, config: ShardingConfig = ShardingConfig()
) -> PairCounts:
    """Run the first pass of ``align``. The result's ``pairs`` map one vocabulary to the other."""
    with tasks.working_tables(docs.sparkSession, "pair-counts") as scratch:
        count_fn = partial(_count_partition_pairs, tokenizers, config.tally_pairs)
        texts = docs.select(documents.text())
        partial_counts = scratch.keep(
            tasks.map_partitions(texts, count_fn, "pair bigint, documents bigint")
        )
        shard = (F.shiftright("pair", ID_BITS) % config.shards).alias("shard")
        distinct_pairs = partial_counts.select("pair").distinct().select("pair", shard)
        hashes = scratch.keep(
            tasks.map_groups(distinct_pairs, "shard", _build_hash, HASH_SCHEMA)
        )
        num_pairs = hashes.agg(F.sum("size")).first()[0] or 0
        num_lanes = partial_counts.count() // max(num_pairs * config.fan_in, 1) + 1
        totals = _tree_aggregate_counts(
            partial_counts.select("*", shard), hashes, num_lanes, config.fan_in, scratch
        )
        tables = hashes.join(totals.drop("lane").hint("merge"), "shard")
        return PairCounts(materialize(tables, "pair-counts"), num_pairs)


def _count_partition_pairs(
    tokenizers: Broadcast, limit: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    aligner = aligner_for(tokenizers.value)
    buffer = []

    def flush() -> tasks.Columns:
        totals = (
            pa.concat_tables(buffer)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        buffer.clear()
        return {
            "pair": totals["pair"].to_numpy(),
            "documents": totals["n_sum"].to_numpy(),
        }

    for batch in tasks.split_batches(batches):
        buffer.append(pa.table(aligner.align(batch["text"]).holders(), ["pair", "n"]))
        if sum(map(len, buffer)) >= limit:
            yield flush()
    if buffer:
        yield flush()


def _build_hash(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    rows = pa.Table.from_batches(list(batches))
    perfect_hash = PerfectHash.build(rows["pair"].to_numpy())
    serialized = {
        "pilots": [perfect_hash.pilots.tobytes()],
        "keys": [perfect_hash.keys.tobytes()],
    }
    yield {"shard": [rows["shard"][0]], "size": [len(rows)], **serialized}


def _tree_aggregate_counts(
    tallies: DataFrame, hashes: DataFrame, num_lanes: int, fan_in: int, scratch: Scratch
) -> DataFrame:
    """Sum partial counts into one ``VECTOR_SCHEMA`` row per shard, salting the leaves by ``lane``."""
    lane = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), num_lanes)
    all_lanes = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_lanes - 1)))
    leaves = tallies.withColumn("lane", lane).groupBy("shard", "lane")
    leaves = leaves.cogroup(
        hashes.withColumn("lane", all_lanes).groupBy("shard", "lane")
    )
    vectors = scratch.keep(leaves.applyInArrow(_build_dense_vector, VECTOR_SCHEMA))
    while num_lanes > 1:
        num_lanes = -(-num_lanes // fan_in)
        nodes = vectors.withColumn("lane", F.col("lane") % num_lanes)
        nodes = nodes.withColumn("node", F.col("shard") * num_lanes + F.col("lane"))
        vectors = scratch.keep(
            tasks.map_groups(nodes, "node", _add_vectors, VECTOR_SCHEMA)
        )
    return vectors


def _build_dense_vector(tallies: pa.Table, hashed: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.from_bytes(
        hashed["pilots"].to_pylist(), hashed["keys"].to_pylist()
    )
    counts = np.zeros(len(perfect_hash.keys), np.int64)
    np.add.at(
        counts,
        perfect_hash.slots(tallies["pair"].to_numpy()),
        tallies["documents"].to_numpy(),
    )
    return hashed.select(["shard", "lane"]).append_column(
        "counts", [[counts.tobytes()]]
    )


def _add_vectors(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    total = np.int64(0)
    for batch in batches:
        total = sum(
            (np.frombuffer(row.as_buffer(), np.int64) for row in batch["counts"]), total
        )
    yield {
        "shard": batch["shard"][:1],
        "lane": batch["lane"][:1],
        "counts": [total.tobytes()],
    }


def _is_best(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    a_ids = pairs >> ID_BITS
    max_counts = np.zeros(a_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, a_ids, counts)
    return counts == max_counts[a_ids]


def _unpack_pair_counts(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for batch in batches:
        for serialized in zip(batch["keys"], batch["counts"], strict=True):
            pairs, counts = (
                np.frombuffer(values.as_buffer(), np.int64) for values in serialized
            )
            ids = dict(
                zip(("a_id", "b_id"), np.divmod(pairs, 1 << ID_BITS), strict=True)
            )
            yield {**ids, "documents": counts, "is_best": _is_best(pairs, counts)}


class _PairCountLookup:
    """Lookup table built by concatenating the perfect hashes and count vectors of all shards."""

    def __init__(self, tables: DataFrame, shards: int):
        rows_by_shard = {row.shard: row for row in tables.collect()}
        pilots, keys, counts = (
            [
                rows_by_shard[shard][name] if shard in rows_by_shard else b""
                for shard in range(shards)
            ]
            for name in ("pilots", "keys", "counts")
        )
        self._shards = shards
        self._hash = PerfectHash.from_bytes(pilots, keys)
        self._counts = np.frombuffer(b"".join(counts), np.int64)
        self._is_best = _is_best(self._hash.keys, self._counts)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``is_best`` flag and document count for each pair."""
        slots = self._hash.slots(pairs, (pairs >> ID_BITS) % self._shards)
        return self._is_best[slots], self._counts[slots]


def _score_alignments(
    tokenizers: Broadcast, tables: Broadcast | None, texts: pa.Array
) -> tasks.Columns:
    alignment = aligner_for(tokenizers.value).align(texts)
    link_stats = tables.value.look_up(alignment.links.pairs) if tables else ()
    scores = dict(zip(SCORE_COLUMNS, map(alignment.sum_over_links, link_stats)))
    return {**alignment.sizes(), "groups": alignment.written(), **scores}


def _score_alignments_by_join(
    docs: DataFrame, tokenizers: Broadcast, pair_counts: PairCounts
) -> DataFrame:
    """Join each distinct row's links to the counts when ``align`` has too many to broadcast."""
    texts = docs.select(*documents.row_key(), documents.text()).dropDuplicates(ROW_KEY)
    schema = ", ".join(
        f"{name} bigint" for name in (*ROW_KEY, "a_id", "b_id", "weight")
    )
    links = tasks.map_texts(texts, partial(_extract_links, tokenizers), schema)
    with tasks.working_tables(docs.sparkSession, "links") as scratch:
        pairs = scratch.keep(pair_counts.pairs())
        agg_exprs = F.expr("sum(if(is_best, weight, 0))"), F.expr(
            "sum(weight * documents)"
        )
        grouped_links = lookup_join(
            links, pairs, ["a_id", "b_id"], frequency="documents"
        ).groupBy(ROW_KEY)
        scores = materialize(
            grouped_links.agg(*agg_exprs).toDF(*ROW_KEY, *SCORE_COLUMNS), "scores"
        )
    scored = documents.join_results(
        docs.select(documents.columns_except(docs, *SCORE_COLUMNS)), scores
    )
    scored = scored.select(
        "row.*", *[F.coalesce(name, F.lit(0)).alias(name) for name in SCORE_COLUMNS]
    )
    aligned = tasks.annotate(
        scored, partial(_score_alignments, tokenizers, None), ALIGNMENT_SCHEMA
    )
    return aligned.select(
        *documents.columns_except(aligned, *SCORE_COLUMNS), *SCORE_COLUMNS
    )


def _extract_links(tokenizers: Broadcast, batch: pa.RecordBatch) -> tasks.Columns:
    row_indices, pairs, weights = (
        aligner_for(tokenizers.value).align(batch["text"]).links_by_text()
    )
    a_ids, b_ids = np.divmod(pairs, 1 << ID_BITS)
    keys = {name: batch[name].take(row_indices) for name in ROW_KEY}
    return {**keys, "a_id": a_ids, "b_id": b_ids, "weight": weights}
