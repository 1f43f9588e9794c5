"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Every vector is stored with its cell. A query probes cells in order of distance, and the entries in
those cells are reranked by exact inner product. The probe depth is tuned empirically: a sample of
the queries is answered by brute force, and the depth is set to meet the target recall. Clustered
vectors need few cells, while unstructured vectors need most of them.

Cells are concatenated and split into equal-sized shards, so a large cell spans several. Each task
holds one shard and one block of the queries that probe it. A query carries the distance to its last
probed cell instead of a list of cells, so shuffle size per probe doesn't grow with the depth.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import tasks
from tallyhouse.llm.multi_index import ROUNDING_TOLERANCE, Quantiser
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import Scratch, materialize

SCORES = "query_id bigint, vec_id bigint, score double"
VISITS = "query_id bigint, vector array<double>, shard bigint, reach double"

ROWS_PER_CELL = 8
SHARD_ROWS = (1 << 10, 1 << 15)
BLOCK_QUERIES = 1 << 13
SCORES_PER_STEP = 1 << 22


@dataclass(frozen=True)
class VectorIndex:
    """A materialized (vec_id, vector, cell) table and the quantiser that assigned the cells."""

    entries: DataFrame
    quantiser: Quantiser
    dimensions: int


@dataclass(frozen=True)
class _CellLayout:
    """The entry count and inclusive shard range of each cell."""

    sizes: np.ndarray
    first_shards: np.ndarray
    last_shards: np.ndarray

    def shards_of(self, cells: np.ndarray) -> np.ndarray:
        non_empty = cells[self.sizes[cells] > 0]
        first_shards = self.first_shards[non_empty]
        last_shards = self.last_shards[non_empty]
        is_split = last_shards > first_shards
        extra_shards = map(
            np.arange, first_shards[is_split] + 1, last_shards[is_split] + 1
        )
        return np.unique(np.concatenate([first_shards, *extra_shards]))


def build_index(
    vectors: DataFrame, sample_rows: int = 16_384, max_centroids: int = 512
) -> VectorIndex:
    """Index all (vec_id, embedding) rows, fitting the codebooks on ``sample_rows`` of them.

    Null ids, null or zero vectors, and vectors with a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Duplicate ids keep the lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    with tasks.working_tables(spark, "indexing") as scratch:
        valid_vectors = scratch.keep(_clean_vectors(vectors))
        num_rows, max_length = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        dimensions = max(max_length or 0, 2)
        valid_vectors = _resize_vectors(valid_vectors, dimensions)
        id_hash = F.xxhash64("vec_id")
        # Prefilter, since a limit alone would send a full sample from every partition to one task.
        prefiltered = valid_vectors.where(
            F.pmod(id_hash, max(num_rows, 1)) < 2 * sample_rows
        )
        sample_table = (
            prefiltered.orderBy(id_hash, "vec_id").limit(sample_rows).toArrow()
        )
        sample = (
            _to_matrix(sample_table["vector"])
            if num_rows
            else np.zeros((1, dimensions))
        )
        quantiser = Quantiser.fit(
            sample, min(math.isqrt(num_rows // ROWS_PER_CELL) + 1, max_centroids)
        )

        def quantise(batches: tasks.Batches) -> Iterator[tasks.Columns]:
            for batch in batches:
                cells = quantiser.cells(_to_matrix(batch["vector"]))
                yield {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    "cell": cells,
                }

        schema = "vec_id bigint, vector array<double>, cell int"
        entries = materialize(
            tasks.map_partitions(valid_vectors, quantise, schema), "multi-index"
        )
    return VectorIndex(entries, quantiser, dimensions)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_size: int = 200,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate ``k`` nearest entries.

    Queries are (vec_id, embedding) rows, cleaned as in ``build_index``, and never match their own
    id. Each gets ``k`` rows, or all entries if there are fewer. Scores are exact, and ties go to
    the smaller id. The search is tuned to meet ``recall`` on ``sample_size`` hash-sampled queries.
    """
    with tasks.working_tables(queries.sparkSession, "searching") as scratch:
        queries = scratch.keep(_prepare_queries(queries, index))
        # Among identical vectors, only the k + 1 smallest ids can appear in a result. They share a
        # cell, so sorting by cell first avoids most full-vector comparisons.
        candidates = top_per_group(
            index.entries, ["cell", "vector"], [F.col("vec_id")], k + 1, "place"
        )
        entries = scratch.keep(candidates.drop("place"))
        sample = _sample_queries(queries, sample_size, seed=0)
        depth = _tune_probe_depth(
            recall, sample, _brute_force_search(entries, sample, k), index
        )
        scores = _rerank(entries, queries, index.quantiser, depth, k, scratch)
        return materialize(_select_top_k(scores, k), "neighbours")


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    sample_size: int = 200,
) -> float:
    """Return the recall@k of ``results``, sampling queries independently of the tuning sample."""
    sample = _sample_queries(_prepare_queries(queries, index), sample_size, seed=1)
    ground_truth = (
        _brute_force_search(index.entries, sample, k)
        .select("query_id", "vec_id")
        .toArrow()
    )
    expected = F.broadcast(results.sparkSession.createDataFrame(ground_truth))
    hits = results.join(expected, ground_truth.column_names, "left_semi").count()
    return hits / ground_truth.num_rows if ground_truth.num_rows else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = vectors.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    projected = valid_rows.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return projected.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _resize_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Zero-pad or truncate to ``dimensions``. Extra components would only be multiplied by zero."""
    zeros = F.array_repeat(F.lit(0.0), dimensions - F.size("vector"))
    return vectors.withColumn(
        "vector", F.slice(F.concat("vector", zeros), 1, dimensions)
    )


def _prepare_queries(vectors: DataFrame, index: VectorIndex) -> DataFrame:
    return _resize_vectors(_clean_vectors(vectors), index.dimensions).withColumnRenamed(
        "vec_id", "query_id"
    )


def _sample_queries(queries: DataFrame, size: int, seed: int) -> pa.Table:
    return (
        queries.orderBy(F.xxhash64("query_id", F.lit(seed)), "query_id")
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(
        scores, ["query_id"], [-F.col("score"), F.col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _brute_force_search(entries: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact nearest neighbours of a bounded table of queries in a single scan."""

    def scan_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for batch in batches:
            yield from _top_k_in_block(queries, pa.Table.from_batches([batch]), k)

    return _select_top_k(tasks.map_partitions(entries, scan_partition, SCORES), k)


def _tune_probe_depth(
    recall: float, sample: pa.Table, ground_truth: DataFrame, index: VectorIndex
) -> int:
    """Return the number of cells to probe per query to meet ``recall`` on the sample."""
    cells_by_query = defaultdict(list)
    true_neighbours = index.entries.join(F.broadcast(ground_truth), "vec_id")
    for row in true_neighbours.select("query_id", "cell").collect():
        cells_by_query[row.query_id].append(row.cell)
    depths = []
    all_cells = np.arange(index.quantiser.cell_count)
    for query in sample.to_pylist():
        distances = index.quantiser.distances(np.array(query["vector"]), all_cells)
        true_cells = cells_by_query[query["query_id"]]
        depths += [
            np.count_nonzero(distances < distances[cell]) + 1 for cell in true_cells
        ]
    return int(np.quantile(depths or [1], recall, method="higher"))


def _rerank(
    entries: DataFrame,
    queries: DataFrame,
    quantiser: Quantiser,
    depth: int,
    k: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each query's top ``k`` scores in every shard it probes."""
    spark = entries.sparkSession
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(quantiser.cell_count, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    shard_rows = int(np.clip(sizes.sum() // get_shuffle_partitions(spark), *SHARD_ROWS))

    cells = cell_counts.append_column(
        "start", pa.array(starts[cell_counts["cell"].to_numpy()])
    )
    position = F.col("start") + F.pmod(F.xxhash64("vec_id"), "count")
    sharded = entries.join(F.broadcast(spark.createDataFrame(cells)), "cell").select(
        *entries.columns, F.floor(position / shard_rows).alias("shard")
    )
    layout = _CellLayout(
        sizes, starts // shard_rows, (starts + sizes - 1) // shard_rows
    )
    route = partial(
        _route_queries, spark.sparkContext.broadcast((quantiser, layout)), depth, k
    )
    # Queries are small but expensive to process, so set the partition count instead of using AQE.
    repartitioned = queries.repartition(get_shuffle_partitions(spark), "query_id")
    probes = scratch.keep(tasks.map_partitions(repartitioned, route, VISITS))

    aggregates = F.count("*").alias("visits"), F.ceil(
        F.count("*") / BLOCK_QUERIES
    ).alias("blocks")
    shard_load = scratch.keep(probes.groupBy("shard").agg(*aggregates))
    query_block = F.pmod(F.xxhash64("query_id"), "blocks").alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    probes_with_load = lookup_join(
        probes, shard_load, "shard", frequency="visits", spread_by=["query_id"]
    )
    probes = probes_with_load.select(*probes.columns, query_block)
    replicas = sharded.join(shard_load, "shard").select(*sharded.columns, all_blocks)

    def rerank_tile(tile_queries: pa.Table, shard: pa.Table) -> pa.Table:
        empty_ids = {
            "query_id": tile_queries["query_id"][:0],
            "vec_id": shard["vec_id"][:0],
        }
        results = [
            empty_ids | {"score": np.empty(0)},
            *_top_k_in_block(tile_queries, shard, k, quantiser),
        ]
        return pa.concat_tables(map(pa.table, results))

    tile_keys = ["shard", "block"]
    return (
        probes.groupBy(tile_keys)
        .cogroup(replicas.groupBy(tile_keys))
        .applyInArrow(rerank_tile, SCORES)
    )


def _route_queries(
    routing: Broadcast, depth: int, k: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Route each query to the shards of its nearest ``depth`` cells.

    More cells are probed if those contain too few entries.
    """
    quantiser, layout = routing.value
    for batch in batches:
        for row, vector in enumerate(_to_matrix(batch["vector"])):
            cells, max_distance = quantiser.visit(vector, depth, layout.sizes, k + 1)
            shards = layout.shards_of(cells)
            replicas = batch.take(np.full(len(shards), row))
            yield {
                "query_id": replicas["query_id"],
                "vector": replicas["vector"],
                "shard": shards,
                "reach": np.full(len(shards), max_distance),
            }


def _top_k_in_block(
    queries: pa.Table, entries: pa.Table, k: int, quantiser: Quantiser | None = None
) -> Iterator[tasks.Columns]:
    """Yield each query's top ``k`` entries. With a quantiser, only probe cells within ``reach``."""
    if not entries.num_rows:
        return
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    cells = entries["cell"].to_numpy()
    distinct_cells = cells[tasks.mark_group_starts(cells)]
    cell_ranges = tasks.runs(cells)
    batch_size = max(1, SCORES_PER_STEP // len(ids))
    for start in range(0, queries.num_rows, batch_size):
        batch = queries.slice(start, batch_size)
        query_ids = batch["query_id"].to_numpy()
        query_vectors = _to_matrix(batch["vector"])
        if quantiser:
            is_probed = (
                quantiser.distances(query_vectors, distinct_cells)
                <= batch["reach"].to_numpy()
            )
            approx_scores = _score_probed_cells(
                query_vectors, is_probed, vectors, cell_ranges
            )
        else:
            approx_scores = query_vectors @ vectors.T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        rows, columns, scores = _top_k_per_row(
            approx_scores, query_vectors, vectors, ids, k
        )
        yield {"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores}


def _score_probed_cells(
    query_vectors: np.ndarray,
    is_probed: np.ndarray,
    vectors: np.ndarray,
    cell_ranges: list[tuple[int, int]],
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its probed cells, -inf elsewhere.

    For each cell, ``is_probed`` marks the queries that probe it and ``cell_ranges`` gives its row
    range in ``vectors``.
    """
    scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    for cell in np.flatnonzero(is_probed.any(axis=1)):
        rows = np.flatnonzero(is_probed[cell])
        cell_slice = slice(*cell_ranges[cell])
        scores[rows, cell_slice] = query_vectors[rows] @ vectors[cell_slice].T
    return scores


def _top_k_per_row(
    approx_scores: np.ndarray,
    query_vectors: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, columns, scores) for the top ``k`` scores in each row.

    Rounding error in a matrix product varies by position. Scores above or within tolerance of the
    k-th are therefore recomputed in component order, so identical vectors get identical scores.
    """
    kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids))
    ]
    tolerance = (
        ROUNDING_TOLERANCE * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    )
    rows, columns = np.nonzero(
        (approx_scores >= (kth_score - tolerance)[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(rows))
    for left, right in zip(query_vectors.T, vectors.T, strict=True):
        scores += left[rows] * right[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k], scores[top_k]
