"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's sampling rate is its target size divided by its actual size. At a rate of 1.4, each
document gets one copy plus a fractional allocation (the ``claim`` field) of 0.4 times its word
count. Each pivotal step randomly transfers allocation between two documents until one is rounded up
to a full copy or down to zero, with probabilities that preserve both expected values. The other
document carries over to the next step. The total allocation is conserved, so a source misses its
target by at most half a document, whereas the error of independent sampling grows with the square
root of the document count.

Sampling runs as a tree reduction: each small group resolves all but one member, which joins a group
at the next level. Randomness is hash-based, so reruns are deterministic. Only built-in Spark
functions are used.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import is_broadcastable, union_all
from tallyhouse.llm import documents
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.sources.scratch import Scratch

GROUP_SIZE = 48
# Null-safe join key: structs compare equal even when the source name inside is null.
SOURCE_KEY = "source_key"
# Rows with the same id, text and source are duplicates, counted in `twins`. Each gets
# `whole_copies` copies, and the `extras` are distributed among them, at most one per row.
ALLOTMENT = ("twins", "whole_copies", "extras")

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. A None key matches the null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source = F.col("source")
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))

    return assign_weights


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the weights in ``cycle`` to sources round-robin.

    Sources are ordered by code point, with null last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_by = [F.isnull("source"), F.col("source")]
        ranked = rank_rows(
            sources, [], order_by, "place", groups_are_small=is_broadcastable(sources)
        )
        weight_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(w) for w in cycle])[weight_index]
        ).drop("place")

    return assign_weights


def allocate_copies(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with doc_id, source, size, source_size, target and copies.

    Sizes are word counts. A budget of ``share`` times the total word count is split among sources
    by weight. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the uncapped sources. A source without a positive weight gets no copies.

    Documents with a null source are treated as one source. Documents with no words get no copies.
    Every row counts as a document, so some duplicate rows may get one more copy than others. Ids
    may be null, and empty input produces empty output. Ties between fractional allocations are
    broken by hash, and a final remainder of exactly half a document is rounded down. Other columns
    are ignored, and text is never truncated before counting.
    """
    results = Scratch(docs.sparkSession, "mix")
    word_counts = results.keep(_with_word_counts(docs))
    allocations = _compute_allocations(
        word_counts, weights, share, max_copies, seed, results
    )
    rows = join_null_safe(
        word_counts.select(documents.ROW_KEY), allocations, documents.ROW_KEY
    )
    return _with_copies(rows, allocations, results)


def mix(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document, with all its columns, by its copy count from ``allocate_copies``.

    Most documents get only their source's ``whole_copies``, which is looked up by source. Only the
    exceptions need a row-level join.
    """
    results = Scratch(docs.sparkSession, "mix")
    with Scratch(docs.sparkSession, "mix-sizes") as scratch:
        allocations = _compute_allocations(
            scratch.keep(_with_word_counts(docs)),
            weights,
            share,
            max_copies,
            seed,
            results,
        )
    overrides = allocations.where("extras > 0 OR size = 0").select(
        *documents.ROW_KEY, *ALLOTMENT
    )
    source_defaults = allocations.groupBy(_source_key("source")).agg(
        F.max("whole_copies").alias("usual_copies"), F.sum("twins").alias("members")
    )
    rows = documents.join_results(docs, overrides, "source").select(
        "*", _source_key("row.source")
    )
    rows = lookup_join(
        rows, results.keep(source_defaults), SOURCE_KEY, frequency="members"
    )
    rows = rows.withColumn("whole_copies", F.coalesce("whole_copies", "usual_copies"))
    rows = rows.fillna({"twins": 1, "extras": 0}).select(
        *documents.ROW_KEY, "row", *ALLOTMENT
    )
    rows = _with_copies(rows, overrides, results)
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), "copies"))).select(
        "row.*"
    )


def _with_copies(
    rows: DataFrame, allocations: DataFrame, results: Scratch
) -> DataFrame:
    """Replace the ``ALLOTMENT`` columns with a per-row ``copies`` count.

    When only some duplicates get an extra copy, they are ranked using range partitioning so that no
    single task receives all of them. Their serial ids are materialized first, and only break ties
    between rows that are identical in every column.
    """

    def assign_copies(rows: DataFrame, rank: Column) -> DataFrame:
        copies = F.col("whole_copies") + (rank <= F.col("extras")).cast("int")
        return rows.withColumn("copies", copies.cast("int")).drop(
            *ALLOTMENT, "serial", "place"
        )

    needs_ranking = F.col("extras").between(1, F.col("twins") - 1)
    evenly_allocated = assign_copies(rows.where(~needs_ranking), F.lit(1))
    if allocations.where(needs_ranking).isEmpty():
        return evenly_allocated
    serial_id = F.monotonically_increasing_id().alias("serial")
    duplicates = results.keep(rows.where(needs_ranking).select("*", serial_id))
    order_by = [F.xxhash64(F.struct(*rows.columns).cast("string")), F.col("serial")]
    ranked = rank_rows(duplicates, documents.ROW_KEY, order_by, "place")
    return evenly_allocated.unionByName(assign_copies(ranked, F.col("place")))


def _source_key(source: str) -> Column:
    return F.struct(F.col(source).cast("string").alias("name")).alias(SOURCE_KEY)


def _with_word_counts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *documents.row_key("source"),
        _source_key("source"),
        F.regexp_count(documents.text(), F.lit(documents.WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
    )


def _compute_allocations(
    word_counts: DataFrame,
    weights: WeightFunction,
    share: float,
    max_copies: int,
    seed: int,
    results: Scratch,
) -> DataFrame:
    """Compute each distinct row's size, target and ``ALLOTMENT``, materialized in ``results``.

    The fractional allocations of duplicates are combined first and whole extra copies split off, so
    each set of duplicates also enters pivotal sampling with less than one document's allocation.
    """
    with Scratch(word_counts.sparkSession, "mix-levels") as scratch:
        units = scratch.keep(
            word_counts.groupBy(word_counts.columns).agg(F.count("*").alias("twins"))
        )
        source_aggs = F.expr("sum(size * twins) AS source_size"), F.count("*").alias(
            "members"
        )
        sources = units.groupBy(SOURCE_KEY).agg(*source_aggs)
        sources = scratch.keep(sources.withColumn("source", F.col(SOURCE_KEY)["name"]))
        sources = scratch.keep(weights(sources))
        targets = sources.withColumn(
            "target", _compute_target_size(sources, share, max_copies)
        )

        sampling_rate = F.when(
            F.col("size") > 0, F.try_divide("target", "source_size")
        ).otherwise(0.0)
        expected_extras = sampling_rate % 1 * F.col("twins")
        row_hash = F.xxhash64(*documents.ROW_KEY, F.lit(seed))
        num_groups = F.ceil(F.col("members") / GROUP_SIZE)
        fractional_allocations = lookup_join(
            units, targets, SOURCE_KEY, frequency="members"
        ).select(
            "source",
            "source_size",
            "target",
            num_groups.alias("groups"),
            F.pmod(row_hash, num_groups).alias("group"),
            F.struct(
                row_hash.alias("lot"),
                *documents.ROW_KEY,
                "size",
                "twins",
                F.floor(sampling_rate).alias("whole_copies"),
                F.floor(expected_extras).alias("extras"),
                (expected_extras % 1 * F.col("size")).alias("claim"),
            ).alias("unit"),
        )
        resolved = _run_pivotal_sampling(fractional_allocations, scratch).select(
            "unit.*", "source", "source_size", "target"
        )
        rounds_up = (2 * F.col("claim") > F.col("size")).cast("int")
        allocations = resolved.withColumn("extras", F.col("extras") + rounds_up)
        return results.keep(allocations.drop("lot", "claim"))


def _compute_target_size(sources: DataFrame, share: float, max_copies: int) -> Column:
    """Return an expression for each source's target word count, computed by water-filling.

    The number of words per unit of weight is raised until no additional source exceeds its cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    max_size = (max_copies * F.col("source_size")).cast("double")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_size < words_per_weight * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        words_per_weight_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        num_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped), words_per_weight_expr
        ).first()
        if num_capped == prev_num_capped or next_words_per_weight is None:
            return F.least(max_size, words_per_weight * weight)
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_num_capped = num_capped


def _run_pivotal_sampling(pending: DataFrame, scratch: Scratch) -> DataFrame:
    """Run pivotal rounds level by level until each source has at most one fractional allocation."""
    resolved_dfs, level = [], 0
    while True:
        group_cols = [name for name in pending.columns if name != "unit"]
        groups = pending.groupBy(group_cols).agg(
            F.sort_array(F.collect_list("unit")).alias("units")
        )
        exploded_units = F.posexplode(_run_pivotal_round(F.col("units"), level)).alias(
            "place", "unit"
        )
        round_results = scratch.keep(groups.select(*group_cols, exploded_units))
        needs_next_round = (F.col("place") == 0) & (F.col("groups") > 1)
        resolved_dfs.append(round_results.where(~needs_next_round))
        parent_group_cols = {
            "group": F.expr(f"`group` div {GROUP_SIZE}"),
            "groups": F.ceil(F.col("groups") / GROUP_SIZE),
        }
        pending, level = (
            round_results.where(needs_next_round)
            .withColumns(parent_group_cols)
            .drop("place"),
            level + 1,
        )
        if pending.isEmpty():
            return union_all(resolved_dfs)


def _run_pivotal_round(units: Column, level: int) -> Column:
    """Apply a pivotal step between each unit and the current unresolved unit.

    Returns the updated array with the remaining unresolved unit first.
    """

    def apply_pivotal_step(acc: Column, unit: Column) -> Column:
        pivot = acc[0]
        total_allocation = pivot["claim"] + unit["claim"]
        upper_bound = F.least(pivot["size"], total_allocation)
        lower_bound = F.greatest(total_allocation - unit["size"], F.lit(0.0))
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(unit["lot"], F.lit(level)), 11) / 2**53
        )
        pivot_is_recipient = (
            uniform_draw * (upper_bound - lower_bound) < pivot["claim"] - lower_bound
        )
        pair = F.when(
            pivot_is_recipient, _transfer_allocation(pivot, unit, total_allocation)
        )
        pair = pair.otherwise(_transfer_allocation(unit, pivot, total_allocation))
        return F.concat(pair, F.slice(acc, 2, F.size(acc)))

    return F.aggregate(
        F.slice(units, 2, F.size(units)), F.slice(units, 1, 1), apply_pivotal_step
    )


def _transfer_allocation(
    recipient: Column, donor: Column, total_allocation: Column
) -> Column:
    """Assign ``total_allocation`` to the recipient, up to its size, and any remainder to the donor.

    Returns the two units as an array ordered [unresolved, resolved].
    """
    filled_recipient = recipient.withField("claim", recipient["size"].cast("double"))
    pair_if_filled = F.array(
        donor.withField("claim", total_allocation - recipient["size"]), filled_recipient
    )
    pair_if_partial = F.array(
        recipient.withField("claim", total_allocation),
        donor.withField("claim", F.lit(0.0)),
    )
    return F.when(total_allocation >= recipient["size"], pair_if_filled).otherwise(
        pair_if_partial
    )
