"""Answer a table of natural-language finance questions in one batch job.

``phrasing`` parses, validates and spell-corrects each question. The resulting requests are
deduplicated and joined to monthly totals. Account-level totals are nearly as numerous as the facts,
so they are aggregated and ranked within each partition, and only each task's top rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions import money, periods
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.operators.ranking import TOP_ROWS_PER_TASK, top_per_group
from tallyhouse.operators.star import Star
from tallyhouse.reports.phrasing import ALL_TIME, ANY_CATEGORY, parse_questions
from tallyhouse.sources.scratch import Scratch, materialize

DEFAULT_TOP_N = 10
# Target number of account amounts aggregated per task, which bounds its aggregation state.
AMOUNTS_PER_TASK = 1_000_000

ACCOUNT_GROUP_COLUMNS = ("account_type", "account_category")
MONTH_COLUMNS = ("year", "quarter", "month")

# Deduplication key for requests.
REQUEST_COLUMNS = ["measure", "category", "grouping", "period", "baseline", "direction"]

# Maps each account type that contributes to a measure to its sign.
MEASURE_SIGNS_SQL = "if(measure = 'profit', map('revenue', 1, 'cogs', -1, 'expense', -1), map(measure, 1))"


def answer_questions(
    star: Star, questions: DataFrame, default_top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Answer each (question_id, question, as_of) row using the facts in the wide ledger.

    ``measure`` is an account type or profit; "performance" expands to every type with facts in any
    requested period. A qualifier before "expenses" filters to the ``category`` whose name contains
    it. ``period`` is formatted as 2024, 2024-Q1, 2024-03 or all. Relative and incomplete periods
    are resolved against ``as_of``.

    - Totals, comparisons and increases return one row per measure and period. If no facts match,
      ``amount`` is null for a plain total and 0 otherwise.
    - An increase compares a period (this year by default) with a baseline: the earlier period in
      the question, the same period a year earlier for year over year, or else the preceding period.
    - A trend returns one row per month or quarter with facts.
    - A ranking assigns a ``position`` to each top month, quarter, or account or category ``label``
      that has facts. Ties are broken by period or label, ascending. Without an explicit count, it
      returns ``default_top_n`` rows for plural "accounts" or "categories", and one row otherwise.
    - A rejected question returns one row with a ``reason`` and no answer.
    """
    with Scratch(questions.sparkSession, "requests") as scratch:
        parsed = scratch.keep(parse_questions(questions, default_top_n))
        valid = parsed.where(F.isnull("reason"))
        linked_star = star.fully_linked()
        monthly_totals = linked_star.totalled(
            [(*ACCOUNT_GROUP_COLUMNS, *MONTH_COLUMNS)], scratch
        )[0].facts
        expanded = scratch.keep(
            _expand_performance_measure(
                valid, _build_summary_lines(monthly_totals), scratch
            )
        )
        deduplicated = expanded.groupBy(REQUEST_COLUMNS).agg(
            F.max("limit").alias("limit")
        )
        requests = scratch.keep(
            deduplicated.withColumn("request_id", F.monotonically_increasing_id())
        )
        results = scratch.keep(
            _execute_requests(requests, linked_star, monthly_totals, scratch)
        )

        is_time_grouped = F.col("grouping").isin("month", "quarter")
        answers = (
            lookup_join(
                expanded, results, REQUEST_COLUMNS, "left", spread_by=["question_id"]
            )
            .where("grouping = 'total' OR place <= limit")
            .select(
                "question_id",
                "measure",
                F.nullif("category", F.lit(ANY_CATEGORY)).alias("category"),
                F.when(is_time_grouped, F.col("label"))
                .otherwise(F.col("period"))
                .alias("period"),
                F.expr("if(grouping IN ('account', 'category'), label, NULL) AS label"),
                F.nullif("place", F.lit(0)).alias("position"),
                F.coalesce("amount", "if_none").cast(money.TOTAL).alias("amount"),
                "reason",
                "repairs",
            )
        )
        rejected = parsed.where(F.isnotnull("reason")).select(
            "question_id", "reason", "repairs"
        )
        return materialize(union_all([answers, rejected], fill_missing=True), "answers")


def _explode_periods(monthly_totals: DataFrame) -> DataFrame:
    """Explode monthly rows by enclosing ``period``: all time, year, quarter and month."""
    labels = periods.quarter_label("year", "quarter"), periods.month_label()
    enclosing_periods = F.array(F.lit(ALL_TIME), F.col("year").cast("string"), *labels)
    return monthly_totals.withColumn("period", F.explode(enclosing_periods))


def _build_summary_lines(monthly_totals: DataFrame) -> DataFrame:
    """Expand monthly totals by ``period`` and non-account ``grouping``, adding a ``label``."""
    labels = {
        "total": F.lit(""),
        "month": periods.month_label(),
        "quarter": periods.quarter_label("year", "quarter"),
        "category": F.col("account_category"),
    }
    exploded = _explode_periods(monthly_totals)
    return union_all(
        exploded.select(
            F.lit(name).alias("grouping"),
            label.alias("label"),
            *ACCOUNT_GROUP_COLUMNS,
            "period",
            "amount",
        )
        for name, label in labels.items()
    ).dropna(subset="label")


def _expand_performance_measure(
    requests: DataFrame, lines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Replace "performance" with each account type that has facts in any period of the question."""
    period_measures = lines.where("grouping = 'total'").selectExpr(
        "period", "account_type AS measure"
    )
    performance_requests = requests.where("measure = 'performance'").drop("measure")
    matched = lookup_join(
        performance_requests,
        scratch.keep(period_measures.distinct()),
        "period",
        spread_by=["question_id"],
    )
    expanded = performance_requests.join(
        matched.select("question_id", "measure").distinct(), "question_id"
    )
    return requests.where("measure <> 'performance'").unionByName(expanded)


def _execute_requests(
    requests: DataFrame, star: Star, monthly_totals: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the amount and rank (``place``, 0 if unranked) for each request and label."""
    is_account_grouped = F.col("grouping") == "account"
    has_large_limit = F.col("limit") > TOP_ROWS_PER_TASK
    totals = scratch.keep(
        _aggregate_request_totals(
            _build_summary_lines(monthly_totals),
            _build_request_terms(requests.where(~is_account_grouped), scratch),
        )
    )
    result_dfs = [totals.where("direction = 0").withColumn("place", F.lit(0))]

    # Large limits require materializing and sorting all totals, so batch small limits separately.
    batches = (
        requests.where("direction <> 0")
        .groupBy(is_account_grouped, has_large_limit)
        .agg(F.max("limit"))
    )
    sort_order = [F.expr("if(direction < 0, -amount, amount)"), F.col("label")]
    for is_account_batch, is_large_batch, max_limit in batches.collect():
        if is_account_batch:
            terms = _build_request_terms(
                requests.where(
                    is_account_grouped & (has_large_limit == is_large_batch)
                ),
                scratch,
            )
            candidates = _aggregate_request_totals(
                _build_account_lines(star, monthly_totals, terms, scratch), terms
            )
            candidates = scratch.keep(candidates) if is_large_batch else candidates
        else:
            candidates = totals.where("direction <> 0").where(
                has_large_limit == is_large_batch
            )
        result_dfs.append(
            top_per_group(candidates, ["request_id"], sort_order, max_limit, "place")
        )
    results = union_all(result_dfs).where("place <= limit").drop("direction", "limit")
    return lookup_join(scratch.keep(results), requests, "request_id").select(
        *REQUEST_COLUMNS, "place", "label", "amount"
    )


def _build_request_terms(requests: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize one signed term per request, account type and requested or baseline period."""
    signed_requests = requests.selectExpr(
        "*", f"explode({MEASURE_SIGNS_SQL}) AS (account_type, sign)"
    )
    term_columns = (
        "request_id",
        "direction",
        "limit",
        "grouping",
        "category",
        "account_type",
        "sign",
    )
    period_expr = "posexplode(array(period, baseline)) AS (is_baseline, period)"
    return scratch.keep(
        signed_requests.selectExpr(*term_columns, period_expr).hint("rebalance")
    )


def _join_terms(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each line to every request term it contributes to."""
    matched = lookup_join(lines, terms, ["grouping", "account_type", "period"])
    return matched.where(
        F.col("category").isin(ANY_CATEGORY, F.col("account_category"))
    )


def _aggregate_request_totals(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum signed amounts per request for each label with facts in the requested period."""
    signed_amount = F.expr("if((sign > 0) = (is_baseline = 0), amount, -amount)")
    is_listed = F.expr("bool_or(is_baseline = 0 OR grouping = 'total') AS is_listed")
    grouped = _join_terms(lines, terms).groupBy(
        "request_id", "direction", "limit", "label"
    )
    totals = grouped.agg(money.total(signed_amount).alias("amount"), is_listed)
    return totals.where("is_listed").drop("is_listed")


def _build_account_lines(
    star: Star, monthly_totals: DataFrame, terms: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute totals per account name and ``period``, partitioned by account name.

    This avoids a shuffle when later aggregating by request and name. Facts are pre-aggregated by
    month to limit skew from high-volume accounts. Both partition counts are estimated from
    ``monthly_totals``.
    """
    account_grouping = {"grouping": F.lit("account")}
    matched_terms = _join_terms(
        _explode_periods(monthly_totals).withColumns(account_grouping), terms
    )
    required_groups = scratch.keep(
        matched_terms.groupBy(
            *ACCOUNT_GROUP_COLUMNS, *MONTH_COLUMNS, "fact_count"
        ).count()
    )
    row_counts = required_groups.selectExpr(
        "sum(fact_count)", "sum(fact_count * count)"
    ).first()
    parallelism = scratch.spark.sparkContext.defaultParallelism
    month_partitions, name_partitions = (
        max(parallelism, (count or 0) // AMOUNTS_PER_TASK + 1) for count in row_counts
    )

    facts = _filter_star(star, required_groups, scratch).booked(
        "account_name", *ACCOUNT_GROUP_COLUMNS, *MONTH_COLUMNS
    )
    labeled_facts = facts.withColumnRenamed("account_name", "label").dropna(
        subset="label"
    )
    amount = money.total().alias("amount")
    monthly_groups = labeled_facts.repartition(
        month_partitions, "label", *MONTH_COLUMNS
    ).groupBy("label", *ACCOUNT_GROUP_COLUMNS, *MONTH_COLUMNS)
    exploded = _explode_periods(
        monthly_groups.agg(amount).repartition(name_partitions, "label")
    )
    return (
        exploded.groupBy("label", *ACCOUNT_GROUP_COLUMNS, "period")
        .agg(amount)
        .withColumns(account_grouping)
    )


def _filter_star(star: Star, required_groups: DataFrame, scratch: Scratch) -> Star:
    """Filter the star schema to the account types, categories and months in ``required_groups``.

    The accounts are materialized so that their actual size determines whether the join has to
    shuffle the facts.
    """
    all_accounts = star.accounts.select(
        "account_key", "account_name", *ACCOUNT_GROUP_COLUMNS
    )
    accounts = join_null_safe(
        all_accounts,
        required_groups.select(*ACCOUNT_GROUP_COLUMNS).distinct(),
        ACCOUNT_GROUP_COLUMNS,
        "left_semi",
    )
    months = F.broadcast(required_groups.select(*MONTH_COLUMNS).distinct())
    facts = join_null_safe(star.facts, months, MONTH_COLUMNS, "left_semi")
    return star.using(facts=facts, accounts=scratch.keep(accounts))
