"""Reconciliation of lost or double-counted amounts within exports, in extraction and across sources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all, with_columns_once
from tallyhouse.functions import money
from tallyhouse.functions.text import strip
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.star import Star
from tallyhouse.sources import column_reports, exports, period_statements
from tallyhouse.sources.documents import VALID
from tallyhouse.sources.scratch import materialize

TOTAL_COLUMN_TITLE = "Total"
CELL_OUTCOMES = ("skipped_undated", "skipped_nameless", "skipped_zero", "extracted")


def _parse_total_or_zero(text: Column) -> Column:
    """Parse trimmed text as a total with cent precision, or return 0 if it is not numeric."""
    return money.zero_if_null(money.parse_amount(text, money.TOTAL))


def _find_mismatches(totals: DataFrame, computed_col: str) -> DataFrame:
    """Return rows whose stated and computed totals differ. ``difference`` is null on overflow."""
    compared = totals.withColumn(
        "difference", F.try_subtract("stated_total", computed_col)
    )
    return compared.where(~F.col("difference").eqNullSafe(0))


def report_total_differences(reports: DataFrame) -> DataFrame:
    """Return account rows whose Total cell differs from the sum of their other cells.

    Only reports with exactly one Total column are checked.
    """
    titles = F.col("periods.title")
    total_position = F.array_position(titles, TOTAL_COLUMN_TITLE).cast("int")
    has_one_total = (
        F.size(titles) - F.size(F.array_remove(titles, TOTAL_COLUMN_TITLE)) == 1
    )
    rows = column_reports.account_rows(reports).where(
        has_one_total & (F.size("cells") >= total_position)
    )

    amounts = F.transform(
        "cells", lambda cell: _parse_total_or_zero(column_reports.cell_text(cell))
    )
    stated_total = F.try_element_at("worths", total_position)
    row_sum = F.aggregate("worths", F.lit(0).cast(money.TOTAL), F.try_add)
    totals = with_columns_once(
        with_columns_once(rows, worths=amounts),
        stated_total=stated_total,
        computed_total=F.try_subtract(row_sum, stated_total),
    )
    output_cols = (
        "doc_id",
        "account_name",
        "account_type",
        "stated_total",
        "computed_total",
    )
    return _find_mismatches(totals.select(*output_cols), "computed_total")


def statement_total_differences(statements: DataFrame) -> DataFrame:
    """Return sections and items whose stated subtotal differs from the sum of their leaf items.

    Leaf amounts roll up to every ancestor path. Other nodes supply the subtotal for their own path.
    """
    is_leaf, depth = F.col("is_leaf"), F.size("path")
    prefix_lengths = F.when(is_leaf, F.sequence(F.lit(1), depth - 1)).otherwise(
        F.array(depth)
    )
    nodes = period_statements.items(statements).where("is_present")
    totals = (
        with_columns_once(nodes, worth=_parse_total_or_zero(strip("value")))
        .withColumn("length", F.explode(prefix_lengths))
        .withColumn(
            "path",
            F.array_join(F.slice("path", 1, "length").cast("array<string>"), "."),
        )
        .groupBy("doc_id", "period_index", "account_type", "path")
        .agg(
            F.max(F.when(~is_leaf, F.col("name"))).alias("name"),
            money.total(F.when(~is_leaf, F.col("worth"))).alias("stated_total"),
            F.try_sum(F.when(is_leaf, F.col("worth")).otherwise(0)).alias("leaf_total"),
        )
    )
    return _find_mismatches(totals, "leaf_total")


def count_cell_outcomes(reports: DataFrame, statements: DataFrame) -> DataFrame:
    """Count the extracted values, and the skipped values by reason, in each valid document."""
    has_name = F.coalesce(F.col("account_name") != "", F.lit(False))
    period_count = F.when(F.col("is_data"), F.size("periods"))
    cell_texts = F.transform("cells", column_reports.cell_text)
    extracted_count = F.when(
        has_name, F.size(F.filter(cell_texts, column_reports.carries_amount))
    )
    report_cells = with_columns_once(
        column_reports.rows(reports), extracted=extracted_count
    ).select(
        F.lit(column_reports.SOURCE_SYSTEM).alias("source_system"),
        "doc_id",
        F.lit(0).alias("skipped_undated"),
        F.when(~has_name, period_count).alias("skipped_nameless"),
        (period_count - F.col("extracted")).alias("skipped_zero"),
        "extracted",
    )

    outcome = (
        F.when(~F.col("is_dated"), "skipped_undated")
        .when(~F.col("is_named"), "skipped_nameless")
        .when(~period_statements.has_amount(F.col("value")), "skipped_zero")
        .otherwise("extracted")
    )
    items = period_statements.items(statements).withColumn(
        "fate", F.when(F.col("is_leaf"), outcome)
    )
    statement_cells = items.select(
        F.lit(period_statements.SOURCE_SYSTEM).alias("source_system"),
        "doc_id",
        *[(F.col("fate") == name).cast("int").alias(name) for name in CELL_OUTCOMES],
    )
    candidate_count = sum(map(F.col, CELL_OUTCOMES))
    return (
        report_cells.unionByName(statement_cells)
        .groupBy("source_system", "doc_id")
        .agg(*[money.zero_if_null(F.sum(name)).alias(name) for name in CELL_OUTCOMES])
        .select(
            "source_system",
            "doc_id",
            candidate_count.alias("candidates"),
            *CELL_OUTCOMES,
        )
    )


def source_differences(star: Star) -> DataFrame:
    """Compare monthly totals between the two export sources for accounts present in both."""
    sources = {
        "report_amount": column_reports.SOURCE_SYSTEM,
        "statement_amount": period_statements.SOURCE_SYSTEM,
    }
    source = F.col("source_system")
    match_keys = ["account_type", "match_name"]
    accounts = star.accounts.where(source.isin(*sources.values())).withColumn(
        "match_name", F.lower(strip("account_name"))
    )
    in_source = [F.bool_or(source == system) for system in sources.values()]
    coverage = accounts.groupBy(match_keys).agg(
        (in_source[0] & in_source[1]).alias("in_both")
    )
    shared_accounts = lookup_join(
        accounts, coverage.where("in_both"), match_keys, "left_semi"
    )
    totals = [
        money.total(F.when(source == sources[name], F.col("amount"))).alias(name)
        for name in sources
    ]
    difference = money.zero_if_null("report_amount") - money.zero_if_null(
        "statement_amount"
    )
    status = (
        F.when(F.isnull("statement_amount"), "report_only")
        .when(F.isnull("report_amount"), "statement_only")
        .when(F.col("difference") == 0, "match")
        .otherwise("differs")
    )
    return (
        star.using(accounts=shared_accounts)
        .booked(*match_keys, "source_system", "year", "month")
        .groupBy(*match_keys, "year", "month")
        .agg(*totals)
        .withColumn("difference", difference)
        .withColumn("status", status)
    )


def find_duplicate_uploads(documents: Mapping[str, DataFrame]) -> DataFrame:
    """Return valid documents that duplicate an earlier upload from their source and would count twice."""
    digests = union_all(
        exports.get_export_format(source)
        .parser.parse(df)
        .where(F.col("status") == VALID)
        .select(F.lit(source).alias("source_system"), "doc_id", "file_name", "body")
        for source, df in documents.items()
    ).withColumn("body", F.sha2("body", 256))
    uploads = materialize(digests, "uploads")
    dedup_keys = ["source_system", "body"]
    first_uploads = uploads.groupBy(dedup_keys).agg(
        F.min("doc_id").alias("first_doc_id"), F.count("*").alias("upload_count")
    )
    duplicates = lookup_join(
        uploads, first_uploads.where("upload_count > 1"), dedup_keys
    )
    return duplicates.where("doc_id > first_doc_id").drop("body")
