"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tallyhouse import schemas
from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.jobs import lifecycle, loading, star_writer
from tallyhouse.jobs.run_log import Run
from tallyhouse.operators import joins
from tallyhouse.operators.star import Star
from tallyhouse.plans import (
    analyses,
    breakdowns,
    extraction,
    quality,
    records,
    reports,
    upkeep,
)
from tallyhouse.reports import standard
from tallyhouse.session import using_settings
from tallyhouse.sources import column_reports
from tallyhouse.sources.documents import read_export_folder
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Snapshot
from tests.samples import REPORT
from tests.support import (
    make_account,
    documents,
    make_fact,
    frame,
    with_fact_keys,
    make_raw_df,
    make_record,
    values,
)


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "plan", [extraction.extract_column_reports, extraction.extract_period_statements]
)
def test_regular_documents_are_parsed_once_without_python_udfs(
    spark, data_dir, explained, plan
):
    plan_text = explained(plan(spark, data_dir))
    assert plan_text.count("parseJson(") == 1
    assert not re.search("Python|Union|Join|hashpartitioning", plan_text)


def test_only_jvm_parse_failures_fall_back_to_python(spark):
    parsed = column_reports.parse(documents(spark, REPORT, "[" * 2000 + "]" * 2000))
    plan_text = parsed._jdf.queryExecution().executedPlan().toString()
    native_branch, _, fallback_branch = plan_text.partition("ArrowEvalPython")
    assert "Scan" in native_branch
    assert "Filter isnull(document" in fallback_branch
    assert "Python" not in fallback_branch


def test_cleaning_parses_each_value_once_in_the_jvm(spark, data_dir, explained):
    plan_text = explained(records.normalize_records(spark, data_dir))
    assert plan_text.count("RLIKE") == 3
    assert not re.search("Python|Join|hashpartitioning", plan_text)


def test_predicate_pushdown_and_column_pruning(spark, data_dir, explained):
    plan_text = explained(analyses.quarter_profit(spark, data_dir, 2023, 2))
    assert "EqualTo(year,2023), EqualTo(quarter,2)" in plan_text
    assert (
        "struct<account_key:bigint,amount:decimal(20,2),year:int,quarter:int>"
        in plan_text
    )


def test_year_filter_prunes_warehouse_partitions(spark, warehouse, explained):
    snapshot = warehouse.snapshot()
    snapshot.append(
        "dim_account", frame(spark, schemas.ACCOUNTS, [make_account(1, "Rent")])
    )
    snapshot.append(
        "fact_financials",
        frame(spark, schemas.FACTS, with_fact_keys([make_fact(1, "2024-01", 1)])),
    )
    snapshot.commit()
    plan_text = explained(
        standard.profit_loss_report(lifecycle.read_star_snapshot(warehouse), 2024)
    )
    assert re.search(r"PartitionFilters: .*year#\d+ = 2024", plan_text)


def test_small_account_table_is_broadcast_without_shuffling_facts(
    spark, data_dir, explained
):
    plan_text = explained(reports.profit_loss_report(spark, data_dir))
    assert "BroadcastHashJoin" in plan_text
    assert "hashpartitioning(account_key" not in plan_text


def test_facts_are_aggregated_before_joining_large_account_table(
    spark, data_dir, explained, large_tables
):
    plan_text = explained(reports.profit_loss_report(spark, data_dir))
    assert "Broadcast" not in plan_text
    assert re.search(r"hashpartitioning\(account_key#\d+L, year#", plan_text)


@pytest.mark.parametrize(
    "plan",
    [
        reports.profit_loss_report,
        reports.monthly_report,
        reports.trend_report,
        reports.top_accounts_yearly,
        analyses.monthly_revenue,
    ],
)
def test_periods_are_aggregated_in_parallel_and_sorted_without_sampling(
    spark, data_dir, explained, plan
):
    exchanges = re.findall(
        r"Arguments: (\w+[pP]artition)", explained(plan(spark, data_dir))
    )
    assert set(exchanges[:-1]) == {"hashpartition"}
    assert exchanges[-1] == "SinglePartition"


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, explained):
    assert "row_number(), 10, Partial" in explained(
        reports.top_accounts_yearly(spark, data_dir)
    )


def test_unused_full_ranking_is_pruned_from_sql_plan(
    spark, data_dir, explained, large_tables
):
    plan_text = explained(upkeep.query_warehouse(spark, data_dir))
    assert "_range" not in plan_text
    assert plan_text.count("EqualTo(year,2024)") == 2


@pytest.mark.parametrize("plan", [reports.yoy_report, reports.expense_share])
def test_subqueries_reuse_fact_scan(spark, data_dir, explained, plan):
    df = plan(spark, data_dir)
    df.collect()
    assert re.search(r"ShuffleQueryStage \(\d+\).*\n.*ReusedExchange", explained(df))


@pytest.fixture
def executed(spark, monkeypatch):
    """Yield a function that runs a plan and returns the physical operators of all its jobs.

    The broadcast threshold is lowered so that the account table is too large to broadcast.
    """
    original_keep, operators = Scratch.keep, []

    def collect_operators(df):
        df.collect()
        plan_text = df._jdf.queryExecution().executedPlan().toString()
        initial_plan_depth = None
        for line in plan_text.replace(WHITE_SPACE, " ").splitlines():
            depth = re.search(r"[\w*=]", line).start()
            if initial_plan_depth is None or depth < initial_plan_depth:
                initial_plan_depth = depth if "== Initial Plan ==" in line else None
                operators.append(line[depth:])
        return operators

    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, df: collect_operators(df) and original_keep(self, df),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1500",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with using_settings(spark, settings):
        yield collect_operators


def fact_scans(operators):
    return [
        line for line in operators if "FileScan" in line and "fact_financials" in line
    ]


@pytest.mark.parametrize(
    "plan",
    [
        reports.wide_ledger,
        reports.trend_report,
        reports.monthly_report,
        reports.dashboard_overview,
        reports.dashboard_charts,
        quality.orphan_facts,
        breakdowns.approx_amount_quantiles,
    ],
)
def test_facts_are_scanned_once_for_data_and_once_for_hot_keys(
    spark, data_root, executed, plan
):
    scans = fact_scans(executed(plan(spark, str(data_root / "sf0.01"))))
    is_key_only = [
        re.search(r"struct<(\w+_key:bigint,?)+>", scan) is not None for scan in scans
    ]
    assert sorted(is_key_only) == [False, True]


@pytest.mark.parametrize(
    "plan", [upkeep.resolve_source_overlap, upkeep.close_group_books]
)
def test_corrections_scan_facts_once_to_evaluate_and_once_to_rewrite(
    spark, data_root, executed, monkeypatch, plan
):
    # Only the exchange rate table fits under this broadcast threshold.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    original_replace = Snapshot.replace
    monkeypatch.setattr(
        Snapshot, "replace", lambda *args: executed(args[2]) and original_replace(*args)
    )
    scans = fact_scans(executed(plan(spark, str(data_root / "sf0.01"))))
    assert ["updated_at" in scan for scan in scans] == [False, True]


@pytest.mark.parametrize("plan", [reports.trend_report, reports.monthly_report])
def test_monthly_reports_shuffle_facts_once(spark, data_root, executed, plan):
    operators = executed(plan(spark, str(data_root / "sf0.01")))
    account_exchanges = [
        line for line in operators if re.match(r"Exchange hash.*account_key#", line)
    ]
    assert len(account_exchanges) == 2
    assert all("_lane#" in exchange for exchange in account_exchanges)


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (breakdowns.relative_period_totals, "GreaterThanOrEqual(year,2024)"),
        (analyses.signed_profit, "EqualTo(year,2024)"),
        (analyses.compare_quarters, "EqualTo(year,2024)"),
        (
            lambda *args: standard.monthly_report(Star.read(*args), 2023),
            "EqualTo(year,2023)",
        ),
        (
            lambda *args: standard.yoy_report(Star.read(*args), 2023),
            "ThanOrEqual(year,2022)",
        ),
    ],
)
def test_period_filters_are_pushed_down_to_fact_scan(
    spark, data_dir, executed, report, pushed
):
    assert {
        pushed in scan for scan in fact_scans(executed(report(spark, data_dir)))
    } == {True}


def test_views_use_shuffled_hash_join_for_large_account_table(
    spark, data_dir, explained, large_tables
):
    plan_text = explained(upkeep.recreate_views(spark, data_dir))
    account_joins = re.findall(r"(\w+Join)\nLeft keys \[\d\]: \[account_key", plan_text)
    assert set(account_joins) == {"ShuffledHashJoin"}


def test_shuffled_hash_join_is_not_used_above_size_limit(
    spark, data_dir, explained, large_tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 1)
    assert "ShuffledHashJoin" not in explained(upkeep.recreate_views(spark, data_dir))


def test_small_file_reads_are_coalesced(spark, tmp_path, explained):
    for i in range(100):
        (tmp_path / f"{i}.json").write_text("{}")
    files_df = read_export_folder(spark, str(tmp_path))
    assert re.search(
        r"Exchange.*Coalesce.*Scan binaryFile", explained(files_df), re.DOTALL
    )
    assert sorted(values(files_df, "doc_id")) == [(i,) for i in range(100)]


def test_only_rejects_are_staged_with_their_raw_fields(spark, warehouse):
    prepared = loading.prepare_records(
        make_raw_df(spark, make_record(1, "Rent", "5"), make_record(2, "Wages", "n/a"))
    )
    with Scratch(spark, "load") as scratch:
        staged = star_writer.stage(Run(warehouse, "custom"), prepared, scratch)
        actual = values(
            staged.orderBy("record_id"), "account_name", "amount", "clean_amount"
        )
    assert actual == [(None, None, 5), ("Wages", "n/a", None)]
