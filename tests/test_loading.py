"""Tests for loading files and records into the star schema, including rejects and the run log."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import audit, deltas, lifecycle, loading, star_writer
from tallyhouse.jobs.run_log import MAX_LOG_FOLDERS, LoadFailed, Run
from tallyhouse.operators import quality
from tallyhouse.operators.categories import CategoryRules, Rule
from tallyhouse.operators.runs import get_latest_run_states
from tallyhouse.reports import analyses, catalog, dashboard, views
from tallyhouse.sources.warehouse import Warehouse, WarehouseError
from tests.samples import REPORT, STATEMENT
from tests.support import (
    NOON,
    make_account,
    attach_star,
    make_export_folder,
    make_fact,
    make_raw_df,
    make_record,
    values,
)


class SimulatedCrash(BaseException):
    """Abort a job without triggering its failure logging."""


def collect_run_states(warehouse, *columns):
    return values(
        get_latest_run_states(warehouse.table("load_runs")).orderBy("started_at"),
        *columns,
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    return {
        "quickbooks": make_export_folder(root / "reports", REPORT, "{cut off", ""),
        "rootfi": make_export_folder(root / "statements", STATEMENT),
    }


@pytest.fixture(scope="module")
def started(spark, tmp_path_factory, folders):
    """Run the initial load and return the warehouse and the resulting report."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("started")))
    return warehouse, lifecycle.first_start(warehouse, folders)


def test_initial_load_reports_quarterly_profit(started):
    _, report = started
    assert values(report) == [
        (2023, 4, "2023-Q4", 2, 1000, 400, 0, 600, 600, 60.0),
        (2024, 1, "2024-Q1", 7, 2000, 0, 250, 2000, 1750, 87.5),
    ]


def test_initial_load_populates_star_schema(started):
    warehouse, _ = started
    star = lifecycle.read_star_snapshot(warehouse)
    assert star.facts.select("fact_key").distinct().count() == star.facts.count() == 9
    assert (star.accounts.count(), star.sources.count(), star.dates.count()) == (
        7,
        2,
        2557,
    )
    assert quality.find_orphan_facts(star).isEmpty()
    bonus = star.accounts.where("lower(account_name) = 'bonus'")
    actual = values(bonus, "account_name", "account_category")
    assert actual == [("Bonus", "Payroll & Compensation")]


def test_initial_load_logs_runs_rejects_and_invalid_documents(started):
    warehouse, _ = started
    assert collect_run_states(
        warehouse, "source_system", "status", "records_processed", "records_failed"
    ) == [
        ("quickbooks", "completed", 6, 1),
        ("rootfi", "completed", 3, 0),
    ]
    assert values(
        warehouse.rejects(), "delivery_id", "account_name", "amount", "error_type"
    ) == [(1, "Widgets", "2500", "invalid_dates")]
    assert len((warehouse.root / "rejects").folder_names()) == 1
    documents_df = warehouse.table("load_documents").where(
        "source_system = 'quickbooks'"
    )
    assert sorted(values(documents_df, "file_name", "status", "invalid_body")) == [
        ("1.json", "valid", None),
        ("2.json", "invalid_json", "{cut off"),
        ("3.json", "invalid_json", None),
    ]


def test_reports_on_loaded_samples(started):
    star = lifecycle.read_star_snapshot(started[0])
    assert values(analyses.signed_profit(star, "2024-Q1")) == [(2000, 250, 1720)]
    revenue = views.monthly_trend(star.of_type("revenue")).orderBy("year_month")
    assert values(revenue, "year_month", "mom_change", "mom_change_percent") == [
        ("2023-12", None, None),
        ("2024-01", 500, 50.0),
        ("2024-03", -1000, -66.67),
    ]
    assert values(dashboard.headline_metrics(star)) == [
        (3000, 2350, 250, 87.5, "$3,000", "$2,350", "$250", "87.5%")
    ]
    assert values(dashboard.expense_share(star), "label", "share_percent") == [
        ("Travel & Entertainment", 60),
        ("Payroll & Compensation", 40),
    ]


def test_loads_oversized_and_regular_documents_together(warehouse, tmp_path):
    nested_json = f'{json.dumps(STATEMENT)[:-1]}, "unread": {"[" * 2000}{"]" * 2000}}}'
    folder = make_export_folder(
        tmp_path / "statements", STATEMENT, nested_json, nested_json[:-1]
    )
    result = loading.load_exports(warehouse, "rootfi", folder)
    assert (result.documents, result.invalid_documents, result.amount_loaded) == (
        3,
        1,
        1200,
    )


def test_initial_load_fails_without_facts(warehouse, tmp_path):
    with pytest.raises(WarehouseError, match="no facts"):
        lifecycle.first_start(
            warehouse, {"rootfi": make_export_folder(tmp_path / "none")}
        )


def test_source_failure_is_logged_and_does_not_block_other_sources(
    warehouse, folders, tmp_path
):
    source_folders = folders | {"quickbooks": str(tmp_path / "nowhere")}
    results = loading.load_sources(warehouse, source_folders)
    (first_status, message), (second_status, _) = collect_run_states(
        warehouse, "status", "error_message"
    )
    assert (first_status, second_status) == ("failed", "completed")
    assert "nowhere" in message
    totals = audit.run_totals(warehouse, results)
    assert dict(values(totals, "source_system", "amount_loaded")) == {
        "quickbooks": 0,
        "rootfi": 600,
        "all": 600,
    }


def test_invalid_arguments_raise_before_any_write(spark, warehouse, folders):
    with pytest.raises(ValueError, match="unknown source"):
        loading.load_sources(warehouse, folders, source="abacus")
    invalid_df = (
        make_raw_df(spark, make_record(1))
        .drop("currency")
        .withColumnRenamed("amount", "value")
    )
    with pytest.raises(schemas.SchemaError, match="amount.*currency"):
        loading.load_records(warehouse, invalid_df)
    with pytest.raises(ValueError, match="confirmed"):
        lifecycle.full_refresh(warehouse, folders)
    with pytest.raises(FileNotFoundError):
        lifecycle.full_refresh(
            warehouse, {"rootfi": folders["rootfi"] + "-gone"}, confirmed=True
        )
    assert not warehouse.root.exists()


def test_load_upserts_dimensions_and_appends_facts(spark, warehouse, tmp_path):
    existing_account = make_account(
        70, "Rent", category="Old", parent="Old", source_account_id="kept"
    )
    attach_star(
        warehouse,
        tmp_path / "star",
        [existing_account],
        [make_fact(70, "2022-01", 5, fact_key=500)],
    )
    duplicate = make_record(
        2, "Wages", source_system="till_feed", period_start="1999-12-31"
    )
    records = make_raw_df(
        spark,
        make_record(3, "rent"),
        make_record(1, "RENT", source_account_id="new"),
        duplicate,
        duplicate,
    )
    result = loading.load_records(warehouse, records)

    assert (result.records_processed, result.accounts_added, result.amount_loaded) == (
        4,
        1,
        40,
    )
    assert result.rejects_path is None
    star = lifecycle.read_star_snapshot(warehouse)
    rent = star.accounts.where("account_key = 70").first()
    assert (rent["account_name"], rent["parent_account_name"]) == ("RENT", None)
    assert (rent["source_account_id"], rent["created_at"]) == ("kept", NOON)
    assert rent["updated_at"] > NOON
    assert dict(values(star.sources, "source_name", "source_description")) == {
        "quickbooks": None,
        "rootfi": "Kept",
        "till_feed": "Till_Feed Data Source",
    }

    loading.load_records(warehouse, records)
    keys = [key for (key,) in values(warehouse.table("fact_financials"), "fact_key")]
    assert len(keys) == len(set(keys)) == 9
    assert min(keys) == 500
    assert quality.find_orphan_facts(lifecycle.read_star_snapshot(warehouse)).isEmpty()


def test_new_dimension_keys_do_not_collide_with_orphaned_foreign_keys(
    spark, warehouse, tmp_path
):
    orphan = make_fact(50_000, "2022-01", 5, source_key=700)
    attach_star(warehouse, tmp_path / "star", [make_account(1, "Old")], [orphan])
    result = loading.load_records(
        warehouse, make_raw_df(spark, make_record(1, source_system="new"))
    )
    (loaded,) = audit.get_run_facts(warehouse, result.run_id).collect()
    assert loaded["account_key"] > 50_000
    assert loaded["source_key"] > 700


@pytest.mark.parametrize(
    ("owner", "step"), [(star_writer, "append_facts"), (Run, "complete")]
)
def test_crashed_load_commits_no_data_and_retry_is_idempotent(
    spark, warehouse, monkeypatch, owner, step
):
    records = make_raw_df(
        spark,
        make_record(1),
        make_record(1),
        make_record(2, amount="x"),
        make_record(3, "Tax", batch_id=2),
    )

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, simulate_crash)
        loading.load_records(warehouse, records, load_key="monday")
    assert audit.batch_totals(warehouse).isEmpty()
    assert warehouse.table("dim_account").isEmpty()

    reopened = Warehouse(spark, warehouse.root.path)
    second_run = loading.load_records(reopened, records, load_key="monday")
    third_run = loading.load_records(reopened, records, load_key="monday")
    assert (third_run.run_id, third_run.records_processed) == (second_run.run_id, 3)
    assert sorted(values(audit.batch_totals(reopened))) == [
        (1, 2, 1, 1, 20),
        (2, 1, 0, 1, 10),
    ]
    assert collect_run_states(reopened, "status") == [("started",), ("completed",)]


def test_failure_after_write_commits_only_error_log(spark, warehouse):
    with pytest.raises(LoadFailed, match="disk full"), Run(warehouse, "custom") as run:
        run.change.append("numbers", spark.range(1))
        raise OSError("disk full")
    assert not warehouse.snapshot().has("numbers")
    assert collect_run_states(warehouse, "status", "error_message") == [
        ("failed", "OSError: disk full")
    ]


def test_run_log_compaction_preserves_events(warehouse):
    run_count = MAX_LOG_FOLDERS // 2 + 1
    for _ in range(run_count):
        Run(warehouse, "custom").complete()
    assert len(warehouse.snapshot().parts("load_runs")) == 2
    assert collect_run_states(warehouse, "status") == [("completed",)] * run_count


def test_full_refresh_replaces_all_data_and_applies_new_rules(
    warehouse, folders, tmp_path
):
    attach_star(
        warehouse,
        tmp_path / "star",
        [make_account(1, "Old")],
        [make_fact(1, "2022-01", 5)],
    )
    rules = CategoryRules([Rule(1, "Rewards", "bonus")])
    for _ in range(2):
        lifecycle.full_refresh(
            warehouse, {"rootfi": folders["rootfi"]}, rules, confirmed=True
        )
        star = lifecycle.read_star_snapshot(warehouse)
        activity = values(
            audit.account_activity(star), "account_category", "total_amount"
        )
        assert sorted(activity) == [("Revenue", 500), ("Rewards", 100)]
        assert (star.accounts.count(), star.sources.count()) == (2, 1)
        assert collect_run_states(warehouse, "source_system") == [("rootfi",)]


@pytest.mark.parametrize("fault", [SimulatedCrash, OSError])
def test_interrupted_full_refresh_preserves_existing_data(
    warehouse, folders, tmp_path, monkeypatch, fault
):
    attach_star(
        warehouse,
        tmp_path / "star",
        [make_account(1, "Old")],
        [make_fact(1, "2022-01", 5)],
    )
    read_folder = lifecycle.read_export_folder

    def fail_on_second_source(spark, folder):
        if folder == folders["rootfi"]:
            raise fault
        return read_folder(spark, folder)

    monkeypatch.setattr(lifecycle, "read_export_folder", fail_on_second_source)
    with pytest.raises((SimulatedCrash, LoadFailed)):
        lifecycle.full_refresh(warehouse, folders, confirmed=True)
    ledger = views.wide_ledger(lifecycle.read_star_snapshot(warehouse))
    assert values(ledger, "account_name", "amount") == [("Old", 5)]
    if fault is OSError:
        assert collect_run_states(warehouse, "source_system", "status") == [
            ("rootfi", "failed")
        ]


def test_sql_views_reflect_latest_load_and_are_sorted(spark, warehouse, folders):
    lifecycle.initialize(warehouse)
    profit_sql = "SELECT year_quarter, net_profit FROM v_profit_loss"
    loading.load_exports(warehouse, "rootfi", folders["rootfi"])
    assert values(spark.sql(profit_sql)) == [("2024-Q1", 400)]
    assert values(
        catalog.query(lifecycle.read_star_snapshot(warehouse), profit_sql)
    ) == [("2024-Q1", 400)]

    loading.load_exports(
        Warehouse(spark, warehouse.root.path), "quickbooks", folders["quickbooks"]
    )
    assert values(spark.sql(profit_sql)) == [("2023-Q4", 600), ("2024-Q1", 1750)]
    assert (
        spark.table("fact_financials").count(),
        spark.table("dim_source").count(),
    ) == (9, 2)
    growth = values(spark.table("v_yoy_growth"), "current_year", "absolute_growth")
    assert growth == sorted(growth, reverse=True)
    trend = values(spark.table("v_trend_analysis"), "account_type", "year", "month")
    assert trend == sorted(trend)
    ledger = values(spark.table("v_ai_financial_data"), "period_start", "account_name")
    assert ledger == sorted(ledger, key=lambda row: (-row[0].toordinal(), row[1]))


def test_initialize_creates_only_missing_tables(spark, warehouse):
    assert sorted(values(lifecycle.initialize(warehouse))) == [
        (name, True, 0) for name in sorted(schemas.WAREHOUSE_TABLES)
    ]
    assert all(spark.table(view).isEmpty() for view in catalog.VIEWS)
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        assert dict(warehouse.table(name).dtypes) == schema
    assert set(values(lifecycle.initialize(warehouse), "was_created")) == {(False,)}
    assert warehouse.snapshot().version == 1


def test_merge_upserts_records_and_skips_unchanged(spark, warehouse, tmp_path):
    later = NOON + timedelta(hours=1)
    existing_facts = [
        make_fact(1, "2024-01", 8, created_at=later),
        make_fact(1, "2024-01", 7),
        make_fact(1, "2024-01", 10, source_record_id="same"),
        make_fact(1, "2024-01", 10, source_record_id="euro"),
        make_fact(1, "2022-01", 1),
    ]
    attach_star(warehouse, tmp_path / "star", [make_account(1, "Rent")], existing_facts)
    records = make_raw_df(
        spark,
        make_record(1, amount="9.50", extracted_at=later),
        make_record(2, amount="1"),
        make_record(3, source_record_id="same"),
        make_record(4, source_record_id="euro", currency="EUR"),
        make_record(5, source_record_id=""),
        make_record(6, "New"),
        make_record(7, amount="x"),
    )
    merge_actions = deltas.merge_records(warehouse, records)
    assert sorted(values(merge_actions, "record_id", "stored_fact_key", "action")) == [
        (1, 1, "update"),
        (3, 3, "unchanged"),
        (4, 4, "update"),
        (5, None, "insert"),
        (6, None, "insert"),
    ]
    facts = sorted(
        values(warehouse.table("fact_financials"), "fact_key", "amount", "currency")
    )
    assert facts[:4] == [
        (1, Decimal("9.50"), "USD"),
        (2, 7, "USD"),
        (3, 10, "USD"),
        (4, 10, "EUR"),
    ]
    assert len(facts) == 7
    assert set(
        values(warehouse.snapshot().written_rows("fact_financials"), "year")
    ) == {(2024,)}
    assert values(warehouse.rejects(), "record_id") == [(7,)]
    assert quality.find_orphan_facts(lifecycle.read_star_snapshot(warehouse)).isEmpty()

    rerun_actions = deltas.merge_records(warehouse, records)
    assert Counter(values(rerun_actions, "action")) == {("unchanged",): 5}
    rerun_facts = values(
        warehouse.table("fact_financials"), "fact_key", "amount", "currency"
    )
    assert sorted(rerun_facts) == facts
