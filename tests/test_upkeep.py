"""Tests for maintenance jobs and their idempotency."""

from datetime import date, timedelta

from tallyhouse import schemas
from tallyhouse.jobs import upkeep
from tallyhouse.operators import dimensions
from tests.support import (
    NOON,
    make_account,
    attach_star,
    make_fact,
    frame,
    make_raw_df,
    make_record,
    values,
)


def add_facts(warehouse, *facts):
    snapshot = warehouse.snapshot()
    snapshot.append("fact_financials", frame(warehouse.spark, schemas.FACTS, facts))
    snapshot.commit()


def test_upsert_takes_attributes_from_latest_batch_and_source_id_from_earliest(
    spark, warehouse, tmp_path
):
    existing_accounts = [
        make_account(5, "Rent", parent="Old", is_parent=True),
        make_account(6, "Idle", category="Odd"),
    ]
    attach_star(warehouse, tmp_path / "star", existing_accounts)
    records_df = make_raw_df(
        spark,
        make_record(1, "rent"),
        make_record(9, "new", batch_id=1, source_account_id="first"),
        make_record(
            3, "NEW", batch_id=2, source_account_id="later", parent_account="Travel"
        ),
        make_record(4, "New", batch_id=2),
        make_record(5, "nEw", "bad", batch_id=3),
    )
    columns = (
        "account_name",
        "account_category",
        "parent_account_name",
        "source_account_id",
    )
    merged_df = upkeep.upsert_accounts(warehouse, records_df).orderBy("account_key")
    assert values(merged_df, *columns, "is_parent", "action") == [
        ("rent", "Facilities & Operations", None, None, False, "updated"),
        ("Idle", "Odd", None, None, False, "kept"),
        ("NEW", "Travel & Entertainment", "Travel", "first", False, "inserted"),
    ]
    rerun_df = upkeep.upsert_accounts(warehouse, records_df).orderBy("account_key")
    stable_columns = (*columns, "account_key", "created_at")
    assert values(rerun_df, *stable_columns) == values(merged_df, *stable_columns)


def test_new_surrogate_keys_are_unique_unused_and_independent_of_partitioning(spark):
    existing_df = frame(
        spark, {"id": "bigint", "key": "bigint"}, [(7, 41), (7, 40), (-1, 42)]
    )

    def assign_keys(df):
        return sorted(
            values(
                dimensions.assign_surrogate_keys(df, existing_df, "id", "key", lanes=16)
            )
        )

    assignments = assign_keys(spark.range(5000))
    assert len({key for _, key, _ in assignments}) == len(assignments) == 5000
    assert [row for row in assignments if not row[2]] == [(7, 40, False)]
    assert min(key for _, key, is_new in assignments if is_new) == 43
    assert assign_keys(spark.range(5000).repartition(3)) == assignments


def test_source_and_date_dimension_inserts_are_idempotent(spark, warehouse, tmp_path):
    attach_star(warehouse, tmp_path / "star", [])
    records_df = make_raw_df(
        spark,
        make_record(
            1, source_system="ROOTFI", period_start="1999-12-31T23:00:00-08:00"
        ),
        make_record(2, source_system=None),
        make_record(
            3, amount="bad", source_system="rejected", period_start="1998-01-01"
        ),
    )
    sources_df = upkeep.merge_sources(warehouse, records_df)
    assert dict(
        values(sources_df.where("is_new"), "source_name", "source_description")
    ) == {
        "ROOTFI": "Rootfi Data Source",
        "unknown": "Unknown Data Source",
    }
    assert sources_df.select("source_key").distinct().count() == 4
    new_dates_df = upkeep.extend_calendar(warehouse, records_df)
    assert values(new_dates_df.where("year < 2020")) == [
        (19991231, date(1999, 12, 31), 1999, 4, 12, "December", "1999-Q4", "1999-12")
    ]
    assert upkeep.merge_sources(warehouse, records_df).where("is_new").isEmpty()
    assert upkeep.extend_calendar(warehouse, records_df).isEmpty()
    assert warehouse.table("dim_date").count() == 2558


def test_deduplication_keeps_latest_fact_per_natural_key(warehouse, tmp_path):
    facts = [
        make_fact(1, "2024-01", 5, created_at=NOON + timedelta(days=1), currency="EUR"),
        make_fact(1, "2024-01", 6),
        make_fact(1, "2024-01", 7),
        make_fact(1, "2024-01", 8, source_record_id=""),
    ]
    attach_star(warehouse, tmp_path / "star", [], facts)
    columns = ("fact_key", "amount", "currency", "removed_count", "removed_amount")
    deduplicated_df = upkeep.deduplicate_facts(warehouse)
    assert sorted(values(deduplicated_df, *columns)) == [
        (1, 5, "EUR", 2, 13),
        (4, 8, "USD", 0, 0),
    ]
    rerun_df = upkeep.deduplicate_facts(warehouse)
    assert sorted(values(rerun_df, *columns)) == [
        (1, 5, "EUR", 0, 0),
        (4, 8, "USD", 0, 0),
    ]
    assert set(schemas.FACTS) <= set(warehouse.table("fact_financials").columns)


def test_monthly_metrics_reflect_late_and_deleted_facts(warehouse, tmp_path):
    attach_star(
        warehouse,
        tmp_path / "star",
        [make_account(1, "Rent")],
        [make_fact(1, "2024-01", 5)],
    )

    def refresh_metrics():
        return sorted(
            values(upkeep.refresh_monthly_metrics(warehouse).drop("account_type"))
        )

    assert upkeep.refresh_monthly_metrics(warehouse, until=NOON).isEmpty()
    assert refresh_metrics() == [("2024-01", 5, 1, None, 1)]
    late_fields = {"created_at": NOON + timedelta(microseconds=1), "fact_key": 2}
    add_facts(
        warehouse,
        make_fact(1, "2024-01", 2, **late_fields),
        make_fact(1, "2022-06", 1, **late_fields),
    )
    assert refresh_metrics() == [("2022-06", 1, 1, None, 1), ("2024-01", 7, 2, 5, 1)]
    assert refresh_metrics() == [("2022-06", 1, 1, 1, 0), ("2024-01", 7, 2, 7, 0)]
    upkeep.deduplicate_facts(warehouse)
    assert refresh_metrics() == [("2022-06", 1, 1, None, 1), ("2024-01", 2, 1, None, 1)]


def test_reexporting_month_overwrites_only_its_partition(warehouse, tmp_path):
    facts = [make_fact(1, "2024-01", 5), make_fact(1, "2024-02", 6)]
    attach_star(
        warehouse, tmp_path / "star", [make_account(1, "Sales", "revenue")], facts
    )
    upkeep.export_monthly_statements(warehouse)
    add_facts(warehouse, make_fact(1, "2024-01", 1), make_fact(1, "2024-02", 1))
    statements_df = upkeep.export_monthly_statements(warehouse, ["2024-02"])
    profit_df = statements_df.where("section = 'net_profit'")
    assert sorted(values(profit_df, "year_month", "amount", "year_to_date")) == [
        ("2024-01", 5, 5),
        ("2024-02", 7, 13),
    ]
    assert len(warehouse.snapshot().parts("monthly_statements")) == 2
