"""Tests for streaming jobs with duplicates, late data and restarts. Invalid input is synthetic."""

import itertools
import os
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.jobs import audit, lifecycle
from tallyhouse.jobs.loading import load_records
from tallyhouse.operators import quality
from tallyhouse.session import using_settings
from tallyhouse.sources.documents import stream_export_folder
from tallyhouse.sources.revisions import ACCOUNT_REVISIONS_TABLE
from tallyhouse.sources.warehouse import Snapshot, WarehouseError
from tallyhouse.streaming import figures, loading, monitors
from tallyhouse.streaming.deliveries import deduplicate_stream, read_feed, reset_stream
from tests.samples import REPORT, STATEMENT, data_row, make_report, section
from tests.support import (
    NOON,
    make_account,
    attach_star,
    make_event,
    make_export_folder,
    make_fact,
    make_raw_df,
    make_record,
    values,
    write_parquet,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Yield a factory for runners that write rows to an input directory and run a streaming job."""
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()

    def make_runner(job, schema):
        def ingest(*rows):
            if rows:
                write_parquet(input_dir / f"{next(file_ids)}.parquet", schema, rows)
            job(read_feed(spark, str(input_dir), schema), warehouse).awaitTermination()

        return ingest

    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield make_runner


def drop_last_checkpoint_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash right after the warehouse commit."""
    (commits_dir,) = Path(warehouse.root.path).glob("_streams/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_records_load_exactly_once_despite_duplicates_replay_and_failed_commit(
    warehouse, feed, monkeypatch
):
    ingest = feed(loading.load_records, schemas.RAW_RECORDS)
    invalid_record = make_record(2, amount="x")
    ingest(make_record(1), make_record(1), invalid_record)
    drop_last_checkpoint_commit(warehouse)
    ingest()

    def fail_commit(_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Snapshot, "commit", fail_commit)
        ingest(
            make_record(1),
            invalid_record,
            make_record(3, extracted_at=NOON - timedelta(days=900)),
        )
    assert values(warehouse.table("ledger"), "record_id") == [(1,)]

    ingest()
    assert sorted(values(warehouse.table("ledger"), "record_id")) == [(1,), (3,)]
    assert values(warehouse.rejects(), "record_id", "error_type") == [
        (2, "invalid_amount")
    ]


def test_duplicates_are_dropped_before_reaching_state_store(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "1.parquet", {"id": "bigint"}, [(7,)] * 5000 + [(8,)]
    )
    deduplicated_df = deduplicate_stream(
        read_feed(spark, tmp_path / "inbox", {"id": "bigint"}), "id"
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True)
    query = writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert sorted(values(spark.read.parquet(str(tmp_path / "out")))) == [(7,), (8,)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_export_files_load_incrementally(spark, warehouse, tmp_path):
    folders = {
        "quickbooks": make_export_folder(tmp_path / "reports", REPORT),
        "rootfi": make_export_folder(tmp_path / "statements", STATEMENT),
    }
    streams = {
        source: stream_export_folder(spark, folder)
        for source, folder in folders.items()
    }
    loading.load_exports(streams, warehouse).awaitTermination()
    drop_last_checkpoint_commit(warehouse)
    (tmp_path / "reports" / "2.json").write_text("{cut off")
    shutil.copy(tmp_path / "reports" / "1.json", tmp_path / "reports" / "3.json")
    os.utime(tmp_path / "reports" / "3.json", (0, 0))
    (tmp_path / "statements" / "2.json").touch()
    loading.load_exports(streams, warehouse).awaitTermination()
    assert sorted(values(audit.document_totals(warehouse))) == [
        ("quickbooks", 1, "valid", 6, 1, 5, 3080),
        ("quickbooks", 2, "invalid_json", 0, 0, 0, 0),
        ("quickbooks", 3, "valid", 6, 1, 5, 3080),
        ("rootfi", 1, "valid", 3, 0, 2, 600),
        ("rootfi", 2, "invalid_json", 0, 0, 0, 0),
    ]
    assert quality.find_orphan_facts(lifecycle.read_star_snapshot(warehouse)).isEmpty()


def test_full_refresh_preserves_streamed_records(warehouse, feed):
    ingest = feed(loading.load_records, schemas.RAW_RECORDS)
    ingest(make_record(1), make_record(2), make_record(9, amount="x"))
    lifecycle.full_refresh(warehouse, {}, confirmed=True)
    ingest(make_record(1), make_record(2), make_record(3))
    assert sorted(values(warehouse.table("ledger"), "record_id")) == [(1,), (2,), (3,)]
    assert values(warehouse.rejects(), "record_id") == [(9,)]


def test_stream_requires_reset_after_its_output_is_truncated(warehouse, feed):
    ingest = feed(loading.upsert_accounts, schemas.RAW_RECORDS)
    ingest(make_record(1, "Rent"))
    with pytest.raises(WarehouseError, match="isn't halted"):
        reset_stream(warehouse, "upsert_accounts")
    lifecycle.full_refresh(warehouse, {}, confirmed=True)
    with pytest.raises(WarehouseError, match="start afresh"):
        ingest(make_record(2, "Wages"))
    reset_stream(warehouse, "upsert_accounts")
    ingest()
    assert sorted(values(warehouse.table("dim_account"), "account_name")) == [
        ("Rent",),
        ("Wages",),
    ]


def rows_written_by(action, warehouse, table_name):
    """Run an action and return the number of rows written and files replaced in the table."""
    files_before = set(warehouse.table(table_name).inputFiles())
    action()
    files_after = set(warehouse.table(table_name).inputFiles())
    return warehouse.spark.read.parquet(*files_after - files_before).count(), len(
        files_before - files_after
    )


def test_single_record_upsert_rewrites_only_affected_key_range(
    warehouse, feed, tmp_path
):
    accounts = [
        make_account(i << 20, name) for i, name in enumerate(["Rent", "Tax", "Fees"])
    ]
    attach_star(warehouse, tmp_path / "star", accounts)
    ingest = feed(loading.upsert_accounts, schemas.RAW_RECORDS)
    ingest(make_record(1, "RENT"), make_record(2, "TAX"))
    newer_record = make_record(3, "tax", batch_id=2)
    assert rows_written_by(lambda: ingest(newer_record), warehouse, "dim_account") == (
        1,
        1,
    )
    names = values(
        warehouse.table("dim_account").orderBy("account_key"), "account_name"
    )
    assert names == [("RENT",), ("tax",), ("Fees",)]


def test_sparse_account_updates_write_only_changed_rows_in_both_streams(
    spark, warehouse, feed, tmp_path
):
    attach_star(
        warehouse,
        tmp_path / "star",
        [make_account(n << 14, f"a{n}") for n in range(640)],
    )
    changed_indices = range(0, 640, 64)

    def count_account_rows_on_disk():
        files = Path(warehouse.root.path).glob("*account*/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    def read_names():
        return dict(
            values(
                lifecycle.read_star_snapshot(warehouse).accounts,
                "account_key",
                "account_name",
            )
        )

    def build_expected_names(*renamed_indices):
        return {
            n << 14: f"A{n}" if n in renamed_indices else f"a{n}" for n in range(640)
        }

    rows = section("Expenses", [data_row(f"A{n}", "1") for n in changed_indices])
    folder = make_export_folder(tmp_path / "reports", make_report(rows))
    streams = {"quickbooks": stream_export_folder(spark, folder)}
    loading.load_exports(streams, warehouse).awaitTermination()
    assert (count_account_rows_on_disk(), read_names()) == (
        10,
        build_expected_names(*changed_indices),
    )

    ingest = feed(loading.upsert_accounts, schemas.RAW_RECORDS)
    # This stream adds columns, which triggers a one-time rewrite of the revision log.
    ingest(make_record(0, "A0"))
    assert count_account_rows_on_disk() == 21
    ingest(
        *[make_record(n, f"a{n}", batch_id=2) for n in changed_indices[1:]],
        make_record(1, "New"),
    )
    assert count_account_rows_on_disk() == 31
    ingest(make_record(2, "A64"), make_record(3, "NEW", batch_id=2))
    expected = build_expected_names(0) | {max(read_names()): "NEW"}
    assert (count_account_rows_on_disk(), read_names()) == (32, expected)

    load_records(warehouse, make_raw_df(spark, make_record(4, "A1")))
    assert not warehouse.snapshot().has(ACCOUNT_REVISIONS_TABLE)
    assert read_names() == expected | {1 << 14: "A1"}
    assert warehouse.table("dim_account").count() == 641


def test_single_fact_appends_spike_alerts_for_one_account_year(
    warehouse, feed, tmp_path
):
    attach_star(
        warehouse, tmp_path / "star", [make_account(key, f"A{key}") for key in range(9)]
    )
    ingest = feed(figures.watch_spikes, schemas.FACTS)
    ingest(
        *[
            make_fact(key, f"2024-{month}", 10**month)
            for key in range(9)
            for month in (1, 2, 3, 4)
        ]
    )
    late_fact = make_fact(1, "2024-01", 10_000)
    assert rows_written_by(lambda: ingest(late_fact), warehouse, "spike_alerts") == (
        1,
        0,
    )
    assert figures.spike_alerts(warehouse).count() == 8


def test_single_event_appends_one_run_status_row(warehouse, feed):
    ingest = feed(monitors.watch_stalled_runs, schemas.RUN_EVENTS)
    ingest(*[make_event(i, f"run {i}", "started", 100 * i) for i in range(9)])
    late_event = make_event(9, "run 0", "completed", 5)
    assert rows_written_by(lambda: ingest(late_event), warehouse, "stalled_runs") == (
        1,
        0,
    )
    assert monitors.stalled_runs(warehouse).count() == 7


def test_late_record_does_not_overwrite_newer_account_attributes(warehouse, feed):
    ingest = feed(loading.upsert_accounts, schemas.RAW_RECORDS)

    def read_accounts():
        columns = (
            "account_key",
            "account_name",
            "parent_account_name",
            "last_record_id",
        )
        return values(warehouse.table("dim_account"), *columns)

    ingest(make_record(8, "RENT", batch_id=5, parent_account="Site"))
    ((key, *_),) = read_accounts()
    ingest(make_record(1, "rent", batch_id=4), make_record(9, "rENT", batch_id=5))
    assert read_accounts() == [(key, "RENT", "Site", 8)]
    ingest(make_record(7, "Rent", batch_id=5))
    assert read_accounts() == [(key, "Rent", None, 7)]


def test_late_fact_updates_its_quarter_exactly_once(warehouse, feed, tmp_path):
    attach_star(
        warehouse,
        tmp_path / "star",
        [make_account(1, "Sales", "revenue"), make_account(2, "Rent")],
    )
    ingest = feed(figures.track_profit_loss, schemas.FACTS)
    ingest(
        make_fact(1, "2020-01", 100),
        make_fact(1, "2025-01", 10),
        make_fact(99, "2024-01", 5),
    )
    ingest(make_fact(2, "2020-03", 25))
    drop_last_checkpoint_commit(warehouse)
    ingest()
    columns = ("year_quarter", "fact_count", "net_profit", "profit_margin_percent")
    assert sorted(values(warehouse.table("live_profit_loss"), *columns)) == [
        ("2020-Q1", 2, 75, 75.0),
        ("2025-Q1", 1, 10, 100.0),
    ]


def test_stream_fails_to_restart_when_checkpoint_is_missing(warehouse, feed, tmp_path):
    attach_star(warehouse, tmp_path / "star", [make_account(1, "Rent")])
    ingest = feed(figures.track_profit_loss, schemas.FACTS)
    ingest(make_fact(1, "2024-01", 5))
    shutil.rmtree(f"{warehouse.root.path}/_streams")
    with pytest.raises(WarehouseError, match="is gone"):
        ingest(make_fact(1, "2024-02", 5))


def test_late_facts_trigger_and_clear_spike_alerts(warehouse, feed, tmp_path):
    attach_star(
        warehouse,
        tmp_path / "star",
        [make_account(1, "Sales", "revenue"), make_account(2, "Rent")],
    )
    ingest = feed(figures.watch_spikes, schemas.FACTS)
    monthly_amounts = {"2023-06": 999, "2023-07": 10, "2023-10": 10, "2024-01": "30.01"}
    ingest(
        *[
            make_fact(key, month, amount)
            for key in (1, 2)
            for month, amount in monthly_amounts.items()
        ]
    )
    assert figures.spike_alerts(warehouse).isEmpty()
    ingest(make_fact(1, "2023-12", 10), make_fact(2, "2023-12", 10))
    assert values(figures.spike_alerts(warehouse).drop("month_total")) == [
        (2, 2024, 1, 10.0, 3)
    ]
    ingest(make_fact(2, "2023-07", "0.01"))
    assert figures.spike_alerts(warehouse).isEmpty()


def test_late_record_is_counted_in_its_event_time_window(warehouse, feed):
    ingest = feed(monitors.watch_reject_rates, schemas.RAW_RECORDS)
    next_week = NOON + timedelta(days=7)
    ingest(
        make_record(1),
        make_record(2, amount="x"),
        make_record(3, source_system=None, extracted_at=next_week),
    )
    ingest(
        make_record(2, amount="x"),
        make_record(4, extracted_at=NOON + timedelta(minutes=59)),
    )
    assert sorted(values(monitors.reject_rates(warehouse))) == [
        ("quickbooks", NOON, 3, 0, 1, 0, 33.33),
        ("unknown", next_week, 1, 0, 0, 0, 0.0),
    ]


def test_restatements_are_ordered_by_extraction_time_not_arrival(warehouse, feed):
    ingest = feed(monitors.watch_restatements, schemas.RAW_RECORDS)
    ingest(
        make_record(2, amount="12"),
        make_record(3, amount="12.001"),
        make_record(4, source_record_id=""),
    )
    assert monitors.restatements(warehouse).isEmpty()
    ingest(
        make_record(9, amount="5", extracted_at=NOON - timedelta(days=3)),
        make_record(2, amount="12"),
    )
    columns = (
        "latest_record_id",
        "version_count",
        "first_amount",
        "latest_amount",
        "net_change",
    )
    assert values(monitors.restatements(warehouse), *columns) == [(3, 3, 5, 12, 7)]


def test_stalled_run_alerts_fire_on_timeout_and_are_corrected_by_late_events(
    warehouse, feed
):
    ingest = feed(monitors.watch_stalled_runs, schemas.RUN_EVENTS)

    def read_alerts():
        return dict(values(monitors.stalled_runs(warehouse), "run_id", "alert"))

    ingest(
        make_event(1, "a", "started", 0),
        make_event(2, "b", "started", 0),
        make_event(3, "c", "failed", 60),
    )
    assert read_alerts() == {}
    ingest(make_event(4, "d", "started", 61))
    assert read_alerts() == {"a": "unfinished", "b": "unfinished"}
    ingest(make_event(5, "a", "completed", 60), make_event(6, "c", "started", -1))
    assert read_alerts() == {"b": "unfinished", "c": "slow"}
