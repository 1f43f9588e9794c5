"""Tests for warehouse commits and the shared scratch directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import upkeep
from tallyhouse.sources.scratch import Scratch, get_checkpoint_dir
from tallyhouse.sources.warehouse import Warehouse, WarehouseError
from tests.support import attach_star, make_fact, frame, with_fact_keys, values


def test_writes_are_isolated_until_committed(spark, warehouse):
    snapshot = warehouse.snapshot()
    snapshot.append("numbers", spark.range(3))
    snapshot.append("numbers", spark.range(2))
    assert snapshot.table("numbers").count() == 5
    with pytest.raises(WarehouseError, match="no table numbers"):
        warehouse.table("numbers")
    snapshot.commit()
    assert Warehouse(spark, warehouse.root.path).table("numbers").count() == 5


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot = warehouse.snapshot()
    snapshot.append("numbers", spark.range(3))
    snapshot.commit()
    original_df = warehouse.table("numbers")
    snapshot.replace("numbers", snapshot.table("numbers").where("id > 1"))
    snapshot.commit()
    assert (original_df.count(), warehouse.table("numbers").count()) == (3, 1)


def test_second_concurrent_writer_fails_to_commit(spark, warehouse):
    first_writer = warehouse.snapshot()
    second_writer = warehouse.snapshot()
    first_writer.append("numbers", spark.range(1))
    second_writer.append("numbers", spark.range(2))
    first_writer.commit()
    with pytest.raises(WarehouseError, match="another writer"):
        second_writer.commit()
    assert warehouse.table("numbers").count() == 1


def test_snapshot_uses_latest_manifest_despite_missing_or_unrelated_files(warehouse):
    snapshot = warehouse.snapshot()
    for commit_number in range(1, 13):
        snapshot.marks["number"] = commit_number
        snapshot.commit()
    manifests_dir = Path(warehouse.root.path) / "_manifests"
    min(manifests_dir.glob("*.json")).unlink()
    (manifests_dir / "notes.json").touch()
    (manifests_dir / "notes.txt").touch()
    assert warehouse.snapshot().marks == {"number": 12}


def test_update_rewrites_only_affected_partitions(spark, warehouse, tmp_path):
    existing_facts = [
        make_fact(1, "2021-01", 1, fact_key=8),
        make_fact(1, "2022-01", 1, fact_key=9),
    ]
    attach_star(warehouse, tmp_path / "star", [], existing_facts)
    snapshot = warehouse.snapshot()
    facts = with_fact_keys(
        [
            make_fact(1, "2023-01", 2),
            make_fact(1, "2024-01", 3),
            make_fact(1, "2024-02", 4),
        ]
    )
    snapshot.append("fact_financials", frame(spark, schemas.FACTS, facts))
    partitions_before = set(snapshot.parts("fact_financials"))
    other_batch_df = frame(
        spark, schemas.FACTS, [make_fact(1, "2024-03", 5, fact_key=4)]
    )
    other_batch_files = set(
        snapshot.append("fact_financials", other_batch_df).inputFiles()
    )

    def update_currency(key, year):
        schema = {"fact_key": "bigint", "year": "int", "currency": "string"}
        snapshot.update(
            "fact_financials", frame(spark, schema, [(key, year, "EUR")]), "fact_key"
        )
        return dict(values(snapshot.table("fact_financials"), "fact_key", "currency"))

    assert update_currency(2, 2024) == {
        8: "USD",
        9: "USD",
        1: "USD",
        2: "EUR",
        3: "USD",
        4: "USD",
    }
    (unchanged_partition,) = partitions_before & set(snapshot.parts("fact_financials"))
    assert unchanged_partition.endswith("year=2023")
    assert update_currency(9, 2022) == {
        8: "USD",
        9: "EUR",
        1: "USD",
        2: "EUR",
        3: "USD",
        4: "USD",
    }
    assert snapshot.table("fact_financials").count() == 6
    assert other_batch_files < set(snapshot.table("fact_financials").inputFiles())
    assert snapshot.written_rows("fact_financials").where("year = 2021").isEmpty()
    attached_df = spark.read.parquet(str(tmp_path / "star" / "fact_financials.parquet"))
    assert values(attached_df, "currency") == [("USD",)] * 2


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, warehouse
):
    snapshot = warehouse.snapshot()
    for start in range(3):
        snapshot.append("numbers", spark.range(start, start + 1))
    snapshot.commit()
    upkeep.compact(warehouse, "numbers")
    assert len(warehouse.snapshot().parts("numbers")) == 1
    assert len(warehouse.unused_folders()) == 3
    for folder in warehouse.unused_folders():
        shutil.rmtree(folder)
    assert sorted(values(warehouse.table("numbers"))) == [(0,), (1,), (2,)]


def test_attach_rejects_missing_path(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.attach({"dim_date": str(tmp_path / "nowhere")})


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_subdirectory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Scratch(spark, "test") as scratch:
        assert scratch.keep(spark.range(4)).count() == 4
        assert Path(scratch.path).parent == checkpoint_dir
    assert checkpoint_dir.exists()
    assert not Path(scratch.path).exists()


def test_cluster_session_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="every executor"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
