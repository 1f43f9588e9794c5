"""Tests for reading a warehouse while another session writes to it."""

import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from tallyhouse.jobs import lifecycle, loading
from tallyhouse.jobs.run_log import Run
from tallyhouse.jobs.star_writer import write_records
from tallyhouse.operators.categories import DEFAULT_RULES
from tallyhouse.reports import readers
from tallyhouse.session import create_isolated_session
from tallyhouse.sources.warehouse import WarehouseError
from tests.support import make_raw_df, make_record, values

EXPENSES_SQL = "SELECT expenses FROM v_profit_loss WHERE year = :year"

# Attaches to the warehouse once, then runs each line of stdin as SQL and prints the first row.
DASHBOARD_SCRIPT = """
import sys
from tallyhouse.reports import readers
from tallyhouse.session import build_session

reader = readers.attach(build_session(settings={"spark.master": "local[2]"}), sys.argv[1])
for query in sys.stdin:
    print("answer", *reader.sql(query).first(), flush=True)
"""


def test_reader_sees_only_committed_writes(spark, warehouse):
    loading.load_records(warehouse, make_raw_df(spark, make_record(1)))
    reader = readers.attach(create_isolated_session(spark), warehouse.root.path)
    pre_commit_df = reader.sql(EXPENSES_SQL, args={"year": 2024})

    with Run(warehouse, "custom") as run:
        write_records(
            run,
            loading.prepare_records(make_raw_df(spark, make_record(2, "Wages", "5"))),
            DEFAULT_RULES,
        )
        assert reader.table("fact_financials").count() == 1
    assert values(reader.sql(EXPENSES_SQL, args={"year": 2024})) == [(15,)]
    assert values(pre_commit_df) == [(10,)]
    assert reader.newSession().table("dim_account").count() == 2

    lifecycle.full_refresh(warehouse, {}, confirmed=True)
    assert reader.read.table("v_ai_financial_data").isEmpty()


def test_reader_needs_only_warehouse_files_and_is_read_only(spark, warehouse, tmp_path):
    replica_dir = tmp_path / "mirror"

    def load_and_replicate(*records):
        loading.load_records(warehouse, make_raw_df(spark, *records))
        shutil.copytree(warehouse.root.path, replica_dir, dirs_exist_ok=True)

    load_and_replicate(make_record(1))
    reader = readers.attach(create_isolated_session(spark), str(replica_dir))
    load_and_replicate(make_record(2), make_record(3))
    files_before = set(Path(replica_dir).rglob("*"))
    assert values(reader.table("v_profit_loss"), "expenses") == [(30,)]
    assert set(Path(replica_dir).rglob("*")) == files_before


def test_reader_in_another_process_sees_new_loads(spark, warehouse):
    loading.load_records(warehouse, make_raw_df(spark, make_record(1)))
    command = [sys.executable, "-c", DASHBOARD_SCRIPT, warehouse.root.path]
    popen_kwargs = {"stdin": subprocess.PIPE, "stdout": subprocess.PIPE, "text": True}
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], **popen_kwargs
    ) as dashboard:

        def query_expenses():
            print(
                "SELECT expenses FROM v_profit_loss", file=dashboard.stdin, flush=True
            )
            return next(
                line for line in dashboard.stdout if line.startswith("answer")
            ).split()[1]

        assert query_expenses() == "10.00"
        loading.load_records(
            warehouse, make_raw_df(spark, make_record(2, "Wages", "5"))
        )
        assert query_expenses() == "15.00"


def test_attach_fails_without_star_schema_tables(spark, tmp_path):
    with pytest.raises(WarehouseError, match="no table"):
        readers.attach(create_isolated_session(spark), str(tmp_path))
