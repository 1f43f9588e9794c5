"""Compare every plan that has reference SQL with DuckDB, on sample and edge-case datasets.

The edge-case ("odd") dataset exercises the large-table code paths. Plans run concurrently, each in
its own session, because Spark's scheduling overhead dominates on data this small.
"""

import re
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans import records, streams
from tallyhouse.plans.index import all_plans
from tests.odd_data import make_edge_case_tables
from tests.support import assert_same_rows, connect_duckdb, values, write_dataset

PLANS = all_plans()

# Plans that may assign any unused surrogate key: (reference SQL, key column, dimension table).
GENERATED_KEY_PLANS = {
    "upsert_accounts": (records.UPSERTED_ACCOUNTS_SQL, "account_key", "dim_account"),
    "merge_sources": (records.MERGED_SOURCES_SQL, "source_key", "dim_source"),
    "stream_account_upserts": (
        streams.STREAMED_ACCOUNTS_SQL,
        "account_key",
        "dim_account",
    ),
}

REFERENCE_SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}

SETTINGS = {
    "sample": {},
    "odd": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    },
}


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = write_dataset(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )
    return {"sample": str(data_root / "sf0.001"), "odd": edge_case_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each (plan name, dataset) used by the selected tests to a future of (columns, rows)."""

    def run_plan(name, dataset):
        session = spark.newSession()
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)
        df = PLANS[name](session, folders[dataset])
        return df.columns, values(df)

    tests = [test for test in request.session.items if test.module is request.module]
    selected_params = [test.callspec.params for test in tests]
    cases = [(params["name"], params["dataset"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("dataset", SETTINGS)
def test_plan_matches_reference_sql(results, folders, name, dataset):
    columns, rows = results[name, dataset].result()
    with connect_duckdb(folders[dataset]) as connection:
        expected = connection.sql(REFERENCE_SQL[name])
        is_sorted = re.search(r"\nORDER BY .*\s*\Z", REFERENCE_SQL[name]) is not None
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall(), ordered=is_sorted)


@pytest.mark.parametrize("name", GENERATED_KEY_PLANS)
@pytest.mark.parametrize("dataset", SETTINGS)
def test_plan_matches_reference_sql_ignoring_generated_keys(
    results, folders, name, dataset
):
    columns, rows = results[name, dataset].result()
    sql, key_column, dimension = GENERATED_KEY_PLANS[name]
    key_index = columns.index(key_column)
    with connect_duckdb(folders[dataset]) as connection:
        existing_keys = {
            value
            for (value,) in connection.sql(
                f"SELECT {key_column} FROM {dimension}"
            ).fetchall()
        }
        expected = connection.sql(sql).fetchall()
    assert len({row[key_index] for row in rows} - {None}) == len(rows)
    masked_rows = [
        (
            row
            if row[key_index] in existing_keys
            else (*row[:key_index], None, *row[key_index + 1 :])
        )
        for row in rows
    ]
    assert_same_rows(masked_rows, expected)
