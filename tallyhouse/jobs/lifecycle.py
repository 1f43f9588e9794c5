"""Warehouse lifecycle: initialization, initial load, full refresh and inspection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.frames import union_all
from tallyhouse.jobs.keys import retire_keys
from tallyhouse.jobs.loading import (
    FEED_SOURCE,
    load_sources,
    raise_failures,
    write_documents,
)
from tallyhouse.jobs.run_log import LoadResult, Run, create_missing_tables
from tallyhouse.operators.categories import DEFAULT_RULES, CategoryRules
from tallyhouse.operators.star import Star
from tallyhouse.reports import catalog, views
from tallyhouse.sources import exports
from tallyhouse.sources.documents import read_export_folder
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.revisions import ACCOUNT_REVISIONS_TABLE
from tallyhouse.sources.warehouse import Warehouse, WarehouseError
from tallyhouse.streaming import deliveries

# Tables derived from the star schema and its loads, and the streams that write to the star schema.
DERIVED_TABLES = (
    "load_documents",
    "merge_decisions",
    "monthly_metrics",
    "monthly_statements",
)
STAR_STREAMS = ("load_exports", "upsert_accounts")


def read_star_snapshot(warehouse: Warehouse) -> Star:
    """Return a snapshot of the current star schema, isolated from later loads."""
    snapshot = warehouse.snapshot()
    return Star.of(snapshot)


def initialize(warehouse: Warehouse) -> DataFrame:
    """Create missing tables, register the views, and return each table's row count."""
    snapshot = warehouse.snapshot()
    created_tables = create_missing_tables(snapshot)
    if created_tables:
        snapshot.commit()
    catalog.register_views(Star.of(snapshot))
    return union_all(
        snapshot.table(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(name in created_tables).alias("was_created"),
            F.count("*").alias("row_count"),
        )
        for name in schemas.WAREHOUSE_TABLES
    )


def first_start(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    rules: CategoryRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the initial load from export folders, register the views, and return quarterly profit.

    Raises ``WarehouseError`` instead of reporting on partial or empty data.
    """
    raise_failures(load_sources(warehouse, folders, rules=rules))
    star = read_star_snapshot(warehouse)
    if star.facts.isEmpty():
        raise WarehouseError("no facts were loaded")
    catalog.register_views(star)
    return views.with_profit(
        views.aggregate_income(star, *views.QUARTER_COLUMNS)
    ).orderBy("year", "quarter")


def full_refresh(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    rules: CategoryRules = DEFAULT_RULES,
    *,
    confirmed: bool = False,
) -> list[LoadResult]:
    """Truncate the star schema and its logs, then reload the folders using the given rules.

    Nothing changes unless ``confirmed`` is set and every folder exists. Readers see the old data
    until the refresh commits. If a source fails, the old data is preserved and ``LoadFailed`` is
    raised. Tables owned by streams are retained. Streams that wrote to the star schema are halted
    until ``deliveries.reset_stream`` allows them to reprocess their feeds.
    """
    if not confirmed:
        raise ValueError("a full refresh empties the warehouse and has to be confirmed")
    for source, folder in folders.items():
        exports.get_export_format(source)
        if not StoragePath(warehouse.spark, folder).exists():
            raise FileNotFoundError(folder)
    snapshot = warehouse.snapshot()
    create_missing_tables(snapshot)
    retire_keys(snapshot)
    for table in (*schemas.WAREHOUSE_TABLES, ACCOUNT_REVISIONS_TABLE, *DERIVED_TABLES):
        snapshot.drop(table)
    snapshot.drop_rejects(but_of_source=FEED_SOURCE)
    create_missing_tables(snapshot)
    for stream in STAR_STREAMS:
        deliveries.mark_halted(snapshot, stream)

    results = []
    for source, folder in folders.items():
        with Run(warehouse, source, within=snapshot) as run:
            write_documents(
                run, {source: read_export_folder(warehouse.spark, folder)}, rules
            )
        results.append(run.result)
    snapshot.commit()
    return results
