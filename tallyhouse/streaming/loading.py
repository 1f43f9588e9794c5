"""Streaming ingestion of export documents, raw records and their accounts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import repartition_if_small, union_all
from tallyhouse.functions.periods import utc_now
from tallyhouse.jobs.account_writer import log_accounts
from tallyhouse.jobs.keys import stage_accounts
from tallyhouse.jobs.loading import FEED_SOURCE, write_documents
from tallyhouse.jobs.run_log import Run, create_missing_tables
from tallyhouse.operators import cleaning, dimensions
from tallyhouse.operators.categories import DEFAULT_RULES, CategoryRules
from tallyhouse.session import run_concurrently
from tallyhouse.sources import exports
from tallyhouse.sources.documents import find_unscanned_files
from tallyhouse.sources.revisions import current_table
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.deliveries import Delivery, Trigger, deduplicate_stream, start

# Maps record columns to the dimension columns that track the source of an account's attributes.
LATEST_RECORD_COLUMNS = {"batch_id": "last_batch_id", "record_id": "last_record_id"}


def load_exports(
    streams: Mapping[str, DataFrame],
    warehouse: Warehouse,
    rules: CategoryRules = DEFAULT_RULES,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Load each source's document stream into the star schema, logging one run per micro-batch.

    Zero-byte files in a ``stream_export_folder`` are reported as invalid, as in a batch load.
    """
    for source in streams:
        exports.get_export_format(source)

    def get_documents(source: str, batch: Delivery) -> DataFrame:
        documents = repartition_if_small(
            batch.rows.where(F.col("source_system") == source)
        )
        log_dir = batch.checkpoint / "sources"
        if "sort_name" not in streams[source].columns or len(
            log_dir.folder_names()
        ) != len(streams):
            return documents
        empty_files = find_unscanned_files(
            documents, log_dir / str(sorted(streams).index(source)), batch.number
        )
        return documents.unionByName(empty_files, allowMissingColumns=True)

    def process_batch(batch: Delivery) -> None:
        with Run(warehouse, "exports") as run:
            documents_by_source = {
                source: get_documents(source, batch) for source in streams
            }
            write_documents(run, documents_by_source, rules, log_accounts)
            batch.acknowledge(run.change)

    tagged_streams = [
        streams[name].withColumn("source_system", F.lit(name))
        for name in sorted(streams)
    ]
    return start(
        "load_exports",
        union_all(tagged_streams, fill_missing=True),
        warehouse,
        process_batch,
        trigger,
    )


def load_records(
    raw_records: DataFrame,
    warehouse: Warehouse,
    rules: CategoryRules = DEFAULT_RULES,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Deduplicate records, then append valid ones to ``ledger`` and invalid ones to the rejects.

    The state store holds all record IDs seen so far, distributed evenly across its partitions.
    """

    def process_batch(batch: Delivery) -> None:
        snapshot = warehouse.snapshot()
        with Scratch(warehouse.spark, "delivery") as scratch:
            validated = scratch.keep(cleaning.validate_records(batch.rows))
            ledger = cleaning.with_categories(cleaning.accepted(validated), rules)
            rejects = cleaning.get_rejected_records(validated).withColumnRenamed(
                "batch_id", "delivery_id"
            )
            run_concurrently(
                warehouse.spark,
                partial(snapshot.append, "ledger", ledger),
                partial(snapshot.add_rejects, rejects, FEED_SOURCE),
            )
        batch.commit(snapshot)

    return start(
        "load_records",
        deduplicate_stream(raw_records, "record_id"),
        warehouse,
        process_batch,
        trigger,
    )


def upsert_accounts(
    raw_records: DataFrame,
    warehouse: Warehouse,
    rules: CategoryRules = DEFAULT_RULES,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert the account dimension with the attributes from each account's highest ``batch_id``.

    The dimension tracks each account's source record, so late data never overwrites newer values
    and the stream is stateless. Each micro-batch appends only the accounts that it changes.
    """
    version_cols = tuple(LATEST_RECORD_COLUMNS.values())
    precedence = dimensions.latest_batch_order(*version_cols)

    def process_batch(batch: Delivery) -> None:
        snapshot = warehouse.snapshot()
        create_missing_tables(snapshot)
        existing = current_table(snapshot, "dim_account")
        existing = existing.withColumns(
            {
                name: F.lit(None).cast("bigint")
                for name in version_cols
                if name not in existing.columns
            }
        )
        records = cleaning.accepted(
            cleaning.validate_records(repartition_if_small(batch.rows))
        )
        incoming = dimensions.extract_distinct_accounts(
            records.withColumnsRenamed(LATEST_RECORD_COLUMNS),
            rules,
            precedence,
            keep=version_cols,
        )
        existing_versions = existing.dropna(subset=list(version_cols)).select(
            "account_id", precedence.alias("held")
        )
        upserts = (
            incoming.join(existing_versions, "account_id", "left")
            .where(F.isnull("held") | (precedence < F.col("held")))
            .drop("held")
        )
        with Scratch(warehouse.spark, "delivery") as scratch:
            log_accounts(
                snapshot,
                stage_accounts(snapshot, upserts, scratch),
                utc_now(),
                version_cols,
            )
        batch.commit(snapshot)

    return start("upsert_accounts", raw_records, warehouse, process_batch, trigger)
