"""Loading export files and flat records into a warehouse.

Loads are append-only, so loading the same input twice creates duplicates. Pass a ``load_key`` to
make a load idempotent: once a source has completed a run with that key, rerunning it is a no-op.
"""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.frames import repartition_if_small
from tallyhouse.jobs.account_writer import AccountWriter, write_accounts
from tallyhouse.jobs.run_log import LoadFailed, LoadResult, Run, find_completed_result
from tallyhouse.jobs.star_writer import write_records
from tallyhouse.operators.categories import DEFAULT_RULES, CategoryRules
from tallyhouse.session import run_concurrently
from tallyhouse.sources import exports
from tallyhouse.sources.documents import VALID, read_export_folder
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ALL_SOURCES = "all"
CUSTOM_SOURCE = "custom"
FEED_SOURCE = "feed"


def prepare_records(raw_records: DataFrame) -> DataFrame:
    """Prepare raw records for ``write_records``; raises if they don't match the raw schema."""
    validated = repartition_if_small(
        schemas.enforce_schema(raw_records, schemas.RAW_RECORDS)
    )
    return validated.withColumns(
        {"delivery_id": F.col("batch_id"), "position": F.col("record_id")}
    )


def load_records(
    warehouse: Warehouse,
    raw_records: DataFrame,
    source: str = CUSTOM_SOURCE,
    rules: CategoryRules = DEFAULT_RULES,
    load_key: str | None = None,
) -> LoadResult:
    """Load records from any extractor in one run. The schema is validated before any write."""
    records = prepare_records(raw_records)
    if previous_result := find_completed_result(warehouse, source, load_key):
        return previous_result
    with Run(warehouse, source, load_key) as run:
        write_records(run, records, rules)
    return run.result


def write_documents(
    run: Run,
    documents_by_source: Mapping[str, DataFrame],
    rules: CategoryRules,
    account_writer: AccountWriter = write_accounts,
) -> None:
    """Write the records from each source's documents and log all documents in ``load_documents``.

    Invalid documents are skipped without failing the load, and logged with their error and text.
    Each document is read and parsed only once for both outputs.
    """
    with ExitStack() as cache_stack:
        parsed = {
            source: cache_stack.enter_context(
                exports.get_export_format(source).parser.cached(documents)
            )
            for source, documents in documents_by_source.items()
        }
        document_log = exports.validate_documents(parsed).withColumn(
            "run_id", F.lit(run.result.run_id)
        )
        counts = run.change.append("load_documents", document_log).agg(
            F.count("*"), F.count_if(F.col("status") != VALID)
        )
        records = exports.extract(parsed).withColumns(
            {"delivery_id": F.col("doc_id"), "record_id": F.lit(None).cast("bigint")}
        )
        (run.result.documents, run.result.invalid_documents), _ = run_concurrently(
            run.change.spark,
            counts.first,
            partial(write_records, run, records, rules, account_writer),
        )


def load_exports(
    warehouse: Warehouse,
    source: str,
    folder: str,
    rules: CategoryRules = DEFAULT_RULES,
    load_key: str | None = None,
) -> LoadResult:
    """Load a folder of one source's JSON files in one run; raises ``LoadFailed`` on failure."""
    exports.get_export_format(source)
    if previous_result := find_completed_result(warehouse, source, load_key):
        return previous_result
    with Run(warehouse, source, load_key) as run:
        write_documents(
            run, {source: read_export_folder(warehouse.spark, folder)}, rules
        )
    return run.result


def load_sources(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    source: str = ALL_SOURCES,
    rules: CategoryRules = DEFAULT_RULES,
    load_key: str | None = None,
) -> list[LoadResult]:
    """Load one or all sources from their folders, each in a separate run.

    If a source fails, the error is recorded in its result and the remaining sources still load.
    """
    selected_sources = list(folders) if source == ALL_SOURCES else [source]
    for name in selected_sources:
        exports.get_export_format(name)
        if name not in folders:
            raise ValueError(f"no folder is given for {name}")
    results = []
    for name in selected_sources:
        try:
            results.append(
                load_exports(warehouse, name, folders[name], rules, load_key)
            )
        except LoadFailed as error:
            logger.error("%s", error)
            results.append(error.result)
    return results


def raise_failures(results: Sequence[LoadResult]) -> None:
    """Raise ``LoadFailed`` for the first result that has an error."""
    for result in results:
        if result.error:
            raise LoadFailed(result)
