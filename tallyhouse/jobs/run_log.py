"""Load run logging: a start event, then a completion with counts or a failure with its error."""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict, dataclass
from decimal import Decimal
from typing import NoReturn

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.periods import utc_now
from tallyhouse.operators.runs import COMPLETED, FAILED, STARTED
from tallyhouse.sources.dataset import literal_table
from tallyhouse.sources.warehouse import Snapshot, Warehouse, WarehouseError

logger = logging.getLogger(__name__)

# Each event is written to its own folder. At this threshold, the log is compacted into one folder.
MAX_LOG_FOLDERS = 32
LAST_EVENT = "last_event_id"


@dataclass
class LoadResult:
    """Metrics for a single run. On failure, ``error`` is set and all counts are 0."""

    run_id: str
    source: str
    documents: int = 0
    invalid_documents: int = 0
    records_processed: int = 0
    records_failed: int = 0
    accounts_added: int = 0
    amount_loaded: Decimal = Decimal(0)
    rejects_path: str | None = None
    error: str | None = None


class LoadFailed(WarehouseError):
    """Raised after a run is logged as failed. ``result`` identifies the run and its error."""

    def __init__(self, result: LoadResult):
        super().__init__(f"loading {result.source} failed: {result.error}")
        self.result = result


def create_missing_tables(snapshot: Snapshot) -> list[str]:
    """Create the warehouse tables that don't exist yet, and return their names."""
    missing_tables = [
        name for name in schemas.WAREHOUSE_TABLES if not snapshot.has(name)
    ]
    for name in missing_tables:
        snapshot.create(name, schemas.WAREHOUSE_TABLES[name])
    return missing_tables


class Run:
    """A single load attempt, logged as started on construction.

    Data is written through ``change`` and committed atomically with the 'completed' event, keeping
    the log and tables consistent. As a context manager, the run completes or fails automatically.

    A run ``within`` a caller's transaction commits only failure events, which lets the caller
    commit several runs atomically.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        load_key: str | None = None,
        within: Snapshot | None = None,
    ):
        self.warehouse = warehouse
        self.load_key = load_key
        self.started_at = utc_now()
        self.result = LoadResult(str(uuid.uuid4()), source)
        self.change = within or warehouse.snapshot()
        self._within = within
        create_missing_tables(self.change)
        self._log(self.change, STARTED)

    def __enter__(self) -> Run:
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if error is None:
            self.complete()
        elif isinstance(error, Exception):
            self.fail(error)

    def complete(self) -> None:
        """Log completion and commit the run's writes, unless the caller owns the transaction."""
        try:
            self._log(self.change, COMPLETED)
        except Exception as error:
            self.fail(error)

    def fail(self, error: Exception) -> NoReturn:
        """Log the error, discard the run's uncommitted writes, and raise ``LoadFailed``."""
        message = f"{type(error).__name__}: {error}"
        self.result = LoadResult(self.result.run_id, self.result.source, error=message)
        fresh_snapshot = self.warehouse.snapshot()
        create_missing_tables(fresh_snapshot)
        self._log(fresh_snapshot, FAILED)
        raise LoadFailed(self.result) from error

    def _log(self, snapshot: Snapshot, status: str) -> None:
        snapshot.marks[LAST_EVENT] = (
            snapshot.marks.get(LAST_EVENT, snapshot.version) + 1
        )
        event = asdict(self.result) | {
            "event_id": snapshot.marks[LAST_EVENT],
            "source_system": self.result.source,
            "status": status,
            "event_at": utc_now().isoformat(),
            "error_message": self.result.error,
            "load_key": self.load_key,
        }
        schema = schemas.WAREHOUSE_TABLES["load_runs"]
        row = [event[name] for name in schema]
        event_df = literal_table(snapshot.spark, schema, [row])
        if len(snapshot.parts("load_runs")) < MAX_LOG_FOLDERS:
            snapshot.append("load_runs", event_df)
        else:
            snapshot.replace(
                "load_runs",
                snapshot.table("load_runs").union(event_df).hint("rebalance"),
            )
        if snapshot is not self._within:
            snapshot.commit()
        logger.info("run %s of %s %s", self.result.run_id, self.result.source, status)


def find_completed_result(
    warehouse: Warehouse, source: str, load_key: str | None
) -> LoadResult | None:
    """Return the logged result of a completed run with this source and load key, if any."""
    snapshot = warehouse.snapshot()
    if load_key is None or not snapshot.has("load_runs"):
        return None
    is_same_load = (F.col("source_system") == source) & (F.col("load_key") == load_key)
    event = (
        snapshot.table("load_runs")
        .where(is_same_load & (F.col("status") == COMPLETED))
        .first()
    )
    if event is None:
        return None
    counts = {name: event[name] for name in schemas.LOAD_COUNTS}
    return LoadResult(event["run_id"], event["source_system"], **counts)
