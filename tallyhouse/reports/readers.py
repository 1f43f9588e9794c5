"""Sessions for querying warehouse tables by name while another session or process writes."""

from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tallyhouse.operators.star import Star
from tallyhouse.reports import catalog
from tallyhouse.sources.warehouse import Warehouse


def attach(spark: SparkSession, warehouse_path: str) -> SparkSession:
    """Wrap the session so that the star schema's tables and views refresh automatically.

    Run queries through the returned session. Attaching writes nothing and needs no coordination
    with the writer. Raises ``WarehouseError`` if the warehouse has no star schema yet.
    """
    return _AutoRefreshSession(spark, warehouse_path)


class _AutoRefreshSession(SparkSession):
    """A session that checks the latest warehouse manifest before resolving table names.

    Each check costs one directory listing and one small file read. Views are re-registered only
    after a write to the star schema. All tables in a query resolve to the same committed snapshot,
    and the resulting DataFrame stays pinned to it.
    """

    def __init__(self, spark: SparkSession, warehouse_path: str):
        super().__init__(spark.sparkContext, spark._jsparkSession)
        base_session = SparkSession(spark.sparkContext, spark._jsparkSession)
        self._warehouse = Warehouse(base_session, warehouse_path)
        self._shown: list[tuple] | None = None
        self._resolving = Lock()
        self._catch_up()

    def sql(self, *args: Any, **kwargs: Any) -> DataFrame:
        with self._resolving:
            self._catch_up()
            return self._warehouse.spark.sql(*args, **kwargs)

    def table(self, tableName: str) -> DataFrame:
        with self._resolving:
            self._catch_up()
            return self._warehouse.spark.table(tableName)

    @property
    def read(self) -> DataFrameReader:
        with self._resolving:
            self._catch_up()
            return self._warehouse.spark.read

    def newSession(self) -> SparkSession:
        return attach(self._warehouse.spark.newSession(), self._warehouse.root.path)

    def _catch_up(self) -> None:
        snapshot = self._warehouse.snapshot()
        if (fingerprint := catalog.star_fingerprint(snapshot)) != self._shown:
            catalog.register_views(Star.of(snapshot))
            self._shown = fingerprint
