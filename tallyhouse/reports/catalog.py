"""Register the star schema and its reports as temporary views, and run SQL queries against them."""

import logging
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.frames import union_all
from tallyhouse.functions import money
from tallyhouse.operators.star import Star
from tallyhouse.reports import views
from tallyhouse.sources.revisions import ACCOUNT_REVISIONS_TABLE
from tallyhouse.sources.warehouse import POST_COMMIT_HOOKS, Snapshot

logger = logging.getLogger(__name__)


class ViewDefinition(NamedTuple):
    """A view's builder function, the amount column summed for its control total, and its sort order.

    A ``-`` prefix sorts a column descending. Spark eliminates the sort below a join or an aggregate.
    """

    define: Callable[[Star], DataFrame]
    control_column: str
    order: tuple[str, ...] = ()

    def rows(self, star: Star) -> DataFrame:
        sort_order = [
            F.desc(name[1:]) if name[0] == "-" else F.asc(name) for name in self.order
        ]
        return (
            self.define(star).orderBy(sort_order) if sort_order else self.define(star)
        )


VIEWS = {
    "v_monthly_summary": ViewDefinition(views.monthly_summary, "total_amount"),
    "v_category_performance": ViewDefinition(
        views.category_performance, "total_amount"
    ),
    "v_profit_loss": ViewDefinition(
        views.profit_loss, "net_profit", ("year", "quarter")
    ),
    "v_yoy_growth": ViewDefinition(
        views.yoy_growth, "absolute_growth", ("-current_year", "-absolute_growth")
    ),
    "v_top_accounts_yearly": ViewDefinition(
        views.accounts_ranked_yearly, "total_amount"
    ),
    "v_top_accounts_quarterly": ViewDefinition(
        views.accounts_ranked_quarterly, "total_amount"
    ),
    "v_trend_analysis": ViewDefinition(
        views.monthly_trend, "month_total", ("account_type", "year", "month")
    ),
    "v_ai_financial_data": ViewDefinition(
        views.wide_ledger, "amount", ("-period_start", "account_name", "fact_key")
    ),
}

OBSOLETE_VIEWS = ("v_top_accounts",)

# Lets SQL queries compute percentages with the same exact rounding as the views.
PERCENT_FUNCTION_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION percent_of(part {money.TOTAL}, whole {money.TOTAL})
RETURNS DOUBLE RETURN {money.percent_sql("part", "whole")}
"""


def register_views(star: Star) -> dict[str, DataFrame]:
    """Register the four star schema tables, the eight views and ``percent_of`` in the session.

    No data is read. For a warehouse-backed star schema, the views refresh after later commits in this
    session. To pick up commits from other sessions, use ``readers.attach``.
    """
    dfs_by_name = {
        "fact_financials": star.facts,
        "dim_account": star.accounts,
        "dim_date": star.dates,
        "dim_source": star.sources,
        **{name: view.rows(star) for name, view in VIEWS.items()},
    }
    spark = star.facts.sparkSession
    POST_COMMIT_HOOKS.pop(spark, None)
    spark.sql(PERCENT_FUNCTION_DDL)
    for name in OBSOLETE_VIEWS:
        spark.catalog.dropTempView(name)
    for name, df in dfs_by_name.items():
        df.createOrReplaceTempView(name)
    if star.state:
        _follow(star.state)
    return dfs_by_name


def star_fingerprint(snapshot: Snapshot) -> list[tuple]:
    """Return a fingerprint that changes whenever the warehouse's star schema data changes."""
    return [
        snapshot.contents(name)
        for name in (*schemas.STAR_TABLES, ACCOUNT_REVISIONS_TABLE)
    ]


def _follow(snapshot: Snapshot) -> None:
    """Register a hook to refresh the views when this session next commits a change to their tables."""
    warehouse_uri = snapshot.root.uri
    registered_fingerprint = star_fingerprint(snapshot)

    def refresh_views(new_snapshot: Snapshot) -> None:
        if (
            new_snapshot.root.uri == warehouse_uri
            and star_fingerprint(new_snapshot) != registered_fingerprint
        ):
            try:
                register_views(Star.of(new_snapshot))
            except PySparkException:
                # The job has already committed. Failing now could cause a retry and a duplicate load.
                logger.exception(
                    "SQL still shows an earlier state of %s", warehouse_uri
                )

    POST_COMMIT_HOOKS[snapshot.spark] = refresh_views


def recreate_views(star: Star) -> DataFrame:
    """Register the views and return their ``control_totals``."""
    register_views(star)
    return control_totals(star.facts.sparkSession)


def control_totals(spark: SparkSession) -> DataFrame:
    """Return each view's row count and control total, read through the session catalog."""
    return union_all(
        spark.table(name).agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            money.zero_if_null(money.total(view.control_column)).alias("control_total"),
        )
        for name, view in VIEWS.items()
    )


def query(
    star: Star, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL with ``:name`` parameters against the registered views. Errors propagate to the caller."""
    register_views(star)
    return star.facts.sparkSession.sql(sql, args=dict(parameters or {}))
