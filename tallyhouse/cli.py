"""Load accounting exports into a warehouse and report on it."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import audit, closing, deltas, lifecycle, loading
from tallyhouse.operators.categories import DEFAULT_RULES, CategoryRules
from tallyhouse.operators.runs import get_latest_run_states
from tallyhouse.plans.index import all_plans
from tallyhouse.reports import catalog, questions
from tallyhouse.session import build_session
from tallyhouse.sources.dataset import literal_table
from tallyhouse.sources.exports import FORMATS
from tallyhouse.sources.warehouse import Warehouse, WarehouseError

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame]


def _load_category_rules(spark: SparkSession, options: Options) -> CategoryRules:
    if options.rules is None:
        return DEFAULT_RULES
    return CategoryRules.from_table(spark.read.parquet(options.rules))


def _get_source_folders(options: Options) -> dict[str, str]:
    given = {
        source: getattr(options, export.name) for source, export in FORMATS.items()
    }
    folders = {source: folder for source, folder in given.items() if folder}
    if not folders:
        raise ValueError("name at least one folder of exports")
    return folders


def init(spark: SparkSession, options: Options) -> DataFrame:
    """create the tables that the warehouse lacks"""
    return lifecycle.initialize(Warehouse(spark, options.warehouse))


def start(spark: SparkSession, options: Options) -> DataFrame:
    """create the warehouse, load all exports and report quarterly profit"""
    warehouse = Warehouse(spark, options.warehouse)
    return lifecycle.first_start(
        warehouse, _get_source_folders(options), _load_category_rules(spark, options)
    )


def load(spark: SparkSession, options: Options) -> DataFrame:
    """load the exports of one source or of all"""
    warehouse = Warehouse(spark, options.warehouse)
    rules = _load_category_rules(spark, options)
    results = loading.load_sources(
        warehouse, _get_source_folders(options), options.source, rules, options.key
    )
    loading.raise_failures(results)
    return audit.run_totals(warehouse, results)


def load_records(spark: SparkSession, options: Options) -> DataFrame:
    """load a Parquet table of raw records"""
    warehouse = Warehouse(spark, options.warehouse)
    records = spark.read.parquet(options.records)
    rules = _load_category_rules(spark, options)
    result = loading.load_records(
        warehouse, records, options.source, rules, options.key
    )
    return audit.run_totals(warehouse, [result])


def merge_records(spark: SparkSession, options: Options) -> DataFrame:
    """merge a Parquet table of raw records, updating the entries that it restates"""
    warehouse = Warehouse(spark, options.warehouse)
    records = spark.read.parquet(options.records)
    decisions = deltas.merge_records(
        warehouse, records, options.source, _load_category_rules(spark, options)
    )
    return decisions.groupBy("action").count()


def refresh(spark: SparkSession, options: Options) -> DataFrame:
    """empty the warehouse and load all exports again"""
    warehouse = Warehouse(spark, options.warehouse)
    rules = _load_category_rules(spark, options)
    results = lifecycle.full_refresh(
        warehouse, _get_source_folders(options), rules, confirmed=options.yes
    )
    return audit.run_totals(warehouse, results)


def runs(spark: SparkSession, options: Options) -> DataFrame:
    """show the state of every load, newest first"""
    states = get_latest_run_states(
        Warehouse(spark, options.warehouse).table("load_runs")
    )
    return states.orderBy("started_at", ascending=False)


def views(spark: SparkSession, options: Options) -> DataFrame:
    """define the reporting views and check that each one answers"""
    return catalog.recreate_views(
        lifecycle.read_star_snapshot(Warehouse(spark, options.warehouse))
    )


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """run a query over the tables and views"""
    return catalog.query(
        lifecycle.read_star_snapshot(Warehouse(spark, options.warehouse)), options.query
    )


def ask(spark: SparkSession, options: Options) -> DataFrame:
    """answer a common finance question"""
    star = lifecycle.read_star_snapshot(Warehouse(spark, options.warehouse))
    asked = literal_table(
        spark, schemas.QUESTIONS, [(1, options.question, options.as_of)]
    )
    answer = questions.answer_questions(star, asked).drop("question_id")
    return answer.orderBy("measure", "position", "period")


def close(spark: SparkSession, options: Options) -> DataFrame:
    """write the closed ledger in dollars, and show how each correction moves quarterly profit"""
    warehouse = Warehouse(spark, options.warehouse)
    rates = spark.read.parquet(options.rates)
    return closing.close_books(
        warehouse, schemas.enforce_schema(rates, schemas.EXCHANGE_RATES)
    )


def plan(spark: SparkSession, options: Options) -> DataFrame:
    """run a ready-made plan on a data set"""
    return all_plans()[options.name](spark, options.data_dir)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. It puts the function to run in ``command``."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Command, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        added.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        added.add_argument(
            "--rows", type=int, default=50, help="rows to print otherwise"
        )
        for argument in arguments:
            added.add_argument(argument)
        return added

    folders = [f"--{export.name.replace('_', '-')}" for export in FORMATS.values()]
    add(init, "warehouse")
    add(start, "warehouse", "--rules", *folders)
    add(load, "warehouse", "--rules", "--key", *folders).add_argument(
        "--source", choices=[*FORMATS, loading.ALL_SOURCES], default=loading.ALL_SOURCES
    )
    add(load_records, "warehouse", "records", "--rules", "--key").add_argument(
        "--source", default=loading.CUSTOM_SOURCE
    )
    add(merge_records, "warehouse", "records", "--rules").add_argument(
        "--source", default=loading.CUSTOM_SOURCE
    )
    add(refresh, "warehouse", "--rules", *folders).add_argument(
        "--yes",
        action="store_true",
        help="confirm that all loaded data is to be dropped",
    )
    add(runs, "warehouse")
    add(views, "warehouse")
    add(sql, "warehouse", "query")
    add(ask, "warehouse", "question").add_argument(
        "--as-of", type=date.fromisoformat, default=date.today()
    )
    add(close, "warehouse", "rates")
    named_plan = add(plan)
    named_plan.add_argument(
        "name", choices=all_plans(), metavar="name", help="%(choices)s"
    )
    named_plan.add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 1 after printing the cause of a failure."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = options.command(build_session(), options)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=False)
    except (PySparkException, WarehouseError, OSError, ValueError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0
