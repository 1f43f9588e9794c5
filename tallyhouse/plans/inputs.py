"""Plan inputs: a dataset's category rules, documents and a scratch copy of its star schema."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.frames import repartition_if_small
from tallyhouse.operators.categories import CategoryRules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import read_table, table_path
from tallyhouse.sources.documents import write_export_folder
from tallyhouse.sources.exports import FORMATS
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse


def rules(spark: SparkSession, data_dir: str) -> CategoryRules:
    """Read the dataset's current category rules."""
    return CategoryRules.from_table(read_table(spark, data_dir, "category_rules"))


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, repartitioning if needed so that cleaning uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "raw_records"))


def documents(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source's archived documents, repartitioning if needed so parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, FORMATS[source].name))


def read_all_documents(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all archived documents, keyed by source."""
    return {source: documents(spark, data_dir, source) for source in FORMATS}


@contextmanager
def export_folders(
    spark: SparkSession, data_dir: str, *sources: str
) -> Iterator[dict[str, str]]:
    """Unpack archived documents to one scratch folder per source (default: all); yield the paths."""
    with Scratch(spark, "exports") as scratch:

        def unpack_source(source: str) -> tuple[str, str]:
            folder = scratch / source
            folder.make_folder()
            write_export_folder(
                read_table(spark, data_dir, FORMATS[source].name), folder.uri
            )
            return source, folder.path

        yield dict(
            run_concurrently(
                spark,
                *[partial(unpack_source, source) for source in sources or FORMATS]
            )
        )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch folder."""
    return Warehouse(spark, Scratch(spark, "warehouse").path)


def copy_star_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a scratch warehouse seeded with the given star schema tables (default: all)."""
    paths = {name: table_path(data_dir, name) for name in tables or schemas.STAR_TABLES}
    return create_empty_warehouse(spark).attach(paths)
