"""Dataset helpers. A dataset is a directory that stores each input table as ``NAME.parquet``."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    schema = schemas.to_ddl(schemas.DATASET_TABLES[name])
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def literal_table(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Sequence[Any]] = ()
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literal rows.

    Unlike ``createDataFrame``, this starts no Python worker and gives the optimizer a known size.
    """
    structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    typed_structs = structs.cast(f"array<struct<{schemas.to_ddl(schema)}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_structs))
