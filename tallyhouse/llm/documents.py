"""Column helpers for document DataFrames, which may have arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe, may_match

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["doc_id", "fingerprint"]


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def row_key(*extra_cols: str) -> list[Column]:
    """Return the ``ROW_KEY`` columns. Rows with equal id, text and ``extra_cols`` share a key."""
    hash_inputs = [
        expr
        for name in extra_cols
        for expr in (quoted_col(name), quoted_col(name).isNull())
    ]
    return [doc_id(), F.xxhash64(text(), *hash_inputs).alias("fingerprint")]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(docs: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except ``excluded``, ignoring case. Pass the names in lowercase."""
    return [quoted_col(name) for name in docs.columns if name.lower() not in excluded]


def join_results(docs: DataFrame, results: DataFrame, *extra_cols: str) -> DataFrame:
    """Left-join documents, as a ``row`` struct, to materialized results on ``row_key(*extra_cols)``.

    The struct prevents name collisions between the caller's columns and the result columns.
    Documents that cannot match bypass the join, so their texts are not shuffled.
    """
    keyed = docs.select(*row_key(*extra_cols), F.struct("*").alias("row"))
    is_candidate = may_match(keyed, results, ROW_KEY)
    joined = join_null_safe(keyed.where(is_candidate), results, ROW_KEY, "left")
    return joined.unionByName(keyed.where(~is_candidate), allowMissingColumns=True)
