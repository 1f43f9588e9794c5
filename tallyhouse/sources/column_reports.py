"""Column reports: one column per period, and a tree of sections and account rows.

    {data: {Header:  {Currency?},
            Columns: {Column: [{ColType, ColTitle, MetaData?: [{Name, Value}]}]},
            Rows:    {Row: Node or [Node]}}}
    Node = {type?, group?, ColData?: [{value?}], Rows?: {Row: Node or [Node]}}

Inside a valid envelope, a list, object or name with the wrong JSON type is treated as missing.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import built_once, with_columns_once
from tallyhouse.functions import money
from tallyhouse.functions.nested import (
    JSON_STRING,
    Reader,
    field,
    flatten_tree,
    has_value,
)
from tallyhouse.functions.oversized import DocumentShape
from tallyhouse.functions.text import strip
from tallyhouse.sources import documents as export_files

SOURCE_SYSTEM = "quickbooks"

# Substrings of a section's group that set its descendants' account type, matched in this order.
SECTION_MARKERS = {
    "revenue": ("Income", "Revenue"),
    "cogs": ("Cost of Goods Sold", "COGS"),
    "expense": ("Expenses",),
}

COLUMN = """struct<
    ColType: string, ColTitle: string, MetaData: array<struct<Name: string, Value: string>>>"""
ROW = f"""struct<
    type: string, group: {JSON_STRING}, ColData: array<struct<value: {JSON_STRING}>>,
    Rows: struct<Row: variant>>"""
NODE = {
    "path": "array<int>",
    "is_data": "boolean",
    "account_name": "string",
    "account_type": "string",
    "parent_account": "string",
    "cells": "array<string>",
}

SHAPE = DocumentShape(
    lists=frozenset({"Row"}),
    verbatim=frozenset({"Currency", "ColTitle", "Value"}),
    others=frozenset(
        {"data", "Header", "Columns", "Column", "ColType", "MetaData", "Name", "Rows"}
        | {"type", "group", "ColData", "value"}
    ),
)


def _envelope_error(_: Reader, document: Column) -> Column:
    return (
        F.when(~has_value(document, "data.Header"), "missing_header")
        .when(~has_value(document, "data.Columns"), "missing_columns")
        .when(~has_value(document, "data.Rows"), "missing_rows")
    )


PARSER = export_files.DocumentParser(SHAPE, _envelope_error)


def parse(documents: DataFrame) -> DataFrame:
    """Parse the documents and add their validation ``status``."""
    return PARSER.parse(documents)


def section_account_type(group: Column) -> Column:
    """Map a section's group to an account type, or null if none matches. Case-sensitive."""
    return F.coalesce(
        *[
            F.when(group.contains(marker), account_type)
            for account_type, markers in SECTION_MARKERS.items()
            for marker in markers
        ]
    )


@built_once
def _money_columns(reader: Reader) -> Column:
    """Return the Money columns in order, each with its title and last value per metadata key."""

    def to_period(column: Column) -> Column:
        def get_last_value(name: str) -> Column:
            pairs = F.filter(column["MetaData"], lambda pair: pair["Name"] == name)
            return reader.text(F.try_element_at(pairs, F.lit(-1))["Value"])

        return F.struct(
            reader.text(column["ColTitle"]).alias("title"),
            get_last_value("StartDate").alias("start_date"),
            get_last_value("EndDate").alias("end_date"),
            get_last_value("ColKey").alias("col_key"),
        )

    columns = field(F.col("document"), "data.Columns.Column", f"array<{COLUMN}>")
    money_columns = F.filter(columns, lambda column: column["ColType"] == "Money")
    return F.coalesce(F.transform(money_columns, to_period), F.array())


def _valid_reports(documents: DataFrame) -> DataFrame:
    """Return the valid documents with their ``currency`` and their Money columns as ``periods``."""
    reports = parse(documents).where(F.col("status") == export_files.VALID)
    reader = Reader.of(reports)
    currency = reader.text(field(F.col("document"), "data.Header.Currency", "string"))
    return with_columns_once(
        reports,
        currency=F.coalesce(currency, F.lit("USD")),
        periods=_money_columns(reader),
    )


def periods(documents: DataFrame) -> DataFrame:
    """Return one row per Money column of each valid report, including undated ones like totals."""
    return (
        _valid_reports(documents)
        .select("doc_id", F.posexplode("periods").alias("offset", "period"))
        .select("doc_id", (F.col("offset") + 1).alias("period_index"), "period.*")
    )


def _row_list(entry: Column) -> Column:
    """Normalize a ``Row`` entry, which is either a list of rows or a single row, to an array."""
    row_array = F.coalesce(
        entry.try_cast(f"array<{ROW}>"), F.array(entry.try_cast(ROW))
    )
    return F.when(entry.isNotNull(), row_array)


def _child_nodes(reader: Reader, parent: Column) -> Column:
    """Return a node's direct children with their inherited account type and parent account."""

    def to_node(row: Column, offset: Column) -> Column:
        is_data = row["type"] == "Data"
        section_type = F.when(
            row["type"] == "Section", section_account_type(reader.text(row["group"]))
        )
        name = strip(reader.text(F.get(row["ColData"], 0)["value"]))
        parent_name = F.when(parent["account_name"] != "", parent["account_name"])
        return F.struct(
            F.concat(parent["path"], F.array(offset + 1)).alias("path"),
            is_data.alias("is_data"),
            F.when(is_data, name).alias("account_name"),
            F.coalesce(section_type, parent["account_type"]).alias("account_type"),
            F.coalesce(parent_name, parent["parent_account"]).alias("parent_account"),
            reader.texts(row["ColData"]["value"]).alias("cells"),
            reader.entries(row["Rows"]["Row"], _row_list).alias("below"),
        )

    return F.transform(parent["below"], to_node)


@built_once
def _root_node(reader: Reader) -> Column:
    top_level_rows = field(F.col("document"), "data.Rows.Row", "variant")
    return F.struct(
        F.array().cast("array<int>").alias("path"),
        F.lit(None).cast("string").alias("account_name"),
        F.lit("other").alias("account_type"),
        F.lit(None).cast("string").alias("parent_account"),
        reader.entries(top_level_rows, _row_list).alias("below"),
    )


@built_once
def _flatten_nodes(reader: Reader) -> Column:
    get_children = partial(_child_nodes, reader)
    return flatten_tree(reader, get_children(F.col("top")), get_children, NODE)


def rows(documents: DataFrame) -> DataFrame:
    """Return one row per node of each valid report, or one null-padded row if it has no nodes.

    ``path`` holds the positions from the root, so it sorts in document order. ``cells`` holds the
    values after the name: the i-th cell maps to the i-th of ``periods``, ignoring other columns.
    """
    reports = _valid_reports(documents)
    reader = Reader.of(reports)
    nodes = with_columns_once(reports, top=_root_node(reader)).select(
        "doc_id",
        "sort_name",
        "currency",
        "periods",
        F.inline_outer(_flatten_nodes(reader)),
    )
    return nodes.withColumn("cells", F.slice("cells", 2, F.size("periods")))


def account_rows(documents: DataFrame) -> DataFrame:
    """Filter ``rows`` to named Data rows, including parent accounts, which have their own amounts."""
    return rows(documents).where(F.col("account_name") != "").drop("is_data")


def cell_text(cell: Column) -> Column:
    """Strip surrounding whitespace, thousands separators and dollar signs from a cell."""
    return strip(money.strip_currency_formatting(cell))


def carries_amount(text: Column) -> Column:
    """Check whether a ``cell_text`` value yields a record. Blanks, zeros and text like n/a don't."""
    return money.is_number(text) & ~money.is_zero(text)


def records(documents: DataFrame) -> DataFrame:
    """Return one raw record per account row and period with an amount, plus its load ``position``."""
    return PARSER.extract(documents, _extract_records)


def _extract_records(parsed: DataFrame) -> DataFrame:
    cells = account_rows(parsed).select(
        "*", F.posexplode_outer("cells").alias("offset", "cell")
    )
    period = F.get("periods", F.col("offset"))
    return (
        with_columns_once(cells, amount=cell_text(F.col("cell")))
        .where(carries_amount(F.col("amount")))
        .select(
            "doc_id",
            (F.col("offset") + 1).alias("period_index"),
            "account_name",
            "account_type",
            "parent_account",
            period["start_date"].alias("period_start"),
            period["end_date"].alias("period_end"),
            "amount",
            "currency",
            F.lit(SOURCE_SYSTEM).alias("source_system"),
            F.lit(None).cast("string").alias("source_account_id"),
            F.lit(None).cast("string").alias("source_record_id"),
            F.struct("sort_name", "doc_id", "path").alias("position"),
        )
    )
