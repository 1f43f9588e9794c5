"""Period statements: a list of periods, each with sections of nested line items.

    {data: [{rootfi_id?, period_start, period_end, currency_id?,
             revenue?: [Section], cost_of_goods_sold?: [Section], operating_expenses?: [Section]}]}
    Section = {name?, value?, line_items?: [Item]}
    Item    = {name?, value?, account_id?, line_items?: [Item]}

Inside a valid envelope, a list, object or name with the wrong JSON type is treated as missing.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import built_once
from tallyhouse.functions import money
from tallyhouse.functions.nested import JSON_STRING, Reader, flatten_tree
from tallyhouse.functions.oversized import DocumentShape
from tallyhouse.functions.text import is_blank, strip
from tallyhouse.sources import documents as export_files

SOURCE_SYSTEM = "rootfi"

# The section lists to load, mapped to their account types. Other lists are ignored.
SECTION_LISTS = {
    "revenue": "revenue",
    "cost_of_goods_sold": "cogs",
    "operating_expenses": "expense",
}

ITEMS = f"""array<struct<
    name: {JSON_STRING}, value: string, account_id: string, line_items: variant>>"""
PERIOD_TEXTS = ("rootfi_id", "period_start", "period_end", "currency_id")
PERIODS = f"""array<struct<
    {", ".join(f"{name}: string" for name in PERIOD_TEXTS)},
    {", ".join(f"{name}: variant" for name in SECTION_LISTS)}>>"""
NODE = {
    "path": "array<int>",
    "account_type": "string",
    "is_present": "boolean",
    "is_named": "boolean",
    "name": "string",
    "parent_name": "string",
    "value": "string",
    "source_account_id": "string",
}

SHAPE = DocumentShape(
    lists=frozenset({"data", *SECTION_LISTS, "line_items"}),
    verbatim=frozenset({*PERIOD_TEXTS, "value", "account_id"}),
    others=frozenset({"name"}),
)


def _envelope_error(reader: Reader, document: Column) -> Column:
    # Read as variant so that a key with a JSON null value still counts as present.
    bounds_schema = "struct<period_start: variant, period_end: variant>"
    bounds = reader.list_field(document, "data", f"array<{bounds_schema}>")
    first = F.get(bounds, 0)
    return (
        F.when(bounds.isNull(), "data_not_list")
        .when(F.size(bounds) == 0, "empty_data")
        .when(
            first["period_start"].isNull() | first["period_end"].isNull(),
            "missing_period",
        )
    )


PARSER = export_files.DocumentParser(SHAPE, _envelope_error)


def parse(documents: DataFrame) -> DataFrame:
    """Parse the documents and add their validation ``status``."""
    return PARSER.parse(documents)


def periods(documents: DataFrame) -> DataFrame:
    """Return one row per period of each valid statement, with sections and items as ``nodes``."""
    parsed = parse(documents)
    exploded_periods = F.posexplode(_flatten_periods(Reader.of(parsed))).alias(
        "offset", "period"
    )
    return (
        parsed.where(F.col("status") == export_files.VALID)
        .select("doc_id", "sort_name", exploded_periods)
        .selectExpr(
            "doc_id",
            "sort_name",
            "offset + 1 AS period_index",
            "period.period_start",
            "period.period_end",
            "(period.period_start <> '' AND period.period_end <> '') IS TRUE AS is_dated",
            "coalesce(nullif(period.currency_id, ''), 'USD') AS currency",
            "coalesce(period.rootfi_id, '') AS source_record_id",
            "period.nodes",
        )
    )


def _item_list(reader: Reader, value: Column) -> Column:
    return reader.entries(value, lambda chunk: chunk.try_cast(ITEMS))


def _build_node(
    reader: Reader,
    item: Column,
    path: Column,
    kind: Column,
    parent: Column,
    is_named: Column,
) -> Column:
    return F.struct(
        path.alias("path"),
        kind.alias("account_type"),
        item.isNotNull().alias("is_present"),
        is_named.alias("is_named"),
        reader.text(item["name"]).alias("name"),
        parent.alias("parent_name"),
        reader.text(item["value"]).alias("value"),
        reader.text(item["account_id"]).alias("source_account_id"),
        _item_list(reader, item["line_items"]).alias("below"),
    )


def _section_nodes(reader: Reader, listed: Column) -> Column:
    def to_node(section: Column, offset: Column) -> Column:
        null_parent = F.lit(None).cast("string")
        return _build_node(
            reader,
            section,
            F.array(offset + 1),
            listed["kind"],
            null_parent,
            F.lit(True),
        )

    return F.transform(F.coalesce(listed["sections"], F.array()), to_node)


def _item_nodes(reader: Reader, parent: Column) -> Column:
    def to_node(item: Column, offset: Column) -> Column:
        path = F.concat(parent["path"], F.array(offset + 1))
        is_named = parent["is_named"] & ~is_blank(reader.text(item["name"]))
        return _build_node(
            reader, item, path, parent["account_type"], parent["name"], is_named
        )

    return F.transform(parent["below"], to_node)


@built_once
def _flatten_periods(reader: Reader) -> Column:
    def flatten_period(period: Column) -> Column:
        section_lists = [
            F.struct(
                F.lit(kind).alias("kind"),
                _item_list(reader, period[name]).alias("sections"),
            )
            for name, kind in SECTION_LISTS.items()
        ]
        sections = F.flatten(
            F.transform(F.array(*section_lists), partial(_section_nodes, reader))
        )
        nodes = flatten_tree(reader, sections, partial(_item_nodes, reader), NODE)
        text_fields = [reader.text(period[name]).alias(name) for name in PERIOD_TEXTS]
        return F.struct(*text_fields, nodes.alias("nodes"))

    return F.transform(
        reader.list_field(F.col("document"), "data", PERIODS), flatten_period
    )


def items(documents: DataFrame) -> DataFrame:
    """Return one row per section and item of each period, or one null-padded row if it has none.

    ``path`` holds the positions from the section down. ``is_leaf`` marks items with no children.
    ``is_named`` is false for an unnamed item and all of its descendants.
    """
    is_leaf = F.col("is_present") & (F.size("path") > 1) & ~F.col("has_children")
    return (
        periods(documents)
        .select("*", F.inline_outer("nodes"))
        .withColumn("is_leaf", is_leaf)
        .drop("has_children", "nodes")
    )


def has_amount(value: Column) -> Column:
    """Check whether a leaf's value yields a record. Unparseable values do, to be rejected later."""
    return value.isNotNull() & ~money.is_zero(strip(value))


def records(documents: DataFrame) -> DataFrame:
    """Return one raw record per named leaf of a dated period, plus its load ``position``.

    Non-leaf items hold subtotals of their leaves and are skipped to avoid double counting.
    """
    return PARSER.extract(documents, _extract_records)


def _extract_records(parsed: DataFrame) -> DataFrame:
    is_loadable = F.col("is_leaf") & F.col("is_dated") & F.col("is_named")
    parent_is_item = F.size("path") > 2
    parent = F.when(parent_is_item, strip("parent_name")).otherwise(
        F.col("parent_name")
    )
    path = F.concat(F.array("period_index"), "path")
    return (
        items(parsed)
        .where(is_loadable & has_amount(F.col("value")))
        .select(
            "doc_id",
            "period_index",
            strip("name").alias("account_name"),
            "account_type",
            parent.alias("parent_account"),
            "period_start",
            "period_end",
            F.col("value").alias("amount"),
            "currency",
            F.lit(SOURCE_SYSTEM).alias("source_system"),
            "source_account_id",
            "source_record_id",
            F.struct("sort_name", "doc_id", path.alias("path")).alias("position"),
        )
    )
