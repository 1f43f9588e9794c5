"""Parse JSON documents of any depth and size as VARIANT values.

Parsed rows have a ``document`` column. If any document in a table exceeded Spark's limits and had
to be split, its rows also have ``fragments`` and ``long_texts``, which ``Reader`` uses to resolve
references.
"""

import secrets
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.frames import built_once, with_columns_once
from tallyhouse.functions import oversized

# Serialize this module with the UDF so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(oversized)

# Random token that won't collide with input. Marks a document's end and its extracted values.
PLACEHOLDER_MARKER = f"mark_{secrets.token_hex(12)}"

SPLIT_DOCUMENT_SCHEMA = (
    "document string, fragments array<string>, long_texts map<string,string>"
)

# Patterns for any JSON number, and for numbers that round-trip through Spark unchanged.
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
PLAIN_NUMBER_PATTERN = r"-?[1-9][0-9]{0,17}+(?:\.[0-9]{1,18}+(?<!0))?+[^0-9.eE]"

# Input can only hit a Spark parser limit if it reaches one of these thresholds: size in bytes (the
# key length limit), number of opening brackets or number of consecutive digits.
SAFE_BYTES = 50_000
SAFE_BRACKETS = 990
SAFE_DIGITS = 330
# The precheck covers all limits but two: 20 million characters per string, and 128 MiB per VARIANT,
# which is at most five times the size of its JSON. Input up to this size cannot hit either.
MAX_PRECHECK_BYTES = 16 << 20

# Only a JSON string casts from VARIANT to binary, whereas any value casts to string. Reading a
# field with this type and passing it through ``Reader.text`` therefore gives null for other values.
JSON_STRING = "binary"

# Nearly all nodes in a chart of accounts are within this many levels of the root.
TOP_LEVELS = 4

Step = Callable[[Column], Column]


def parse(df: DataFrame, shape: oversized.DocumentShape) -> DataFrame:
    """Parse each ``body`` once, in the JVM, into a ``document`` column.

    ``document`` is null if parsing fails. ``is_oversized`` flags failures that may be due to size
    limits rather than malformed JSON; those rows need ``parse_oversized``.
    """
    parsed_df = with_columns_once(df, document=_parse_body(shape))
    return parsed_df.withColumn(
        "is_oversized", F.isnull("document") & _may_exceed_parser_limits()
    )


def count_oversized(df: DataFrame, shape: oversized.DocumentShape) -> int:
    """Count the rows that need ``parse_oversized``. Typical bodies only need a cheap precheck."""
    return df.where(_exceeds_parser_limits(shape)).count()


def parse_oversized(
    df: DataFrame, text: str, shape: oversized.DocumentShape
) -> DataFrame:
    """Reparse rows from ``parse`` after splitting the JSON in column ``text`` with a Python UDF.

    Adds ``fragments`` and ``long_texts``. Rebalancing gives each very large document its own task.
    """
    rebalanced_df = df.drop("document").hint("rebalance")
    split_df = with_columns_once(
        rebalanced_df, pieces=_split_oversized_json(text, shape)
    )
    return with_columns_once(split_df, **_parse_split_columns()).drop("pieces")


def _parse_document(text: Column) -> Column:
    """Parse text for use with ``is_complete``, ``field`` and ``has_value``.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with an end marker that is only reached if no content remains.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{PLACEHOLDER_MARKER}"]'))
    )


@built_once
def _parse_body(shape: oversized.DocumentShape) -> Column:
    """Parse ``body``, first quoting verbatim numbers that Spark would round or reformat."""
    key_pattern = rf'"(?:{"|".join(sorted(shape.verbatim))})"[ \t\r\n]*+:[ \t\r\n]*+'
    return _parse_document(
        F.regexp_replace(
            "body",
            f"({key_pattern})(?!{PLAIN_NUMBER_PATTERN})({JSON_NUMBER_PATTERN})",
            '$1"$2"',
        )
    )


@built_once
def _exceeds_parser_limits(shape: oversized.DocumentShape) -> Column:
    """Flag oversized bodies. The precheck skips tokens, which is much cheaper than a full parse."""
    array_length = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]")))
    needs_full_parse = (
        F.octet_length("body") > MAX_PRECHECK_BYTES
    ) | array_length.isNull()
    return F.when(
        needs_full_parse, _may_exceed_parser_limits() & _parse_body(shape).isNull()
    )


@built_once
def _may_exceed_parser_limits() -> Column:
    size = F.octet_length("body")
    bracket_count = size - F.octet_length(
        F.replace(F.replace("body", F.lit("{")), F.lit("["))
    )
    has_long_number = F.col("body").rlike(f"[0-9]{{{SAFE_DIGITS}}}")
    is_large = (size >= SAFE_BYTES) | (bracket_count >= SAFE_BRACKETS) | has_long_number
    is_truncated = F.col("body").startswith("{") & ~F.btrim(
        "body", F.lit(" \t\r\n")
    ).endswith("}")
    return F.isnotnull("body") & ~is_truncated & is_large


@built_once
def _split_oversized_json(text: str, shape: oversized.DocumentShape) -> Column:
    split_json = partial(oversized.cut_up, shape=shape, mark=PLACEHOLDER_MARKER)
    arrow_type = to_arrow_type(StructType.fromDDL(SPLIT_DOCUMENT_SCHEMA))

    @F.arrow_udf(SPLIT_DOCUMENT_SCHEMA)
    def split_json_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [split_json(body.as_py().decode(errors="replace")) for body in bodies],
            arrow_type,
        )

    return split_json_udf(F.col(text).cast("binary"))


@built_once
def _parse_split_columns() -> dict[str, Column]:
    return {
        "document": _parse_document(F.col("pieces.document")),
        "fragments": F.transform("pieces.fragments", lambda text: F.parse_json(text)),
        "long_texts": F.col("pieces.long_texts"),
    }


def is_complete(document: Column) -> Column:
    """Check whether the parsed text was exactly one JSON value."""
    has_end_marker = F.try_variant_get(document, "$[1]", "string").eqNullSafe(
        PLACEHOLDER_MARKER
    )
    return has_end_marker & F.try_variant_get(document, "$[2]", "variant").isNull()


def field(document: Column, path: str, sql_type: str) -> Column:
    """Return the value at a dotted path, or null if it is missing or has an incompatible type."""
    return F.try_variant_get(document, f"$[0].{path}", sql_type)


def has_value(document: Column, path: str) -> Column:
    """Check whether the path has a non-null value, without copying objects or arrays."""
    is_object = field(document, path, "struct<_: boolean>").isNotNull()
    is_array = field(document, path, "array<boolean>").isNotNull()
    return is_object | is_array | field(document, path, "string").isNotNull()


class Reader(NamedTuple):
    """Reads arrays and strings, skipping costly reference lookups if no document was split."""

    follows_references: bool

    @classmethod
    def of(cls, parsed_df: DataFrame) -> "Reader":
        return cls("fragments" in parsed_df.columns)

    def entries(self, value: Column, read: Step) -> Column:
        """Convert a value to an array with ``read``, resolving any fragment reference."""
        return self._or_moved(read(value), value, "$", read)

    def list_field(self, document: Column, path: str, list_type: str) -> Column:
        """Read an array like ``field``, resolving any fragment reference."""
        inline_array = field(document, path, list_type)
        return self._or_moved(
            inline_array, document, f"$[0].{path}", lambda v: v.try_cast(list_type)
        )

    def text(self, value: Column) -> Column:
        """Return the full text of a string or ``JSON_STRING`` value, resolving any placeholder."""
        text = value.cast("string")
        if not self.follows_references:
            return text
        return F.coalesce(F.try_element_at("long_texts", text), text)

    def texts(self, values: Column) -> Column:
        """Apply ``text`` to each element of an array."""
        if not self.follows_references:
            return values.cast("array<string>")
        return F.transform(values, self.text)

    def pieces(self) -> Column:
        """Return the row's fragment count, plus one for the root document."""
        if not self.follows_references:
            return F.lit(1)
        return F.greatest(F.size("fragments"), F.lit(0)) + 1

    def _or_moved(
        self, inline_array: Column, value: Column, path: str, read: Step
    ) -> Column:
        if not self.follows_references:
            return inline_array
        start = F.try_variant_get(value, f"{path}.{PLACEHOLDER_MARKER}.first", "int")
        count = F.try_variant_get(value, f"{path}.{PLACEHOLDER_MARKER}.count", "int")
        resolved_array = F.flatten(
            F.transform(F.slice("fragments", start, count), read)
        )
        return F.coalesce(resolved_array, inline_array)


def flatten_tree(
    reader: Reader, roots: Column, get_children: Step, fields: schemas.Schema
) -> Column:
    """Flatten the trees starting at ``roots`` into an array of nodes in breadth-first order.

    Each node is a struct with the given ``fields`` and a ``below`` array of raw children.
    ``get_children`` converts that array to nodes and propagates inherited values. In the result,
    ``has_children`` replaces ``below``.

    The traversal is a single expression, so each document is read once with no shuffle.
    ``aggregate`` can't exit early and copies its accumulator on every iteration, so a short loop
    handles the top levels and only deeper nodes enter three nested loops. These skip their inner
    loops once no nodes remain. They allow 512 iterations for the document and for each of its
    ``fragments``, more than the JSON parser's depth limit permits, so every node is visited.
    """

    def to_output_node(node: Column) -> Column:
        has_children = (
            (F.size(node["below"]) > 0).eqNullSafe(True).alias("has_children")
        )
        return F.struct(*[node[name].alias(name) for name in fields], has_children)

    def init_state(level: Column) -> Column:
        visited = F.array().cast(
            f"array<struct<{schemas.to_ddl(fields)}, has_children boolean>>"
        )
        return F.struct(level.alias("level"), visited.alias("seen"))

    def visit_level(state: Column) -> Column:
        parents = F.filter(state["level"], lambda node: F.size(node["below"]) > 0)
        return F.struct(
            F.flatten(F.transform(parents, get_children)).alias("level"),
            F.concat(state["seen"], F.transform(state["level"], to_output_node)).alias(
                "seen"
            ),
        )

    def repeat(
        iterations: Column | int,
        step: Step,
        initial_state: Column,
        finish: Step | None = None,
    ) -> Column:
        def step_if_nonempty(state: Column, _: Column) -> Column:
            return F.when(F.size(state["level"]) > 0, step(state)).otherwise(state)

        return F.aggregate(
            F.array_repeat(F.lit(0), iterations),
            initial_state,
            step_if_nonempty,
            finish,
        )

    def append_deep_nodes(state: Column) -> Column:
        visit_64_levels = partial(repeat, 8, partial(repeat, 8, visit_level))
        deep_nodes = repeat(
            8 * reader.pieces(), visit_64_levels, init_state(state["level"])
        )["seen"]
        is_deep = F.size(state["level"]) > 0
        return F.when(is_deep, F.concat(state["seen"], deep_nodes)).otherwise(
            state["seen"]
        )

    return repeat(TOP_LEVELS, visit_level, init_state(roots), append_deep_nodes)
