"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return F.coalesce(F.ltrim(text, F.lit(WHITE_SPACE)) == "", F.lit(True))


def truncate_label(text: Column | str, width: int) -> Column:
    """Truncate a chart label to ``width`` characters, appending an ellipsis if it was longer."""
    truncated = F.concat(F.substring(text, 1, width), F.lit("..."))
    return F.coalesce(F.when(F.length(text) > width, truncated), text)


def title_case(text: Column | str) -> Column:
    """Capitalize each word. Unlike ``initcap``, this treats any non-letter as a word boundary."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)

    def capitalize(token: Column) -> Column:
        return F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )

    return F.array_join(F.transform(tokens, capitalize), "")


def normalize_text(text: Column | str, separator: str = "") -> Column:
    """Lowercase text, replace each non-alphanumeric sequence with ``separator`` and trim spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", separator))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or null for text shorter than three characters."""
    positions = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2))
    return F.array_distinct(
        F.transform(positions, lambda pos: F.substring(text, pos, 3))
    )
