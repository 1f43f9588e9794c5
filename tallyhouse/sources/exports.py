"""Registry of supported export formats, with format-agnostic validation and extraction."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.sources import column_reports, period_statements
from tallyhouse.sources.documents import DocumentParser


@dataclass(frozen=True)
class ExportFormat:
    """Defines how a source system's documents are validated and converted to raw records."""

    name: str
    parser: DocumentParser
    records: Callable[[DataFrame], DataFrame]


FORMATS = {
    column_reports.SOURCE_SYSTEM: ExportFormat(
        "column_reports", column_reports.PARSER, column_reports.records
    ),
    period_statements.SOURCE_SYSTEM: ExportFormat(
        "period_statements", period_statements.PARSER, period_statements.records
    ),
}


def get_export_format(source: str) -> ExportFormat:
    """Return a source system's export format, or raise ``ValueError`` if the source is unknown."""
    if source not in FORMATS:
        raise ValueError(f"unknown source {source!r}; choose from {', '.join(FORMATS)}")
    return FORMATS[source]


def validate_documents(documents_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return each document's status, plus its body if invalid, across the given source systems."""
    columns = ("doc_id", "file_name", "status", "invalid_body")
    return union_all(
        get_export_format(source)
        .parser.parse(df)
        .select(F.lit(source).alias("source_system"), *columns)
        for source, df in documents_by_source.items()
    )


def extract(documents_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Extract raw records from all valid documents across the given source systems."""
    return union_all(
        get_export_format(source).records(df)
        for source, df in documents_by_source.items()
    )
