"""Answer natural-language questions by generating, validating and running SQL, with repair on failure.

SQL generation is delegated to a ``SqlDrafter``, which usually calls a language model. Common
questions don't require one: see ``reports.questions``.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyhouse.operators.star import Star
from tallyhouse.reports import catalog
from tallyhouse.reports.phrasing import MAX_REPAIRS
from tallyhouse.sources.scratch import materialize


class DraftRequest(NamedTuple):
    """Input to a ``SqlDrafter``. Repair requests include the failed SQL and Spark's error message."""

    question: str
    as_of: date
    schema: str
    failed_sql: str | None = None
    error: str | None = None


class Answer(NamedTuple):
    """The result rows, the SQL that produced them, and the number of repair attempts."""

    rows: DataFrame
    sql: str
    repairs: int


class UnanswerableError(RuntimeError):
    """No working query was found for a question."""


SqlDrafter = Callable[[DraftRequest], str]


class Assistant:
    """Answers questions about a star schema, registering its tables and views in the session."""

    def __init__(self, star: Star, as_of: date, drafter: SqlDrafter):
        self.spark = star.facts.sparkSession
        self.as_of = as_of
        self.drafter = drafter
        self.schema = "\n".join(
            f"{name}({', '.join(' '.join(column) for column in df.dtypes)})"
            for name, df in catalog.register_views(star).items()
        )

    def answer(self, question: str) -> Answer:
        """Generate and run a query, asking the drafter to repair it up to ``MAX_REPAIRS`` times."""
        request = DraftRequest(question, self.as_of, self.schema)
        for repair_count in range(MAX_REPAIRS + 1):
            sql = self.drafter(request).strip().removesuffix(";")
            try:
                return Answer(
                    materialize(self._checked(sql), "answer"), sql, repair_count
                )
            except PySparkException as error:
                request = request._replace(failed_sql=sql, error=str(error))
        raise UnanswerableError(request.error)

    def _checked(self, sql: str) -> DataFrame:
        """Wrap the SQL in a subquery so that DDL and DML statements fail to parse."""
        return self.spark.sql(f"SELECT * FROM ({sql}\n)")
