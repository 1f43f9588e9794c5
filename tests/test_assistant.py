"""Tests for validating and repairing drafted SQL, using synthetic questions and invalid drafts."""

from datetime import date

import pytest

from tallyhouse.reports.assistant import Assistant, UnanswerableError
from tests import support
from tests.support import make_account, make_fact, values

AS_OF = date(2025, 3, 1)


@pytest.fixture(scope="module")
def star(spark):
    accounts = [
        make_account(1, "Sales", "revenue", "Revenue"),
        make_account(2, "Rent", category="Premises"),
        make_account(3, "Wages", category="People"),
    ]
    facts = [
        make_fact(2, "2023-01", 35),
        make_fact(1, "2024-01", 100),
        make_fact(2, "2024-02", 40),
        make_fact(1, "2024-05", 50),
        make_fact(3, "2024-05", 20),
        make_fact(1, "2025-01", 7),
    ]
    return support.make_star(spark, accounts, facts)


def make_stub_drafter(*drafts):
    """Return a stub that responds with ``drafts`` in order, and the list of recorded requests."""
    requests = []

    def drafter(request):
        requests.append(request)
        return drafts[len(requests) - 1]

    return drafter, requests


def test_repairs_sql_after_analysis_and_execution_errors(star):
    drafter, requests = make_stub_drafter(
        "SELECT proft FROM v_profit_loss",
        "SELECT int(raise_error(year_quarter)) AS n FROM v_profit_loss",
        "SELECT sum(net_profit) AS profit FROM v_profit_loss;",
    )
    answer = Assistant(star, AS_OF, drafter).answer("Profit so far?")
    assert (values(answer.rows), answer.repairs) == ([(62,)], 2)
    assert "v_profit_loss(year int" in requests[0].schema
    assert "proft" in requests[1].error
    assert "raise_error" in requests[2].failed_sql


def test_rejects_ddl_and_dml_and_raises_after_three_attempts(spark, star, tmp_path):
    drafter, requests = make_stub_drafter(
        "DROP VIEW v_profit_loss",
        f"WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/x' USING csv TABLE t",
        "SELECT 1); DROP VIEW v_profit_loss; SELECT (1",
    )
    with pytest.raises(UnanswerableError):
        Assistant(star, AS_OF, drafter).answer("Tidy up")
    assert len(requests) == 3
    assert spark.catalog.tableExists("v_profit_loss")
    assert not (tmp_path / "x").exists()
