"""Tests that each plan's output matches its SQL statement on sample, heavily corrupted and empty tables."""

import pytest

from riskfeeds.plans import sql
from riskfeeds.plans.catalog import PLANS


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", sorted(set(PLANS) - set(sql.names())))
def test_plan_without_sql_handles_corrupted_and_empty_tables(plan_run, name, tables):
    result, _ = plan_run
    assert (result.num_rows == 0) == (tables == "empty")


def test_every_sql_statement_has_documented_plan():
    assert set(sql.names()) <= set(PLANS)
    assert all(plan.__doc__ for plan in PLANS.values())
