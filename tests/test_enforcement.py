"""Core tables split into rows that meet every constraint and quarantined ones."""

import os

import pytest

from memberstar.jobs import checks, checks_sql
from memberstar.plans.enforcement import quarantine_reasons
from memberstar.sources.tables import CORE_TABLES, read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantined_rows(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(checks.enforce_core_schema(spark, data_dir), checks_sql.QUARANTINED_ROWS_SQL, data_dir)


def test_kept_rows_pass_again_and_none_is_lost(spark, data_root):
    given = {t: read_table(spark, os.path.join(data_root, "odd"), t) for t in CORE_TABLES}
    marked = quarantine_reasons(given)
    for name, rows in marked.items():
        assert rows.drop("reason").exceptAll(given[name]).isEmpty() and rows.count() == given[name].count()
    kept = {name: rows.filter("reason IS NULL").drop("reason") for name, rows in marked.items()}
    assert all(rows.filter("reason IS NOT NULL").isEmpty() for rows in quarantine_reasons(kept).values())
