"""Every catalogue query with reference SQL returns exactly the reference rows."""

from __future__ import annotations

import os

import pytest

from starledger.plans import catalog
from starledger.plans.reference_sql import available, reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

# Approximate queries are checked with tolerances in test_reports.py.
APPROXIMATE = {"approx_distinct_accounts_per_day", "approx_amount_quantiles_by_type"}
FOLDERS = os.environ.get("REFERENCE_FOLDERS", "sf0.001,odd").split(",")
QUERY_FUNCTIONS = {
    "digits_only": catalog.digits_only_query,
    "surrogate_key": catalog.surrogate_key_query,
    "date_key": catalog.date_key_query,
    "date_parts": catalog.date_parts_query,
}


def query_function(name):
    return QUERY_FUNCTIONS.get(name) or getattr(catalog, name)


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", [n for n in available() if n not in APPROXIMATE])
def test_matches_reference(spark, name, folder_name):
    from tests.conftest import data_dir

    folder = str(data_dir() / folder_name)
    got = rows_of_spark(query_function(name)(spark, folder))
    want = rows_of_duck(duck(folder), reference_sql(name))
    assert got == want, diff(got, want)
