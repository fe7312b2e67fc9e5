"""Smoke tests for estimates and models, which have no portable SQL equivalent."""

import pytest

from ringtally.catalog import all_queries
from ringtally.portable_sql import list_sql_files

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# These queries return a row for every date in their window, regardless of the input data.
CALENDAR_DEPENDENT_QUERIES = {"gated_mart_load"}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_result, empty_result = (
        QUERIES[name](spark, data_dir).toArrow()
        for data_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_result.num_rows > 0
    assert empty_result.num_rows == 0
    assert edge_case_result.schema.types == empty_result.schema.types
