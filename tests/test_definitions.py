"""Every deterministic query returns the same rows as its reference SQL."""

from importlib.resources import files

import pytest

from flowguard.plans.catalog import discover_queries
from tests.compare import assert_same_rows, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    n
    for n, query in QUERIES.items()
    if (files(query.__module__) / f"{n}.sql").is_file()
]
CASES = [
    (name, source) for name in QUERIES_WITH_SQL for source in ("sample", "odd", "empty")
]


@pytest.fixture(scope="module")
def results(run_ahead, spark, small_tables, odd_tables, empty_tables):
    folders = {"sample": small_tables, "odd": odd_tables, "empty": empty_tables}

    def run_query_and_reference(case):
        query, folder = QUERIES[case[0]], folders[case[1]]
        return query(spark, folder).toArrow(), run_reference_sql(query, folder)

    return run_ahead("case", run_query_and_reference)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, case):
    actual, expected = results[case].result()
    assert_same_rows(actual, expected)
    if case[1] == "odd":
        assert expected.num_rows, "the odd tables give this query nothing to find"
