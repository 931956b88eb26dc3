"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from lexloom.queries import (
    collecting,
    collecting_sql,
    crawl_log,
    crawl_log_sql,
    records,
    records_sql,
    relations,
    relations_sql,
    storing,
    storing_sql,
    streams,
    streams_sql,
)
from tests.made_up import generate_row_tables
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_same_rows,
    run_cases_concurrently,
    run_sql,
    write_tables,
)

SQL_MODULES = {
    collecting: collecting_sql,
    crawl_log: crawl_log_sql,
    records: records_sql,
    relations: relations_sql,
    storing: storing_sql,
    streams: streams_sql,
}
SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if name.islower() and hasattr(sql_module, name.upper())
]


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample):
    return run_cases_concurrently(request, test_on_the_sample, spark, sample)


@pytest.mark.parametrize(("query", "sql"), SQL_CASES)
def test_on_the_sample(on_the_sample, sample, query, sql):
    assert_same_rows(on_the_sample[query].result(), run_sql(sample, sql))


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tangled"), **generate_row_tables())


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, tangled):
    session = spark.newSession()
    for key, value in MULTI_PARTITION_CONF.items():
        session.conf.set(key, value)
    return run_cases_concurrently(
        request, test_on_odd_rows_in_many_partitions, session, tangled
    )


@pytest.mark.parametrize(("query", "sql"), SQL_CASES)
def test_on_odd_rows_in_many_partitions(on_odd_rows, tangled, query, sql):
    expected = run_sql(tangled, sql)
    assert expected
    assert_same_rows(on_odd_rows[query].result(), expected)
