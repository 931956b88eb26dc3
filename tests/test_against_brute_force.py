"""Check that queries reading HTML or CSV return the same rows as their pure-Python reference implementations."""

import pytest

from lexloom.queries import archives, collecting, pages, streams
from tests.brute_force.archive import Archive
from tests.brute_force.crawl import Crawl
from tests.made_up import (
    generate_archive_files,
    generate_page_tables,
    generate_row_tables,
)
from tests.support import assert_same_rows, run_cases_concurrently, write_tables


def get_model_cases(model, *modules):
    return [
        pytest.param(query, id=name)
        for module in modules
        for name, query in vars(module).items()
        if not name.startswith("_") and hasattr(model, name)
    ]


@pytest.fixture(scope="module", params=["sample", "odd_rows"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample")
    return write_tables(
        tmp_path_factory.mktemp("tangled"),
        **generate_row_tables(),
        **generate_page_tables(),
        **generate_archive_files()
    )


@pytest.fixture(scope="module")
def predictions(folder):
    """Map each query name to its pure-Python reference implementation."""
    models = Crawl(folder), Archive(folder)
    return {
        name: getattr(model, name)
        for model in models
        for name in dir(model)
        if not name.startswith("_")
    }


@pytest.fixture(scope="module")
def results(request, spark, folder):
    return run_cases_concurrently(request, test_same_rows, spark, folder)


@pytest.mark.parametrize(
    "query",
    get_model_cases(Crawl, pages, collecting, streams)
    + get_model_cases(Archive, archives),
)
def test_same_rows(results, predictions, query):
    expected = predictions[query.__name__]()
    assert expected
    assert_same_rows(results[query].result(), expected)
