"""Test catalog queries on sample, edge-case and empty tables, against reference SQL if defined."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from reusetrace.queries.catalog import QUERIES
from tests.support import assert_same_table, run_sql


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, empty_dir):
    return {"sample": data_dir / "sf0.001", "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected tests' queries concurrently, since each mostly waits on tiny stages."""

    def run_query(name, tables):
        return QUERIES[name](spark, str(folders[tables])).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(runs, folders, name, tables):
    result = runs[name, tables].result()
    assert_same_table(result, run_sql(folders[tables], get_reference_sql(name)))
    assert len(result) > 0 or tables == "empty"


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_sql_handles_edge_case_and_empty_tables(runs, name, tables):
    result = runs[name, tables].result()
    assert (len(result) == 0) == (tables == "empty")
    assert len(result.drop_null()) == len(result)
