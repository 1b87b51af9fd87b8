"""Run every catalog query on three datasets and compare with its SQL and Python references."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pyarrow as pa
import pytest

from tests import definitions, samples
from tests.comparison import assert_same_rows, data_dir, run_sql
from tests.conftest import CLUSTER_PLAN_CONF, create_isolated_session
from wedgework.plans.catalog import QUERIES

TABLE_SETS = ["shared", "messy", "empty"]
REFERENCE_QUERIES = {
    name: member
    for name, member in inspect.getmembers(definitions, inspect.isfunction)
    if member.__module__ == definitions.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def table_sets(spark, tmp_path_factory):
    """Map each dataset to (session, path). "messy" uses cluster-scale plans and a time zone far from UTC."""
    base_dir = tmp_path_factory.mktemp("tables")
    cluster_session = create_isolated_session(
        spark, CLUSTER_PLAN_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    return {
        "shared": (spark, data_dir("sf0.001")),
        "messy": (
            cluster_session,
            samples.write_tables(base_dir / "messy", samples.make_dirty_tables()),
        ),
        "empty": (spark, samples.write_tables(base_dir / "empty", {})),
    }


@pytest.fixture(scope="module")
def results(table_sets, request):
    """Run the selected queries in a thread pool, since they are latency-bound on tables this small."""

    def run_query(name, table_set):
        return QUERIES[name](*table_sets[table_set]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    get_case_key = itemgetter("name", "table_set")
    cases = dict.fromkeys(get_case_key(item.callspec.params) for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, table_set, table_sets, results):
    result = results[name, table_set].result()
    if sql := getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None):
        assert_same_rows(result, run_sql(sql, table_sets[table_set][1]))
    else:
        assert result.num_rows or table_set == "empty"
        assert result.drop_null().num_rows == result.num_rows


@pytest.mark.parametrize("table_set", ["messy"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_implementation(name, table_set, results):
    result = results[name, table_set].result()
    expected_rows = REFERENCE_QUERIES[name](
        definitions.Crawl(samples.make_dirty_tables())
    )
    expected_records = [
        dict(zip(result.column_names, row, strict=True)) for row in expected_rows
    ]
    assert expected_records
    assert_same_rows(result, pa.Table.from_pylist(expected_records, result.schema))
