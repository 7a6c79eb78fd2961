"""Check that built-in queries return the same results on a store as on its source tables."""

import shutil

import pytest

from airlens.queries import analyses, network, quality, search
from airlens.queries.definitions import load_sql_definition
from airlens.sources.store import Store
from airlens.sources.tables import TableFolder
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory, awkward_dir) -> str:
    root = str(tmp_path_factory.mktemp("store"))
    shutil.copy(f"{awkward_dir}/search_requests.parquet", root)
    return Store.copy_of(TableFolder(spark, awkward_dir), root).root


@pytest.mark.parametrize(
    "query",
    [
        analyses.analysis_report_pack,
        search.resample_daily,
        search.search_request_statistics,
        quality.store_integrity,
        network.year_over_year_change,
    ],
)
def test_store_query_results_match_source_tables(spark, store_dir, awkward_dir, query):
    assert_same_rows(
        query(spark, store_dir),
        run_sql(awkward_dir, load_sql_definition(query.__name__)),
    )
