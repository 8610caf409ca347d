"""Run every built-in query on sample, edge-case and empty data, checking against any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_edge_case_folder, write_data_folder
from tests.support import assert_matches_sql, get_sample_folder
from tillroll.queries import all_queries, get_query_sql

QUERIES = all_queries()


def check(spark, name, data, folder):
    result_df = QUERIES[name](spark, folder)
    sql = get_query_sql(QUERIES[name])
    if sql:
        assert_matches_sql(result_df, sql, folder)
    else:
        assert result_df.collect() or data == "empty"


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future per selected test case. Cases run concurrently because each uses only one core."""
    folders = {
        "sample": get_sample_folder("sf0.001"),
        "awkward": write_edge_case_folder(tmp_path_factory.mktemp("awkward")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }
    selected = [item for item in request.session.items if item.function is test_query]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check, spark, *case, folders[case[1]]) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, data):
    outcomes[name, data].result()
