"""Test that queries with reference SQL match DuckDB and use no cross joins or row-wise Python UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_fleet import EdgeCaseFleetGenerator, write_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    override_group_limit,
    get_physical_plan,
)
from weirwatch.plans import load_catalog, get_duckdb_sql

QUERIES = {
    name: query for name, query in load_catalog().items() if get_duckdb_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, spark, data_root, empty_tables, tmp_path_factory):
    """Yield the input table directory. The edge-case dataset uses a limit that splits nearly every group."""
    if request.param == "awkward":
        with override_group_limit(spark, 5):
            yield write_tables(
                tmp_path_factory.mktemp("awkward"),
                EdgeCaseFleetGenerator(1).all_tables(),
            )
    else:
        yield empty_tables if request.param == "empty" else data_root / "sf0.01"


def assert_efficient_plan(df) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Check the physical plan of every intermediate DataFrame that a query writes or checkpoints."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: assert_efficient_plan(df) or write(df)),
        )
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: assert_efficient_plan(df) or checkpoint(df),
        )
        yield


@pytest.fixture(scope="module")
def results(request, spark, folder, checked_writes):
    """Yield futures for the selected queries, run concurrently since each leaves most cores idle on small inputs."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, str(folder))
        return result_df, result_df.collect()

    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folder, empty_tables, name):
    result_df, rows = results[name].result()
    expected = connect_duckdb(folder).sql(get_duckdb_sql(QUERIES[name]))
    assert result_df.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert rows or folder == empty_tables, "the tables do not exercise this query"
    assert_efficient_plan(result_df)
