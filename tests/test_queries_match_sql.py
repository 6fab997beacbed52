"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cashtide.plans.registry import named_queries, sql_statements
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    settings,
    without_broadcasts,
    write_tables,
)

QUERIES = named_queries()
SQL_STATEMENTS = sql_statements()


def submit_selected_comparisons(request, spark, folder: str) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since single-threaded planning dominates small queries."""

    def check_query(name: str) -> None:
        result = QUERIES[name](spark, folder)
        if name in SQL_STATEMENTS:
            assert_matches_sql(result, SQL_STATEMENTS[name], folder)
        else:
            assert result.collect() == []

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, data_dir):
    return submit_selected_comparisons(request, spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, tmp_path_factory):
    return submit_selected_comparisons(
        request,
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables()),
    )


@pytest.fixture(scope="module")
def on_no_rows(request, spark, tmp_path_factory):
    return submit_selected_comparisons(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.fixture(scope="module")
def as_if_large(request, spark, tmp_path_factory):
    with without_broadcasts(spark), settings(spark, {"spark.sql.ansi.enabled": False}):
        return submit_selected_comparisons(
            request,
            spark,
            write_tables(
                tmp_path_factory.mktemp("large"), build_edge_case_tables(seed=8)
            ),
        )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_no_rows, name):
    on_no_rows[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_with_salted_joins_and_ansi_mode_disabled(as_if_large, name):
    as_if_large[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "counterparty_alias_groups",
        "unusual_amounts",
        "missing_product_inference",
        "approx_ticket_quantiles",
    ],
)
def test_salted_joins_preserve_results_of_queries_without_reference_sql(
    spark, data_dir, name
):
    folder = str(data_dir / "sf0.001")
    expected = collect_sorted_rows(QUERIES[name](spark, folder))
    with without_broadcasts(spark):
        assert collect_sorted_rows(QUERIES[name](spark, folder)) == expected
