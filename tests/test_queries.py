"""Check that every query with a DuckDB reference statement returns exactly the same rows as that statement."""

import importlib.util
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import lendprint.queries
from lendprint.queries import events, feature_tables, sharing, targets
from lendprint.session import MAX_DEVICE_FANOUT, MAX_GROUP_ROWS
from tests.support import assert_same_rows, collect_rows, run_sql, settings


def _load_sql_statements():
    statements = {}
    for module in pkgutil.iter_modules(
        lendprint.queries.__path__, "lendprint.queries."
    ):
        if importlib.util.find_spec(f"{module.name}_sql"):
            sql_module = importlib.import_module(f"{module.name}_sql")
            for name, query in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if query.__module__ == module.name and hasattr(
                    sql_module, name.upper()
                ):
                    statements[query] = getattr(sql_module, name.upper())
    return statements


STATEMENTS = _load_sql_statements()


def _assert_matches_sql(spark, query, data_dir):
    expected = run_sql(data_dir, STATEMENTS[query])
    assert expected
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


@pytest.fixture(scope="module")
def checks_on_odd_rows(request, spark, odd_dir):
    """Run the selected edge-case checks concurrently, since a single check leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_on_odd_rows
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(_assert_matches_sql, spark, query, odd_dir)
            for query in queries
        }


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_on_odd_rows(checks_on_odd_rows, query):
    checks_on_odd_rows[query].result()


@pytest.mark.parametrize(
    "query",
    [feature_tables.user_feature_table, feature_tables.user_feature_table_from_docs],
)
def test_feature_table_matches_sql_on_sample_tables(spark, small_dir, query):
    _assert_matches_sql(spark, query, small_dir)


@pytest.mark.parametrize(
    "query",
    [
        feature_tables.user_feature_table,
        events.user_timeline_export,
        sharing.device_neighborhood_summary,
        targets.features_at_decision_time,
        targets.narrow_target_list,
        targets.target_csv_load,
        targets.target_telemetry_extract,
    ],
)
def test_query_matches_sql_with_many_skewed_keys(spark, odd_dir, query):
    max_rows = 40 if query is feature_tables.user_feature_table else 4
    with settings(
        spark,
        {
            MAX_GROUP_ROWS: max_rows,
            MAX_DEVICE_FANOUT: 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        _assert_matches_sql(spark, query, odd_dir)


@pytest.mark.parametrize(
    "wrong", [[], [{"a": 1, "b": 2.0001}], [{"a": 1.0, "b": 2.0}], [{"b": 2.0, "a": 1}]]
)
def test_assert_same_rows_raises_on_mismatch(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [{"a": 1, "b": 2.0}])
