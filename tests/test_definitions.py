"""Check exact queries against their SQL definitions, using sample extracts, edge-case data and empty tables."""

from importlib import import_module

import pytest

from martwright.definitions import definitions
from martwright.menu import REPORTS
from martwright.models.staging import STAGING_MODELS
from martwright.models.star import MODELS
from tests.support import assert_rows, run_sql_definition

PACKAGES = (
    "sources",
    "cleaning",
    "models",
    "quality",
    "plans",
    "reports",
    "inventory",
    "audits",
    "baskets",
    "learning",
)
QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in vars(import_module(f"martwright.{package}.queries")).items()
    if name in definitions() and query.__module__.endswith(".queries")
}
STORED_TABLES = {
    **{model: model for model in (*STAGING_MODELS, *MODELS)},
}
EXACT_REPORTS = [name for name in REPORTS if name in definitions()]
OTHER_QUERIES = (
    "quarantine_order_items",
    "dim_channel_usage",
    "product_history",
    "quality_raw_lines_suite",
)


def get_tolerance(name):
    """Return a query's relative tolerance. Regression slopes accumulate floating-point error; other results divide at most once."""
    return 1e-9 if name == "price_elasticity" else 1e-12


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition_on_sample_extracts(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir)
    assert not any(dtype.startswith("decimal") for _, dtype in result_df.dtypes)
    assert_rows(result_df, run_sql_definition(small_dir, name), get_tolerance(name))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
class TestUnusualData:

    @pytest.mark.parametrize("name", OTHER_QUERIES)
    def test_other_query(self, request, spark, data, name):
        data_dir = request.getfixturevalue(f"{data}_dir")
        assert_rows(QUERIES[name](spark, data_dir), run_sql_definition(data_dir, name))
