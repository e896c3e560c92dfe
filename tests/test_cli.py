"""Tests for CLI commands that read from or merge into a lake. Refresh and streaming commands are tested with their jobs."""

import pytest

from martwright import cli
from tests.support import run_date, line, order, product, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, assert that it succeeds, and return its full output as a DataFrame."""

    def run_command(*arguments, output="result"):
        assert (
            cli.main([*arguments, "--output", str(tmp_path / output)], spark)
            == cli.EXIT_OK
        )
        return spark.read.parquet(str(tmp_path / output))

    return run_command


def test_query_on_never_refreshed_lake_exits_incomplete(spark, tmp_path):
    assert (
        cli.main(["sql", "SELECT * FROM {dim_date}", "--lake", str(tmp_path)], spark)
        == cli.EXIT_INCOMPLETE
    )


def test_reads_lead_time_from_env_var(run, monkeypatch, tmp_path):
    monkeypatch.setenv(cli.LEAD_TIME_ENV_VAR, "30")
    data_dir = write_tables(
        tmp_path,
        products=[product("A")],
        orders=[order("O")],
        order_items=[line("O", "A", "2")],
    )
    assert (
        run("report", "replenishment_policy", "--input", data_dir).first().reorder_point
        == 60
    )


def test_as_of_query_excludes_later_corrections(run, tmp_path):
    data_dir = write_tables(
        tmp_path,
        orders=[order("O", state=state, run=day) for day, state in enumerate("ABC")],
    )
    query_args = ["sql", "SELECT customer_state FROM {orders}", "--input", data_dir]
    assert run(*query_args, "--as-of", str(run_date(1))).collect() == [("B",)]


def test_merged_lines_are_excluded_from_fact_until_order_header_arrives(
    spark, run, tmp_path
):
    lake_args = ["--lake", str(tmp_path / "lake")]
    query_args = [
        "sql",
        "SELECT order_id, line_net_margin FROM {fct_orders}",
        "--merged",
        *lake_args,
    ]
    monday_dir = write_tables(
        tmp_path / "monday", products=[product("A")], order_items=[line("O", "A")]
    )
    assert cli.main(["merge", "--input", monday_dir, *lake_args], spark) == cli.EXIT_OK
    assert run(*query_args, output="first").isEmpty()
    tuesday_dir = write_tables(tmp_path / "tuesday", orders=[order("O")])
    assert cli.main(["merge", "--input", tuesday_dir, *lake_args], spark) == cli.EXIT_OK
    assert run(*query_args, output="second").collect() == [("O", 9.0)]
    with pytest.raises(LookupError, match="no raw order_items"):
        run("report", "price_repair_audit", "--merged", *lake_args)


@pytest.mark.parametrize(
    "arguments", [["refresh", "--lake", "lake"], ["gate"], ["report", "dead_stock"]]
)
def test_rejects_command_missing_required_path(monkeypatch, arguments):
    monkeypatch.delenv(cli.LAKE_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
