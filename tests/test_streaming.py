"""Test each streaming job against its batch definition, with out-of-order rows, restarts and mid-batch failures."""

from collections import defaultdict
from contextlib import nullcontext

import pytest

from martwright import cli
from martwright.storage.lake import Lake
from martwright.streaming import queries
from martwright.streaming.exports import CsvLanding
from martwright.streaming.lines import LineCleaning
from martwright.streaming.velocity import SkuVelocity
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_rows,
    run_date,
    run_sql_definition,
    expected_landed_records,
    line,
    order,
    product,
    write_tables,
)

BATCHES = 3


def write_incremental_batches(folder, streamed_tables):
    """Write the edge-case tables in batches, yielding the data directory after each one.

    Tables in ``streamed_tables`` are split across batches; the others are written in full in the first batch.
    """
    tables = generate_edge_case_tables()
    for batch in range(BATCHES):
        initial_tables = {name: rows for name, rows in tables.items() if batch == 0}
        yield write_tables(
            folder,
            f"part-{batch}",
            **initial_tables
            | {name: tables[name][batch::BATCHES] for name in streamed_tables},
        )


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.stream_extract_quality, "extract_quality"),
        (queries.stream_latest_inventory, "latest_inventory"),
        (queries.stream_reorder_alerts, "reorder_alerts"),
        (queries.stream_sku_velocity, "mart_sku_velocity"),
    ],
)
@pytest.mark.parametrize("data", ["small", "empty"])
def test_stream_backfill_matches_batch_definition(
    request, spark, data, query, definition
):
    data_dir = request.getfixturevalue(f"{data}_dir")
    assert_rows(query(spark, data_dir), run_sql_definition(data_dir, definition))


@pytest.mark.parametrize(
    "query", [queries.stream_csv_exports, queries.stream_clean_order_items]
)
def test_empty_stream_writes_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_running_stream_ingests_new_files_and_deduplicates_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", order_items=[line("first", "A")])
    job = LineCleaning(Lake.at(spark), data_dir)
    active_queries = job.start(every="100 milliseconds")

    def process_and_get_order_ids():
        for query in active_queries:
            query.processAllAvailable()
        return sorted(row.order_id for row in job.result().collect())

    try:
        assert process_and_get_order_ids() == ["first"]
        write_tables(
            tmp_path / "outbox",
            "late",
            order_items=[line("first", "A"), line("second", "A")],
        )
        late_file = "raw_order_items.parquet/late.parquet"
        (tmp_path / "data" / late_file).hardlink_to(tmp_path / "outbox" / late_file)
        # Process twice: the first call may return based on a file listing started before the new file arrived.
        process_and_get_order_ids()
        assert process_and_get_order_ids() == ["first", "second"]
    finally:
        for query in active_queries:
            query.stop()


def test_files_are_ingested_exactly_once_when_batch_is_replayed(
    spark, tmp_path, monkeypatch
):
    lake, write_all = Lake.at(spark), Lake.write_all

    def write_then_fail(*args):
        write_all(*args)
        raise OSError("stopped")

    for batch, data_dir in enumerate(
        write_incremental_batches(tmp_path, ["export_files"])
    ):
        with monkeypatch.context() as patch, (
            pytest.raises(Exception, match="stopped") if batch == 1 else nullcontext()
        ):
            patch.setattr(
                Lake, "write_all", write_then_fail if batch == 1 else write_all
            )
            totals_df = CsvLanding(lake, data_dir).run()
    expected = defaultdict(lambda: [0, 0, 0])
    for entity, file, values in expected_landed_records(
        generate_edge_case_tables()["export_files"]
    ):
        for position, amount in enumerate(
            (1, values.count(None), sum(map(len, filter(None, values))))
        ):
            expected[file[0], file[1], entity][position] += amount
    assert {tuple(row[:3]): list(row[3:]) for row in totals_df.collect()} == expected
    assert lake.raw("orders").count() == sum(
        sums[0] for key, sums in expected.items() if key[2] == "orders"
    )


def test_old_sales_expire_from_rolling_windows_for_skus_without_new_sales(
    spark, tmp_path
):
    days = (0, 20, 40, 90, 70)
    orders = [order(str(day), run_date(day)) for day in days]
    write_tables(tmp_path, products=[product("old"), product("new")], orders=orders)
    for day in days:
        write_tables(
            tmp_path,
            f"day-{day}",
            order_items=[line(str(day), "old" if day < 50 else "new")],
        )
    mart_df = SkuVelocity(Lake.at(spark), str(tmp_path), files_per_batch=1).run()
    assert_rows(mart_df, run_sql_definition(str(tmp_path), "mart_sku_velocity"))


def test_cli_runs_stream_and_preserves_session_config(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    arguments = [
        "--input",
        odd_dir,
        "--lake",
        str(tmp_path / "lake"),
        "--output",
        str(tmp_path / "result"),
    ]
    assert cli.main(["stream", "latest_inventory", *arguments], spark) == cli.EXIT_OK
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql_definition(odd_dir, "latest_inventory"),
    )
    assert spark.conf.getAll == original_conf
