"""Command-line interface. Run ``python -m martwright``, or ``spark-submit`` with this package's ``__main__.py``."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from martwright.entities import CATEGORIES
from martwright.incremental.merged import MergedTables
from martwright.menu import CHECKS, REPORTS, STREAMS, configure_report
from martwright.models.star import MODELS, Star
from martwright.operators.frames import cast_decimals_to_double, query_tables
from martwright.plans.journal import Progress
from martwright.plans.refresh import (
    LANDED,
    STAGES,
    Input,
    Refresh,
    RefreshStopped,
    StageNotReady,
    summary,
)
from martwright.plans.serving import GateClosed, served_star
from martwright.plans.stages import CLEANING_REPORT, VIOLATIONS
from martwright.quality.gate import QualityReport
from martwright.quality.suites import MODEL_TESTS
from martwright.session import get_session
from martwright.sources.landing import stamped
from martwright.sources.registry import SOURCES
from martwright.storage import files
from martwright.storage.lake import LISTS, QUALITY, Lake
from martwright.storage.warehouse import Warehouse
from martwright.streaming.velocity import SkuVelocity

# Exit codes. Python uses 1 for a crash and argparse 2 for usage errors, so a scheduler can distinguish every case.
EXIT_OK = 0
EXIT_GATE_FAILED = 3
EXIT_INCOMPLETE = 4

# Environment variables that provide defaults for --lake and --lead-time-days.
LAKE_ENV_VAR = "MARTWRIGHT_LAKE"
LEAD_TIME_ENV_VAR = "MARTWRIGHT_LEAD_TIME_DAYS"

_PREVIEW_ROWS = 50
_CLEANING_SUMMARY_TEMPLATE = "{entity}: {rows_in} rows in, {rows_out} out, {rejected} rejected ({invalid} of them invalid)"
_CHECK_RESULT_TEMPLATE = "{outcome:<14} {suite}: {expectation}, {violations} violations"
_log = logging.getLogger("martwright")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    requires_input = options.command in ("land", "merge") or (
        options.command == "refresh" and not options.resume
    )
    if requires_input and not options.input:
        parser.error("--input is required to read a source")
    if getattr(options, "merged", False) and options.input:
        parser.error("--merged reads a lake, not an --input")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        return options.action(spark or get_session(), options)
    except (GateClosed, RefreshStopped, StageNotReady) as exc:
        _log.error("%s", exc)
        return EXIT_GATE_FAILED if isinstance(exc, GateClosed) else EXIT_INCOMPLETE


def _refresh(spark: SparkSession, options: Namespace) -> int:
    job = _build_refresh_job(spark, options)
    return _print_run_summary(
        job.warehouse.lake, job.resume() if options.resume else job.run()
    )


def _run_stage(spark: SparkSession, options: Namespace) -> int:
    job = _build_refresh_job(spark, options)
    return _print_run_summary(job.warehouse.lake, job.run_stage(options.command))


def _run_report(spark: SparkSession, options: Namespace) -> int:
    report = configure_report(options.name, options.set)
    return _output_result(
        report(_load_star(spark, options, options.ignore_gate)), options.output
    )


def _run_sql(spark: SparkSession, options: Namespace) -> int:
    return _output_result(
        query_tables(_load_star(spark, options, options.ignore_gate), options.query),
        options.output,
    )


def _run_check(spark: SparkSession, options: Namespace) -> int:
    report = QualityReport.of(
        CHECKS[options.name](_load_star(spark, options, ignore_gate=True)).collect()
    )
    _output_result(report.to_frame(spark), options.output)
    return EXIT_OK if report.passed else EXIT_GATE_FAILED


def _run_merge(spark: SparkSession, options: Namespace) -> int:
    lake = Lake.at(spark, options.lake)
    source = Input(options.source, options.input, options.categories)
    lake.write(LISTS, CATEGORIES, source.categories(spark))
    MergedTables(lake).merge(stamped(source.extract(spark)))
    _log.info("merged %s into %s", options.input, lake.root)
    return EXIT_OK


def _run_stream(spark: SparkSession, options: Namespace) -> int:
    overrides_lead_time = (
        options.name == SkuVelocity.name and options.lead_time_days is not None
    )
    job_kwargs = (
        {"lead_time_days": options.lead_time_days} if overrides_lead_time else {}
    )
    job = STREAMS[options.name](
        Lake.at(spark, options.lake),
        options.input,
        options.files_per_batch,
        **job_kwargs,
    )
    return _output_result(job.run(options.every), options.output)


def _build_refresh_job(spark: SparkSession, options: Namespace) -> Refresh:
    return Refresh(
        Warehouse(
            Lake.at(spark, options.lake),
            options.schema,
            options.catalog,
            options.table_format,
        ),
        (
            Input(options.source, options.input, options.categories)
            if options.input
            else None
        ),
        lead_time_days=options.lead_time_days,
        retry_delay_seconds=options.retry_delay,
        stop_before=options.stop_before,
    )


def _load_star(spark: SparkSession, options: Namespace, ignore_gate: bool) -> Star:
    if options.input:
        star = Star.over_extracts(spark, options.input)
    elif options.merged:
        star = MergedTables(Lake.at(spark, options.lake)).star()
    else:
        star = served_star(
            Warehouse(Lake.at(spark, options.lake), options.schema, options.catalog),
            ignore_gate,
        )
    if options.lead_time_days is not None:
        star = star.with_lead_time(options.lead_time_days)
    if options.as_of:
        star = star.as_of(datetime.combine(options.as_of, time.max, timezone.utc))
    return (
        star.during(options.since, options.until)
        if options.since or options.until
        else star
    )


def _print_run_summary(lake: Lake, progress: Progress) -> int:
    """Print the outputs of each completed stage, the rejected row counts and the quality check results."""
    summary(lake.spark, progress).show(_PREVIEW_ROWS, truncate=False)
    completed_stages = [stage.name for stage in progress.stages]
    if "clean" in completed_stages:
        for counts in files.read_json(lake.spark, lake.path(QUALITY, CLEANING_REPORT)):
            print(_CLEANING_SUMMARY_TEMPLATE.format(**counts))
    if "gate" in completed_stages:
        for result in [
            *QualityReport.read(lake, MODEL_TESTS).results,
            *QualityReport.read(lake).results,
        ]:
            print(
                _CHECK_RESULT_TEMPLATE.format(
                    **result,
                    outcome=(
                        "ok" if result["success"] else f"FAILED ({result['severity']})"
                    ),
                )
            )
    if not progress.passed:
        raise GateClosed(
            f"the quality gate is closed; the offending records are in {lake.path(QUALITY, VIOLATIONS)}"
        )
    return EXIT_OK


def _output_result(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        cast_decimals_to_double(df).write.parquet(output_path)
    else:
        cast_decimals_to_double(df).show(_PREVIEW_ROWS, truncate=60)
    return EXIT_OK


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martwright", description="Marketplace sales and stock analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        action: Callable,
        help_text: str,
        *groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        for add_options in groups:
            add_options(subparser)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "run all stages", _add_refresh_options
    )
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="complete the last refresh instead of starting anew",
    )
    for stage in STAGES:
        add_command(
            stage, _run_stage, f"run the {stage} stage alone", _add_refresh_options
        )

    report_parser = add_command(
        "report", _run_report, "compute a report", _add_read_options, _add_gate_option
    )
    _add_name_argument(report_parser, REPORTS)
    report_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    _add_name_argument(
        add_command(
            "check", _run_check, "evaluate a suite of expectations", _add_read_options
        ),
        CHECKS,
    )
    sql_parser = add_command(
        "sql", _run_sql, "run a read-only query", _add_read_options, _add_gate_option
    )
    sql_parser.add_argument(
        "query",
        help="Spark SQL with table names in braces: SELECT count(*) FROM {fct_orders}",
    )

    add_command(
        "merge",
        _run_merge,
        "add one delivery to the merged tables",
        _add_lake_option,
        _add_source_options,
    )
    stream_parser = add_command(
        "stream",
        _run_stream,
        "run a streaming job",
        _add_lake_option,
        _add_lead_time_option,
        _add_output_option,
    )
    _add_name_argument(stream_parser, STREAMS)
    stream_parser.add_argument(
        "--input", required=True, help="data folder whose tables receive new files"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; else stop when caught up",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most input files in one micro-batch"
    )
    return parser


def _add_refresh_options(parser: ArgumentParser) -> None:
    _add_lake_option(parser)
    _add_source_options(parser)
    _add_model_options(parser)
    parser.add_argument(
        "--table-format",
        default="parquet",
        help="format of the warehouse tables, such as orc",
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=0,
        help="seconds to wait before retrying a stage",
    )
    parser.add_argument(
        "--stop-before",
        choices=[*STAGES, *MODELS],
        metavar="STAGE_OR_MODEL",
        help="end early",
    )


def _add_read_options(parser: ArgumentParser) -> None:
    default_lake = os.environ.get(LAKE_ENV_VAR)
    source_group = parser.add_mutually_exclusive_group(required=not default_lake)
    source_group.add_argument(
        "--lake", default=default_lake, help="read the tables of a refreshed lake"
    )
    source_group.add_argument(
        "--input", help="compute straight from a folder of extracts"
    )
    parser.add_argument(
        "--merged",
        action="store_true",
        help="read the lake's merged tables, which have no gate",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="use only rows extracted by that day",
    )
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="first day of sales and stock to use",
    )
    parser.add_argument(
        "--until",
        type=date.fromisoformat,
        metavar="DATE",
        help="last day of sales and stock to use",
    )
    _add_model_options(parser)
    _add_output_option(parser)


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        type=str.lower,
        choices=[*sorted(SOURCES), LANDED],
        default="extracts",
    )
    parser.add_argument("--input", help="location of the source")
    parser.add_argument(
        "--categories",
        help="folder with catalog_categories.parquet; by default the input",
    )


def _add_lake_option(parser: ArgumentParser) -> None:
    default_lake = os.environ.get(LAKE_ENV_VAR)
    parser.add_argument(
        "--lake",
        default=default_lake,
        required=not default_lake,
        help="folder or URI to store under",
    )


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog",
        help="catalog of the warehouse; by default the session's current one",
    )
    parser.add_argument(
        "--schema",
        help="catalog schema of the warehouse; by default derived from the lake's path",
    )
    _add_lead_time_option(parser)


def _add_lead_time_option(parser: ArgumentParser) -> None:
    default_lead_time = os.environ.get(LEAD_TIME_ENV_VAR)
    parser.add_argument(
        "--lead-time-days",
        type=int,
        default=default_lead_time,
        help="supplier lead time",
    )


def _add_gate_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ignore-gate",
        action="store_true",
        help="read the latest run even if it did not pass",
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else some rows are shown",
    )


def _add_name_argument(parser: ArgumentParser, registry: Mapping[str, object]) -> None:
    parser.add_argument(
        "name", choices=sorted(registry), metavar="NAME", help=", ".join(registry)
    )
