"""Write small input tables, evaluate the SQL definitions on them, and compare results."""

import csv
import io
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from martwright.definitions import definitions, resolve_dependencies
from martwright.entities import SOURCE_COLUMNS

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FIRST_RUN = datetime(2026, 1, 1, 6, tzinfo=timezone.utc)
CATEGORY_ROWS = [
    ("Tents", "Tent", Decimal("150.00"), Decimal("0.45")),
    ("Tarps", "Tarp", Decimal("50.00"), Decimal("0.35")),
    ("Pots, Pans", "Pot", Decimal("29.99"), Decimal("0.50")),
]

_SCHEMAS = {
    **{
        f"raw_{entity}": pa.schema(
            [
                *((name, pa.string()) for name in columns),
                ("_extracted_at", TIMESTAMP_TYPE),
                ("_source", pa.string()),
            ]
        )
        for entity, columns in SOURCE_COLUMNS.items()
    },
    "export_files": pa.schema(
        {
            "file_id": "int64",
            "folder_id": "int64",
            "file_name": "string",
            "dropped_at": TIMESTAMP_TYPE,
            "content": "string",
        }
    ),
    "catalog_categories": pa.schema(
        {
            "category": "string",
            "product_line": "string",
            "base_msrp": pa.decimal128(10, 2),
            "cost_ratio": pa.decimal128(4, 2),
        }
    ),
}


def run_timestamp(day_offset):
    """Return the timestamp of the daily run ``day_offset`` days after the first run."""
    return FIRST_RUN + timedelta(days=day_offset)


def run_date(day_offset):
    """Return the date ``day_offset`` days after the first run."""
    return run_timestamp(day_offset).date()


def product(sku, msrp="20.00", cost="8.00", category="Tents", title="Dome Tent", run=0):
    return (
        sku,
        category,
        "Line",
        title,
        "Moss",
        "Duo",
        msrp,
        cost,
        run_timestamp(run),
        "csv",
    )


def order(order_id, ordered_at="2026-01-01", channel="amazon", state="CA", run=1):
    return (order_id, str(ordered_at), channel, state, "US", run_timestamp(run), "csv")


def line(order_id, sku, quantity="1", price="20.00", discount="0", run=1):
    return (order_id, sku, quantity, price, discount, run_timestamp(run), "csv")


def snapshot(snapshot_date, sku, on_hand="10", reorder_point="5", run=1):
    return (str(snapshot_date), sku, on_hand, reorder_point, run_timestamp(run), "csv")


def write_tables(folder, part="part-0", **tables):
    """Write one Parquet file per table in a data directory. Pass entity names without the ``raw_`` prefix."""
    for table, schema in _SCHEMAS.items():
        table_dir = Path(folder, f"{table}.parquet")
        default_rows = (
            CATEGORY_ROWS
            if table == "catalog_categories" and not table_dir.exists()
            else []
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table.removeprefix("raw_"), default_rows)
        ]
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{part}.parquet"
        )
    _connect_duckdb.cache_clear()
    return str(folder)


def read_table(data_dir, table):
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    ]


@cache
def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def query_duckdb(data_dir, sql):
    """Run a DuckDB statement against a data directory and return the rows as dictionaries."""
    result = _connect_duckdb(data_dir).execute(sql)
    column_names = [column[0] for column in result.description]
    return [
        dict(zip(column_names, map(_normalize_value, row), strict=True))
        for row in result.fetchall()
    ]


def run_sql_definition(data_dir, name):
    """Materialize a SQL definition and its dependencies from a data directory, and return its rows."""
    for table in [*resolve_dependencies(name), name]:
        _connect_duckdb(data_dir).execute(
            f"CREATE TABLE IF NOT EXISTS {table} AS {definitions()[table]}"
        )
    return query_duckdb(data_dir, f"SELECT * FROM {name}")


def collect_dicts(df):
    """Collect a DataFrame as dictionaries, converting decimals to floats and timestamps to naive UTC datetimes."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_by_key(key_column, df):
    """Collect a DataFrame into a dictionary of rows keyed by ``key_column``."""
    return {row[key_column]: row for row in collect_dicts(df)}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def assert_rows(df, expected, tolerance=1e-12):
    """Assert that the DataFrame has exactly the expected columns and rows, ignoring row order."""
    assert not expected or df.columns == list(expected[0])
    sort_columns = [
        name
        for name, dtype in sorted(df.dtypes, key=lambda field: field[1] == "double")
    ]

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                (row[name] is None, _normalize_value(row[name]))
                for name in sort_columns
            ],
        )

    actual = collect_dicts(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert all(
            _values_match(
                actual_row[name], _normalize_value(expected_row[name]), tolerance
            )
            for name in actual_row
        ), f"{actual_row} in place of {expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected and isinstance(actual, (float, date)) == isinstance(
        expected, (float, date)
    )


def parse_export(content):
    """Parse CSV content with the standard library reader and return the header and records."""
    csv.field_size_limit(2**30)
    reader = csv.reader(io.StringIO(content.removeprefix("\N{BOM}"), newline=""))
    header, *records = [row for row in reader if row] or [None]
    return header, records


def expected_landed_records(export_files):
    """Yield (entity, file, values) for every record expected from ingesting the export files."""
    for file in export_files:
        entity = file[2].removesuffix(".csv")
        if file[2].endswith(".csv") and entity in SOURCE_COLUMNS:
            header, records = parse_export(file[4])
            for record in records:
                if len(record) <= len(header):
                    fields = dict(zip(header, record, strict=False))
                    yield entity, file, tuple(
                        fields.get(name) or None for name in SOURCE_COLUMNS[entity]
                    )
