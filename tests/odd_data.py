"""Generate extracts for a small shop that cover every kind of edge case. All values, including corrupted ones, are synthetic."""

import csv
import io
import random

from martwright.business import CHANNELS
from martwright.entities import SOURCE_COLUMNS
from tests.support import run_date, line, order, product, run_timestamp

DAYS = 100
SKUS = [f"P-{number:02d}" for number in range(45)] + [
    "",
    "\tP-01",
    "p-02",
    "\N{TENT}",
    "\U0001f3d5",
    "￮",
]
UNMATCHED_SKUS = [
    None,
    " P-03 ",
    "P-04\N{NO-BREAK SPACE}",
    "p05",
    "p01",
    "--",
    "UNLISTED",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "NaN",
        "Infinity",
        "1e3",
        "0x10",
        "1d",
        ".",
        "-",
        "1.2.3",
        "1 2",
        "\t3",
        "3\n",
        "７",
    ),
    *(
        "0",
        "-0",
        "0.004",
        "0.005",
        "-0.5",
        ".5",
        "5.",
        "+7",
        " 3 ",
        "3.0",
        "2.999",
        "-2",
        "12.345",
        "-12.345",
    ),
    "0000000000012",
    *("1000000000", "99999999999999999999999999999999999999999999"),
]
EDGE_CASE_PRICES = [
    *EDGE_CASE_NUMBERS,
    "$12.30",
    "$1,012.30",
    "12.30 USD",
    "-12.30",
    "(12.30)",
    "12,30",
    "see invoice.",
    "1230.00",
]
EDGE_CASE_DISCOUNTS = [
    None,
    "none",
    "10%",
    "15",
    "-0.1",
    "1",
    "1.01",
    "0.1",
    "0.100001",
    "0.25",
    "-0",
]
EDGE_CASE_TIMESTAMPS = [
    *("{day}", " {day} ", "{day}T23:30:00-08:00", "{day} 01:00:00+05:30"),
    *("{day}T10:00:00.1234569Z", "{day} 23:59:59.9999999"),
    *("{day} 24:00:00", "{day} 10:60:00", "{day} 10:00:60"),
    *("{day} 10:00", "{day}Z", "{day}T", "{day}t10:00:00", "\t{day}"),
    *(
        "{day} 10:00:00.",
        "{day} 10:00:00 UTC",
        "{day} 10:00:00+0530",
        "{day} 10:00:00+25:00",
        "{day}\n",
    ),
    *(
        "2026-02-30",
        "2026-13-01",
        "2026-1-5",
        "0000-00-00",
        "02/26/2026",
        "pending",
        "today",
        "",
    ),
]


def generate_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    tables = {"products": _products(rng), "inventory_snapshots": _snapshots(rng)}
    tables["orders"], tables["order_items"] = _generate_sales(rng)
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
    return {**tables, "export_files": _generate_export_files(rng, tables)}


def _maybe_inject_edge_case(rng, default, edge_cases, rate=0.1):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_lineage(rng, day):
    return run_timestamp(
        day + _maybe_inject_edge_case(rng, 1, [-1, 0, 2, 9, 40], 0.3)
    ), _maybe_inject_edge_case(rng, "csv", ["api", "ftp"], 0.3)


def _products(rng):
    rows = [product(sku, f"{20 + i}.99", f"{5 + i}.50") for i, sku in enumerate(SKUS)]
    for _ in range(150):
        category = _maybe_inject_edge_case(
            rng,
            rng.choice(["Tents", "Tarps", "Pots, Pans"]),
            [None, "", "tents", " Tarps"],
            0.25,
        )
        title = _maybe_inject_edge_case(
            rng,
            f"Classic {category}",
            [None, "", 'Crème 12" Pan,\r\nwide \\', "x" * 20000],
            0.25,
        )
        msrp = _maybe_inject_edge_case(rng, "40.00", EDGE_CASE_NUMBERS, 0.3)
        prices = msrp, _maybe_inject_edge_case(
            rng, rng.choice(["6", "34", "8.01"]), EDGE_CASE_NUMBERS, 0.3
        )
        attributes = (
            rng.choice([None, "", "Line"]),
            title,
            rng.choice([None, "Moss"]),
            "Duo",
        )
        lineage = run_timestamp(rng.choice([0, 30, 31, 70])), rng.choice(["csv", "api"])
        rows.append(
            (
                _maybe_inject_edge_case(rng, rng.choice(SKUS), UNMATCHED_SKUS[:2]),
                category,
                *attributes,
                *prices,
                *lineage,
            )
        )
    return [
        *rows,
        product("DEAR", "999999999.995", "-999999999.99"),
        product("UNSOLD", "0.01", "999999999"),
    ]


def _generate_sales(rng):
    headers, lines = [], []
    for order_number in range(500):
        order_id = _maybe_inject_edge_case(
            rng, f"O-{order_number}", [None, "", f" O-{order_number}"], 0.03
        )
        day = rng.randrange(DAYS)
        day = 60 if order_number % 10 == 0 else day
        for _ in range(_maybe_inject_edge_case(rng, 1, [0, 2, 3], 0.2)):
            timestamp_template = _maybe_inject_edge_case(
                rng, "{day} 12:00:00", EDGE_CASE_TIMESTAMPS, 0.25
            )
            ordered_at = timestamp_template.format(
                day=run_date(day + _maybe_inject_edge_case(rng, 0, [31]))
            )
            channel = _maybe_inject_edge_case(
                rng, rng.choice(CHANNELS), [None, "", " Amazon ", "ETSY", "market"]
            )
            state = _maybe_inject_edge_case(
                rng, rng.choice(["CA", "NY"]), [None, "", " ", " CA", "ca"], 0.2
            )
            country = _maybe_inject_edge_case(rng, "US", [None, "CA"])
            headers.append(
                (
                    order_id,
                    ordered_at,
                    channel,
                    state,
                    country,
                    *_generate_lineage(rng, day),
                )
            )
        basket = rng.sample(SKUS[:40], rng.choice([0, 1, 1, 2, 3, 5]))
        basket += SKUS[-5:] if order_number % 15 == 0 else []
        basket += rng.sample(SKUS, 44) if order_number % 70 == 0 else []
        for sku in basket:
            quantity = _maybe_inject_edge_case(
                rng, str(rng.randint(1, 4)), EDGE_CASE_NUMBERS
            )
            price = _maybe_inject_edge_case(
                rng, rng.choice(["12", "12.3", "19.99", "25.05"]), EDGE_CASE_PRICES
            )
            for _ in range(_maybe_inject_edge_case(rng, 1, [2, 3])):
                discount = _maybe_inject_edge_case(rng, "0.0", EDGE_CASE_DISCOUNTS, 0.4)
                raw_sku = _maybe_inject_edge_case(rng, sku, UNMATCHED_SKUS, 0.04)
                lines.append(
                    (
                        order_id,
                        raw_sku,
                        quantity,
                        price,
                        discount,
                        *_generate_lineage(rng, day),
                    )
                )
    extreme_lines = [
        line("HUGE", "DEAR", "999999999", "999999999.99"),
        line("HUGE", "DEAR", "999999999", "999999999.995"),
    ]
    channel_change_headers = [order("MOVED"), order("MOVED", channel="market", run=90)]
    return [
        *headers,
        order("HUGE", "2025-11-03", "walmart", "AK"),
        *channel_change_headers,
    ], [*lines, *extreme_lines, line("MOVED", "P-00")]


def _snapshots(rng):
    rows = []
    for sku in [*SKUS[20:], *UNMATCHED_SKUS, "UNSOLD"]:
        for day in range(
            rng.choice([30, 30, 50]), rng.choice([DAYS + 35, DAYS + 35, 80])
        ):
            for _ in range(_maybe_inject_edge_case(rng, 1, [0, 0, 2], 0.25)):
                snapshot_date = _maybe_inject_edge_case(
                    rng, "{day}", EDGE_CASE_TIMESTAMPS
                ).format(day=run_date(day))
                on_hand = _maybe_inject_edge_case(
                    rng,
                    str(max(rng.randint(-1, 25), 0)),
                    [*EDGE_CASE_NUMBERS, "999999999"],
                )
                reorder_point = _maybe_inject_edge_case(rng, "5", [None, "auto", "9.9"])
                rows.append(
                    (
                        snapshot_date,
                        sku,
                        on_hand,
                        reorder_point,
                        *_generate_lineage(rng, day),
                    )
                )
    return rows


def _generate_export_files(rng, tables):
    files = [
        (0, "orders.csv", ""),
        (0, "products.csv", "\N{BOM}\r\n\n"),
        (0, "order_items.csv", 'sku,"order_id",,Quantity,"a,b"'),
        (1, "notes.txt", "nothing to land"),
        (2, "Orders.CSV", "order_id\nO-1\n"),
        (2, "orders.csv", '\n\norder_id\n""\n \nO-1,\n"O""2"\n"O\n\n3"'),
    ]
    for folder_id in range(3, 9):
        for entity, columns in SOURCE_COLUMNS.items():
            header = rng.sample(
                [*columns, "note"], len(columns) + rng.choice([0, 1, 1])
            )
            buffer = io.StringIO(newline="")
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line_terminator = rng.choice(["\n", "\r\n", "\r\n\n"])
            writer = csv.writer(buffer, quoting=quoting, lineterminator=line_terminator)
            writer.writerow(header)
            for row in tables[entity][folder_id - 3 :: 6]:
                values = dict(zip(columns, row, strict=False))
                record = [values.get(name) for name in header]
                writer.writerow(
                    _maybe_inject_edge_case(
                        rng,
                        record,
                        [record[:2], [*record, ""], [*record, "more"]],
                        0.05,
                    )
                )
            files.append(
                (
                    folder_id,
                    f"{entity}.csv",
                    rng.choice(["", "\N{BOM}"]) + buffer.getvalue(),
                )
            )
        files.append((folder_id, "orders (1).csv", "order_id\nO-1\n"))
    files += [
        (9, *files[0][1:]),
        (10, *files[0][1:]),
        (9, *files[6][1:]),
        (10, "products.csv", ""),
    ]
    return [
        (file_id, folder_id, name, run_timestamp(file_id), content)
        for file_id, (folder_id, name, content) in enumerate(files)
    ]
