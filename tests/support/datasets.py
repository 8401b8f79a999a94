"""Small test datasets: one dense with edge cases, and one empty.

All values are synthetic, including the deliberately malformed strings. Keys have very low
cardinality so that ties, duplicates and hot keys are common.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierline.plans.education.ingest import RECORD_SCHEMA
from tierline.plans.orders.lifecycle import ORDER_SCHEMA
from tierline.plans.pos.transactions import TRANSACTION_SCHEMA
from tierline.plans.taxi.rides import RIDES_SCHEMA

NAN = float("nan")
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "A",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "null",
]
EDGE_CASE_STRINGS += ["#1", "é", "￿", "😀"]
# The first two fall in New York's daylight saving time gap and overlap, respectively.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30, 0, 123456),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 29, 23, 59, 59, 999999),
    datetime(2024, 12, 30),
    datetime(2025, 1, 5, 12),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return rows for all twelve datasets."""
    chance = random.Random(seed)
    generators = (
        _generate_retail_tables,
        _generate_run_log_tables,
        _generate_shop_tables,
        _generate_education_tables,
        _generate_taxi_tables,
        _generate_web_order_tables,
        _generate_pos_tables,
    )
    return {
        name: rows for generate in generators for name, rows in generate(chance).items()
    }


def to_decimals(*amounts: str | None) -> list[Decimal | None]:
    """Convert string amounts to decimals, preserving ``None``."""
    return [None if amount is None else Decimal(amount) for amount in amounts]


def _sample_rows(chance: random.Random, count: int, *pools: Sequence) -> list[tuple]:
    """Sample each field from its pool, then add duplicates, repeating one row heavily for skew."""
    rows = [tuple(chance.choice(pool) for pool in pools) for _ in range(count)]
    rows += rows[: count // 10] + rows[:1] * (count // 4)
    chance.shuffle(rows)
    return rows


def _generate_retail_tables(chance: random.Random) -> dict[str, list[tuple]]:
    timestamps = [
        *(
            "2024-10-05 20:26:18",
            "2024-10-31T23:30:00-05:00",
            "2025-01-01 02:00:00+05:30",
        ),
        *("2025-03-09T02:30:00Z", "2024-02-29 00:00:00-00:30", "2024-12-30 00:00:00"),
        *(
            "2025-02-29 10:00:00",
            "2024-10-05 24:00:00",
            "2024-10-05 10:00:60",
            "2024-10-05",
        ),
        *(
            "2024-10-05 20:26:18\n",
            " 2024-10-05 20:26:18",
            "2024-10-05 20:26:18.5",
            "",
            None,
        ),
        *("2024-10-05 20:26:18+25:00", "0000-00-00 00:00:00", "2024-1-5 20:26:18"),
    ]
    store_ids = ["S1", "S2", "s1", "", None]
    product_ids = ["P1", "P2", "P1 ", "", None]
    sales = _sample_rows(
        chance,
        300,
        [*EDGE_CASE_STRINGS, None, None, *(f"T{n}" for n in range(90))],
        timestamps,
        ["S1"] * 5 + ["S9", *store_ids],
        ["P1"] * 5 + ["P9", *product_ids],
        [1, 1, 2, 3, 7, 2**31 - 1, 0, -1, None],
        to_decimals("0.01", "10.00", "19.99", "9999999999.99", None),
        to_decimals("0.00", "0.00", "0.37", "25.00", None),
        ["USD", "INR", "EUR"] * 4 + ["usd", "EUR ", None],
        EDGE_CASE_TIMESTAMPS[:3],
    )
    return {
        "retail_sales": sales,
        "retail_products": _sample_rows(
            chance,
            20,
            product_ids,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            to_decimals("1.00", None),
        ),
        "retail_stores": _sample_rows(
            chance,
            20,
            store_ids,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
            EDGE_CASE_STRINGS,
        ),
    }


def _generate_run_log_tables(chance: random.Random) -> dict[str, list[tuple]]:
    entries = _sample_rows(
        chance,
        40,
        [None, "", "a", "A"],
        ["SUCCESS", "FAILED"],
        EDGE_CASE_TIMESTAMPS,
        [0, 5],
        EDGE_CASE_STRINGS,
    )
    return {
        "run_logs": [
            (f"{chance.choice(EDGE_CASE_STRINGS)}{n}", *row)
            for n, row in enumerate(entries)
        ]
    }


def _generate_shop_tables(chance: random.Random) -> dict[str, list[tuple]]:
    """Generate one day per load outcome, with failing days after the last successful one."""
    days = [date(2025, 11, 30), *(date(2025, 12, n) for n in range(1, 9))]
    (
        conflict_day,
        low_volume_day,
        empty_day,
        valid_day,
        orphan_day,
        oversize_day,
        null_id_day,
        no_orders_day,
        no_products_day,
    ) = days
    ids = ["C1", "c1", "", 'C,"2"']
    prices = to_decimals("0.10", "-5.00", "99999999.99", None)
    customers, products, orders = [], [], []
    for day in days:
        for key in ids:
            customers += (
                _sample_rows(
                    chance,
                    1,
                    [key],
                    EDGE_CASE_STRINGS,
                    EDGE_CASE_STRINGS,
                    EDGE_CASE_STRINGS,
                    [day, None],
                    EDGE_CASE_STRINGS,
                    [day],
                )
                * 2
            )
            products += _sample_rows(
                chance,
                1,
                [key],
                ["😀" * 255, *EDGE_CASE_STRINGS],
                EDGE_CASE_STRINGS,
                prices,
                [day],
            )
        orders += _sample_rows(
            chance,
            4 if day == low_volume_day else 60,
            [text for text in EDGE_CASE_STRINGS if text is not None]
            + [f"O{n}" for n in range(15)],
            [*EDGE_CASE_TIMESTAMPS, None],
            [*ids * 3, None],
            [*ids * 3, None],
            [0] if day == empty_day else [1, 1, 2, 3, 2**31 - 1, 0, None],
            prices,
            ["USD", "USD", "usd", "", None],
            EDGE_CASE_STRINGS,
            [day],
        )
    customers += [
        (key, "other", None, None, None, None, conflict_day) for key in ("C1", None)
    ]
    orders += [
        ("O-new", None, "C-none", "P-none", 1, None, None, None, orphan_day),
        ("O-long", None, None, None, 0, None, "USD" + " " * 8, "x" * 51, oversize_day),
        (None, None, "C1", "C1", 1, None, None, None, null_id_day),
        (
            None,
            EDGE_CASE_TIMESTAMPS[0],
            "C1",
            "C1",
            1,
            None,
            None,
            None,
            no_products_day,
        ),
    ]
    return {
        "shop_customers": customers,
        "shop_products": [row for row in products if row[-1] != no_products_day],
        "shop_orders": [row for row in orders if row[-1] != no_orders_day],
    }


def _generate_education_tables(chance: random.Random) -> dict[str, list[tuple]]:
    percentages = [None, NAN, -4.0, 0.0, 55.5, 80.0, 85.0, 85.0, 99.9, 100.0, 130.0]
    measures = {
        name: percentages
        for name, data_type in RECORD_SCHEMA.items()
        if data_type == "double"
    }
    measures["enrolled_students"] = [None, NAN, 0.0, 0.0, 11.0, 30.0]
    measures["learning_growth_index"] = [None, NAN, -0.5, 0.3, 0.32, 0.4, 0.42, 1.5]
    districts = [
        "d'arn-east 4b",
        "\tD'ARN-EAST 4B\xa0",
        "élan  nord",
        " ÉLAN  NORD",
        " ",
        None,
    ]
    records = _sample_rows(
        chance,
        400,
        ["hot"] * 6 + [None, "", *(f"S{n}" for n in range(10))],
        ["One", "One", "one", None],
        [2020, 2021, 2023, 2024, 1999, None],
        districts,
        [1, 1, 2, 12, None],
        ["m", "MALE", "F", "Female", " m", "x", "", None],
        *measures.values(),
        ["a.csv", "b.csv"],
    )
    records.append(("lone", None, None, None, 7, None, *[NAN] * len(measures), "a.csv"))
    files = {
        "usual.csv": [
            "school_id,school_name,academic_year,district,grade,gender,enrolled_students",
            'N1,"Hill, ""Upper"" School",2021, north ,1,m,30',
            'N1,"Hill, ""Upper"" School",2021, north ,1,m,30',
            "",
            'N2,"",2022-23,,KG,F,NaN',
            "N3,Short",
            " ",
            'N4,"' + 'a"",' * 5000 + '",99999999999,back\\,+2,,.5',
        ],
        "reordered.csv": [
            '"grade",extra,avg_exam_score,"a,b",school_id',
            '2,x,-7.25,"1,2",N5',
        ],
        "misspelt.csv": ["School_ID, district,gender,", "N6,east,f,"],
        "header only.csv": ["school_id,academic_year,district,grade,gender"],
        "no header.csv": ["", "N7,2020"],
        "upper.CSV": ["school_id", "N8"],
        "old.csv.bak": ["school_id", "N9"],
    }
    lines = [
        (name, 3 * n + 2, line)
        for name, file_lines in files.items()
        for n, line in enumerate(file_lines)
    ]
    chance.shuffle(lines)
    return {
        "school_enrollment": [(3 * n - 9, *row) for n, row in enumerate(records)],
        "enrollment_lines": lines,
    }


def _generate_taxi_tables(chance: random.Random) -> dict[str, list[tuple]]:
    rides = _sample_rows(
        chance,
        200,
        [1, 2, 3, None],
        [*EDGE_CASE_TIMESTAMPS, None],
        to_decimals(
            "-2.55", "0.00", "12.00", "12.01", "30.00", "30.01", "99999999.99", None
        ),
        to_decimals("2.00", "2.00", "0.01", "9.00", "9.01", "0.00", "-1.00", None),
        [0, 1, 4, -1, None],
        [-73.98765432101234, -75.0, -72.0, -71.9, 0.0, NAN, float("inf"), None],
        [40.7, 40.7, 40.0, 42.0, 42.1, 1e-300, NAN, None],
    )
    return {"taxi_rides": rides}


def _generate_web_order_tables(chance: random.Random) -> dict[str, list[tuple]]:
    countries = [
        "IN",
        "IN",
        "IN",
        "in",
        "US",
        "UK",
        "",
        "a/b=%+ {é}",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    amounts = to_decimals(
        "-1.00", "49.99", "50.00", "200.00", "209.99", "210.00", "499.99", "500.00"
    )
    orders = _sample_rows(
        chance,
        150,
        EDGE_CASE_STRINGS,
        [datetime(2024, 1, 15, 23, 59, 59, 999999), datetime(2024, 1, 20), None],
        [*countries, None],
        [*amounts, *to_decimals("1500.00", "3000.00", "4000.00", None)],
        ["CREATED", "PAID", "CANCELLED", "created", "PAID ", "", None],
    )
    return {"web_orders": [(n, *row) for n, row in enumerate(orders)]}


def _generate_pos_tables(chance: random.Random) -> dict[str, list[tuple]]:
    days = ["2025-10-09", "2025-10-10", "2025-11-10", "2025-11-11"] * 3
    transactions = _sample_rows(
        chance,
        500,
        [1, 2, None],
        [7, 7, None],
        ["Quay", ""],
        [
            *days,
            "2025-10-32",
            "2025-10-2",
            "2025-10-20 ",
            "2025-10-20T00",
            "17/10/2025",
            None,
        ],
        [501, 502, 502, None],
        EDGE_CASE_STRINGS,
        [1, 1, 2, -1, None],
        to_decimals("1.00"),
        to_decimals("50.00", "50.01", "-3.33", "9999999999.99", None),
        [77],
        [None, None, "a", "B"],
    )
    null_measures_row = (
        3,
        8,
        None,
        "2025-10-15",
        503,
        "bare",
        None,
        None,
        None,
        None,
        None,
    )
    return {"pos_transactions": [*transactions, null_measures_row]}
