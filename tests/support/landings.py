"""Helpers for writing test files to landing directories. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

from tests.support.building import write_lines
from tierline.plans.retail import bronze
from tierline.plans.shop import staging
from tierline.plans.taxi.rides import RIDES_SCHEMA


def sale(
    transaction_id="T1", day=5, store="S1", quantity=1, price="10.00", currency="USD"
) -> str:
    """Build one CSV line for a sales batch."""
    return f"{transaction_id},2025-01-{day:02} 12:00:00,{store},P1,{quantity},{price},0,{currency}"


def write_sales_batch(landing_dir: Path, month: int, *sales: str) -> datetime:
    """Write a sales batch plus the product and store files, and return its arrival time."""
    arrived_at = datetime(2025, month, 1, 2, 0, 0, 500)
    path = bronze.SALES_FEED.path(
        str(landing_dir), arrived_at.strftime(bronze.FILE_TIMESTAMP_FORMAT)
    )
    write_lines(path, ",".join(bronze.SALES_SCHEMA), *sales)
    write_lines(
        landing_dir / bronze.PRODUCTS_FILE,
        ",".join(bronze.PRODUCTS_SCHEMA),
        "P1,Mug,Home,Acme,9.5",
    )
    write_lines(
        landing_dir / bronze.STORES_FILE,
        ",".join(bronze.STORES_SCHEMA),
        "S1,One,N,DE",
        "S2,Two,S,FR",
    )
    return arrived_at


def make_order(order_id="O1", hour=10, **overrides) -> dict:
    """Build one record for a shop order file."""
    return {
        "status": "placed",
        "order_id": order_id,
        "order_timestamp": (
            None if hour is None else f"2025-12-01T{hour:02}:00:00.000001"
        ),
        "customer_id": "C1",
        "product_id": "A1",
        "quantity": 1,
        "total_amount": 4.95,
        "currency": "USD",
        **overrides,
    }


def shop_file_path(landing_dir: Path, table_name: str, day: date) -> str:
    """Return the path of a staging table's source file for the given day."""
    return staging.FEEDS[table_name].path(
        str(landing_dir), day.strftime(staging.FILE_DATE_FORMAT)
    )


def write_shop_day(
    landing_dir: Path,
    day: int,
    orders=(make_order(),),
    customers=("C1,Ann,Ash,ann@mail.example,2024-01-01,DE",),
    products=("A1,Mug,Home,4.95",),
) -> date:
    """Write the shop files for a day in December and return its date; ``None`` omits a file."""
    file_date = date(2025, 12, day)
    for table_name, lines in (
        (staging.CUSTOMERS, customers),
        (staging.PRODUCTS, products),
    ):
        if lines is not None:
            header = ",".join(staging.FEEDS[table_name].columns)
            write_lines(
                shop_file_path(landing_dir, table_name, file_date), header, *lines
            )
    if orders is not None:
        write_lines(
            shop_file_path(landing_dir, staging.ORDERS, file_date),
            json.dumps(list(orders), indent=1),
        )
    return file_date


def write_rides(path: Path, *rides: tuple) -> str:
    """Write a rides CSV from (ID, day in January, fare, distance, passengers) tuples."""
    lines = (
        f"{ride_id},2025-01-{day:02} 10:00:00,{fare},{distance},{passengers},-73.9,40.7"
        for ride_id, day, fare, distance, passengers in rides
    )
    return write_lines(path, ",".join(RIDES_SCHEMA), *lines)
