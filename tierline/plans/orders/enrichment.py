"""Enrich orders with coupon code and payment method, two later additions to the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.draws import keyed_uniform, weighted_choice
from tierline.functions.values import bucketize, first_match, lookup_value

# Minimum order amount for each coupon.
COUPON_THRESHOLDS = {"SAVE300": 3000, "SAVE150": 1500, "FLAT50": 500}

# Payment method weights for paid orders, keyed by exclusive upper bound on the amount. Larger
# paid orders use the default weights, and cancelled orders have their own.
PAYMENT_WEIGHTS_BY_AMOUNT = {
    1000: {"COD": 0.6, "UPI": 0.4},
    4000: {"COD": 0.3, "UPI": 0.35, "CARD": 0.35},
}
DEFAULT_PAYMENT_WEIGHTS = {"UPI": 0.4, "CARD": 0.6}
CANCELLED = {"REFUNDED": 0.5, None: 0.5}


def coupon_code() -> Column:
    """Return the highest-value coupon the order amount qualifies for, or null if none applies."""
    return bucketize(F.col("amount"), COUPON_THRESHOLDS)


def payment_method(seed: int = 0) -> Column:
    """Sample a deterministic placeholder payment method per order, weighted by status and amount."""
    random_value = keyed_uniform(F.col("order_id"), "payment_method", seed)
    paid_method = first_match(
        (
            (F.col("amount") < upper_bound, weighted_choice(random_value, weights))
            for upper_bound, weights in PAYMENT_WEIGHTS_BY_AMOUNT.items()
        ),
        default=weighted_choice(random_value, DEFAULT_PAYMENT_WEIGHTS),
    )
    method_by_status = {
        "CREATED": "NOT COMPLETED",
        "CANCELLED": weighted_choice(random_value, CANCELLED),
        "PAID": paid_method,
    }
    return lookup_value(F.col("status"), method_by_status)


def enrich(orders_df: DataFrame) -> DataFrame:
    """Add ``coupon_code`` and ``payment_method``."""
    return orders_df.withColumns(
        {"coupon_code": coupon_code(), "payment_method": payment_method()}
    )
