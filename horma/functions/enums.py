"""Case-insensitive normalization of enum columns."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    translate,
    try_element_at,
    when,
)

# Canonical values for purchase order status and customer sex, as stored in the tables.
PENDING = "Pendiente"
CONFIRMED = "Confirmado"
IN_TRANSIT = "En camino"
RECEIVED = "Recibido"
CANCELLED = "Cancelado"
STATUSES = (PENDING, CONFIRMED, IN_TRANSIT, RECEIVED, CANCELLED)
SEXES = ("F", "M")


def normalize_enum(value: Column, allowed: Sequence[str]) -> Column:
    """Return the case-insensitive match for `value` in the ASCII list `allowed`, or null."""
    canonical_map = create_map(
        *[lit(text) for entry in allowed for text in (entry.lower(), entry)]
    )
    lowered = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return when(value.isin(*allowed), value).otherwise(
        try_element_at(canonical_map, lowered)
    )


def order_status(column: str = "status") -> Column:
    """Return the canonical order status, or null if it isn't one of `STATUSES`."""
    return normalize_enum(col(column), STATUSES)


def status_is(*statuses: str) -> Column:
    """Check whether an order has one of the given statuses. Never null, so safe to negate."""
    return coalesce(order_status().isin(*statuses), lit(False))
