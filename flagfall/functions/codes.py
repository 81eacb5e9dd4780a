"""Label lookups for the numeric codes in a trip record."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Published labels for the payment type, rate and trip type codes.
PAYMENT_TYPES = {
    0: "Flex Fare",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}
RATE_CODES = {
    1: "Standard",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group Ride",
}
TRIP_TYPES = {1: "Street-hail", 2: "Dispatch"}

FLEX, CARD, CASH = 0, 1, 2
REVENUE_PAYMENT_TYPES = (CARD, CASH)

# Meter vendors whose conventions for calculating fare totals are known and therefore tolerated.
KNOWN_VENDORS = (1, 2, 6, 7)


def decode(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map a code to its label, using ``default`` for unmapped or null codes."""
    return coalesce(
        *[when(code == value, label) for value, label in labels.items()], lit(default)
    )


def payment_label(code: Column) -> Column:
    """Map a payment type code to its label."""
    return decode(code, PAYMENT_TYPES, "Other")


def rate_label(code: Column) -> Column:
    """Map a rate code to its label."""
    return decode(code, RATE_CODES, "Unknown")


def trip_type_label(code: Column) -> Column:
    """Map a trip type code (street hail or dispatch) to its label."""
    return decode(code, TRIP_TYPES, "Unknown")
