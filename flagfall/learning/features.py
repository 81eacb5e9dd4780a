"""Trip feature expressions that treat implausible values as missing."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, log2, when

from flagfall.functions.codes import RATE_CODES

# Approximate citywide values used to impute missing readings.
MINUTES_PER_MILE = 5.0
DEFAULT_MILES = 2.0


@dataclass(frozen=True)
class ReadingBounds:
    """Valid ranges for meter readings. Out-of-range values are treated as missing; the trip is not dropped."""

    miles_between: tuple[float, float] = (0.05, 200.0)
    minutes_between: tuple[float, float] = (1, 360)
    # Upper bound for flat or negotiated fares, which are whole-dollar amounts.
    highest_fixed_fare: float = 500

    def miles(self) -> Column:
        """Return the trip distance, or null if it is out of range."""
        return when(
            col("trip_distance").between(*self.miles_between), col("trip_distance")
        )

    def minutes(self) -> Column:
        """Return the trip duration, or null if it is out of range."""
        return when(
            col("trip_duration_min").between(*self.minutes_between),
            col("trip_duration_min"),
        )


CITY_READING_BOUNDS = ReadingBounds()


def known_rate_code() -> Column:
    """Return the rate code, or null if it is not a published code."""
    return when(col("rate_code_id").isin(*RATE_CODES), col("rate_code_id"))


def trip_size(miles: Column, minutes: Column) -> Column:
    """Combine distance and duration into a value roughly proportional to the expected fare under any tariff."""
    return 1 + miles + minutes / MINUTES_PER_MILE


def log2_bucket(column: Column | str, steps: int = 1) -> Column:
    """Bucket a positive value on a log2 scale, with ``steps`` buckets per doubling."""
    return floor(log2(column) * steps)
