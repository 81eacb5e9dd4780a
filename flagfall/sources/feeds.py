"""Schemas and file and table naming for the two trip feeds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring, when
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCE_FILE = "_source_file"
# Alternative name that the source file column may have before loading.
LANDED_FILE = "file_name"


@dataclass(frozen=True)
class Feed:
    """A taxi fleet's data feed, published as one trip file per month."""

    name: str
    pickup_column: str
    dropoff_column: str
    serves_airports: bool
    reports_trip_type: bool

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}_tripdata"

    @property
    def landed_table(self) -> str:
        return f"landed_{self.name}_tripdata"

    @property
    def staging_model(self) -> str:
        return f"stg_{self.name}_tripdata"

    @property
    def schema(self) -> StructType:
        """The raw schema that staging reads. Source files may have missing or extra columns."""
        long_type = LongType()
        double_type = DoubleType()
        timestamp_type = TimestampNTZType()
        string_type = StringType()
        column_types = {
            "vendorid": long_type,
            self.pickup_column: timestamp_type,
            self.dropoff_column: timestamp_type,
            "passenger_count": long_type,
            "trip_distance": double_type,
            "ratecodeid": long_type,
            "store_and_fwd_flag": string_type,
            "pulocationid": long_type,
            "dolocationid": long_type,
            "payment_type": long_type,
            "fare_amount": double_type,
            "extra": double_type,
            "mta_tax": double_type,
            "tip_amount": double_type,
            "tolls_amount": double_type,
            "improvement_surcharge": double_type,
            "total_amount": double_type,
            "congestion_surcharge": double_type,
            **({"airport_fee": double_type} if self.serves_airports else {}),
            **({"trip_type": long_type} if self.reports_trip_type else {}),
            "cbd_congestion_fee": double_type,
            SOURCE_FILE: string_type,
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )


YELLOW = Feed(
    "yellow",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    serves_airports=True,
    reports_trip_type=False,
)
GREEN = Feed(
    "green",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    serves_airports=False,
    reports_trip_type=True,
)
FEEDS = (YELLOW, GREEN)


def list_source_files(df: DataFrame) -> list[str]:
    """Return the distinct ``_source_file`` values, sorted. Each feed has one file per month."""
    return sorted(
        row[SOURCE_FILE] for row in df.select(SOURCE_FILE).distinct().collect()
    )


def file_month_number(file_name: Column) -> Column:
    """Parse a file name's month into an index comparable to ``to_month_index``, or null if it has none."""
    suffix = substring(file_name, -15, 15)
    year = substring(suffix, 1, 4).try_cast("int")
    month = substring(suffix, 6, 2).try_cast("int")
    return when(suffix.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\.parquet"), year * 12 + month)
