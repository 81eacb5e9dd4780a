"""Impact analysis for a new version of the zone lookup before it is adopted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, explode

from flagfall.datasets import Extract
from flagfall.operators.changes import CHANGE_TYPE_COLUMN, diff_rows
from flagfall.plans.facts import ROUTE_KEY
from flagfall.plans.measures import total_trips


def diff_zone_versions(
    current: DataFrame, revised: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return inserted, updated and deleted zones, with the number of trips that start or end in each."""
    trip_locations = trips.select(
        explode(array_distinct(array(*ROUTE_KEY))).alias("location_id")
    )
    trip_counts = trip_locations.groupBy("location_id").agg(total_trips())
    changes = diff_rows(current, revised, "location_id").join(
        trip_counts, "location_id", "left"
    )
    return changes.select(CHANGE_TYPE_COLUMN, *revised.columns, "total_trips").fillna(
        0, "total_trips"
    )


def zone_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in an extract's revised zone lookup and how many trips each affects."""
    extract = Extract(spark, data_dir)
    return diff_zone_versions(
        extract.zones(), extract.revised_zones(), extract.facts(*ROUTE_KEY)
    )
