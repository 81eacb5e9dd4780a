"""Prepare trips as edges between known zones."""

from pyspark.sql import DataFrame

from flagfall.operators.joins import broadcast_if_small


def filter_to_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips with both endpoints in ``zones``, renaming those columns to ``origin`` and ``destination``."""
    trips = trips.withColumnsRenamed(
        {"pu_location_id": "origin", "do_location_id": "destination"}
    )
    for join_key in ("origin", "destination"):
        trips = trips.join(
            broadcast_if_small(zones.select("location_id").toDF(join_key)),
            join_key,
            "left_semi",
        )
    return trips
