WITH kept AS (
    SELECT DISTINCT ON (trip_id) *
    FROM $keyed_rows
    WHERE is_paid
    ORDER BY trip_id, _source_file DESC, passenger_count, trip_distance, rate_code_id, payment_type,
        fare_amount, tip_amount, total_amount, calculated_total, is_airport_trip
)
SELECT
    trip_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, vendor_id, taxi_type,
    payment_type, payment_type_desc, rate_code_id, rate_code_desc, _source_file,
    origin.borough AS pu_borough, origin.zone AS pu_zone, target.borough AS do_borough, target.zone AS do_zone,
    time_slot, hour_of_day, day_of_week_name, is_weekend,
    passenger_count, trip_distance, trip_duration_min, is_airport_trip,
    fare_amount, tip_amount, total_amount, calculated_total, reporting_gap, reconciliation_status,
    total_amount / trip_distance AS revenue_per_mile,
    total_amount / trip_duration_min AS revenue_per_min,
    tip_amount / fare_amount AS tip_rate,
    total_amount / passenger_count AS revenue_per_passenger
FROM kept
LEFT JOIN taxi_zone_lookup AS origin ON origin.locationid = pu_location_id
LEFT JOIN taxi_zone_lookup AS target ON target.locationid = do_location_id
LEFT JOIN $dim_time ON hour_timestamp = date_trunc('hour', pickup_datetime)
