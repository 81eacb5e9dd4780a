-- The staged rows with their trip id, their amounts at nine decimals and whether they earn revenue.
SELECT
    *,
    TRY_CAST(fare_amount::VARCHAR AS DECIMAL(38, 9)) AS exact_fare,
    TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9)) AS exact_total,
    md5(array_to_string(list_transform(
        [pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR, pu_location_id::VARCHAR, do_location_id::VARCHAR,
         vendor_id::VARCHAR, taxi_type, exact_fare::VARCHAR, exact_total::VARCHAR],
        lambda part: ifnull(part, '_null_')), '-')) AS trip_id,
    (NOT is_invalid_trip AND payment_type IN (1, 2)) IS TRUE AS is_paid
FROM $int_trips_unioned
