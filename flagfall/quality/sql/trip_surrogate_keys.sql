SELECT DISTINCT
    trip_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, vendor_id, taxi_type,
    exact_fare AS fare_amount, exact_total AS total_amount
FROM $keyed_rows
