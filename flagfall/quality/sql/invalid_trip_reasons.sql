SELECT
    taxi_type, vendor_id, count(*) AS row_count,
    count(*) FILTER (is_invalid_trip) AS invalid_rows,
    avg(is_invalid_trip::INT) AS invalid_share,
    count(*) FILTER (fare_amount <= 0) AS bad_fare,
    count(*) FILTER (trip_distance <= 0) AS bad_distance,
    count(*) FILTER (total_amount <= 0) AS bad_total,
    count(*) FILTER (trip_duration_min <= 0) AS bad_duration,
    count(*) FILTER (passenger_count <= 0) AS bad_passengers
FROM $int_trips_unioned
GROUP BY ALL
