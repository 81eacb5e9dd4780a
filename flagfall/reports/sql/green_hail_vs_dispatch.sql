SELECT
    borough AS pu_borough, time_slot, trip_type_desc, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY borough, time_slot) AS type_share,
    avg(total_amount) AS avg_fare, avg(total_amount / trip_distance) AS avg_revenue_per_mile
FROM $stg_green_tripdata
LEFT JOIN taxi_zone_lookup ON locationid = pu_location_id
LEFT JOIN $dim_time ON hour_timestamp = date_trunc('hour', pickup_datetime)
WHERE NOT is_invalid_trip AND payment_type IN (1, 2)
GROUP BY borough, time_slot, trip_type_desc
