SELECT
    pu_zone, pu_borough, hour_of_day, time_slot, is_weekend, taxi_type,
    count(*) AS total_trips,
    avg(trip_duration_min) AS avg_trip_duration_min,
    avg(total_amount / trip_distance) AS avg_revenue_per_mile,
    avg(total_amount / trip_duration_min) AS avg_revenue_per_min,
    sum(total_amount) AS gross_revenue,
    count(*) / nullif(count(DISTINCT hour(pickup_datetime)), 0) AS trips_per_hour
FROM $fct_trips
GROUP BY ALL
