SELECT
    pu_zone, pu_borough, time_slot, day_of_week_name, is_weekend, taxi_type,
    count(*) AS total_trips,
    sum(total_amount) AS gross_revenue,
    avg(total_amount / trip_distance) AS avg_revenue_per_mile,
    avg(trip_distance) AS avg_trip_distance,
    avg(trip_duration_min) AS avg_trip_duration_min
FROM $fct_trips
GROUP BY ALL
