SELECT
    pu_borough, pu_zone, hour_of_day, count(*) AS total_trips,
    count(DISTINCT pickup_datetime::DATE) AS active_days,
    count(*) / count(DISTINCT pickup_datetime::DATE) AS trips_per_active_hour,
    sum(trip_duration_min)::BIGINT AS occupied_minutes,
    avg(trip_duration_min) AS avg_trip_duration_min,
    avg(revenue_per_min) AS avg_revenue_per_min
FROM $fct_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
