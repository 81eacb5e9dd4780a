SELECT
    day_of_week_name, time_slot,
    row_number() OVER (
        PARTITION BY day_of_week_name, time_slot
        ORDER BY round(avg(revenue_per_mile), 6) DESC, pu_borough, pu_zone, do_borough, do_zone
    ) AS place,
    pu_borough, pu_zone, do_borough, do_zone, count(*) AS total_trips,
    avg(revenue_per_mile) AS avg_revenue_per_mile, avg(trip_duration_min) AS avg_trip_duration_min
FROM $fct_trips
WHERE pu_zone IS NOT NULL AND do_zone IS NOT NULL AND time_slot IS NOT NULL AND revenue_per_mile IS NOT NULL
GROUP BY day_of_week_name, time_slot, pu_borough, pu_zone, do_borough, do_zone
HAVING total_trips >= 5
QUALIFY place <= 3
