WITH cells AS (
    SELECT
        day_of_week_name, hour_of_day, time_slot, is_weekend, taxi_type,
        count(*) AS total_trips,
        sum(total_amount) AS gross_revenue,
        avg(trip_duration_min) AS avg_trip_duration_min,
        avg(total_amount / trip_distance) AS avg_revenue_per_mile,
        dayofweek(pickup_datetime) + 1 AS day_of_week_num
    FROM $fct_trips
    GROUP BY ALL
)
SELECT *, 1 + (SELECT count(*) FROM cells AS busier WHERE busier.total_trips > cells.total_trips) AS demand_rank
FROM cells
