SELECT
    time_slot,
    row_number() OVER (PARTITION BY time_slot ORDER BY round(avg(revenue_per_mile), 6) DESC, pu_borough, pu_zone)
        AS place,
    pu_borough, pu_zone, count(*) AS total_trips, sum(total_amount) AS gross_revenue,
    avg(revenue_per_mile) AS avg_revenue_per_mile
FROM $fct_trips
WHERE pu_zone IS NOT NULL AND time_slot IS NOT NULL AND revenue_per_mile IS NOT NULL
GROUP BY time_slot, pu_borough, pu_zone
HAVING total_trips >= 10
QUALIFY place <= 10
