SELECT
    *,
    if(avg_revenue_per_mile IS NULL, NULL, rank() OVER (ORDER BY round(avg_revenue_per_mile, 6) DESC)) AS revenue_rank
FROM (
    SELECT
        pu_borough, time_slot, count(*) AS total_trips, sum(total_amount) AS gross_revenue,
        avg(revenue_per_mile) AS avg_revenue_per_mile
    FROM $fct_trips
    WHERE pu_borough IS NOT NULL AND time_slot IS NOT NULL
    GROUP BY ALL
)
