SELECT
    breakdown, label, count(*) AS total_trips, sum(total_amount) AS gross_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY breakdown) AS trip_share,
    rank() OVER (PARTITION BY breakdown ORDER BY count(*) DESC) AS demand_rank
FROM (
    SELECT
        unnest(['day', 'hour']) AS breakdown,
        unnest([day_of_week_name, strftime(pickup_datetime, '%H')]) AS label,
        total_amount
    FROM $fct_trips
    WHERE pickup_datetime IS NOT NULL
)
GROUP BY breakdown, label
