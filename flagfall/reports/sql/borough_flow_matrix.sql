SELECT
    time_slot, pu_borough, do_borough, count(*) AS total_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY time_slot, pu_borough) AS origin_share,
    sum(total_amount) AS gross_revenue, avg(revenue_per_mile) AS avg_revenue_per_mile,
    median(trip_duration_min) AS median_duration_min
FROM $fct_trips
GROUP BY time_slot, pu_borough, do_borough
