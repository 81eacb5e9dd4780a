WITH fees AS (SELECT trip_id, max(cbd_congestion_fee) AS fee FROM $keyed_rows WHERE is_paid GROUP BY ALL)
SELECT
    pu_borough, if(pickup_datetime < DATE '2025-01-05', 'before', 'after') AS period,
    count(*) AS total_trips,
    count(*) FILTER (fee > 0) AS charged_trips,
    sum(greatest(fee, 0)) AS fee_revenue,
    avg(total_amount) AS avg_fare,
    median(60 * trip_distance / trip_duration_min) AS median_mph
FROM $fct_trips JOIN fees USING (trip_id)
WHERE pu_borough IS NOT NULL AND pickup_datetime::DATE - DATE '2025-01-05' BETWEEN -56 AND 55
GROUP BY ALL
