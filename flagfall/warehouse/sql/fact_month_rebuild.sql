WITH versions AS (
    SELECT *, false AS is_rebuilt FROM $fct_trips
    UNION ALL
    SELECT *, true FROM $fct_trips_merge_by_file
)
SELECT
    taxi_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, _source_file,
    count(*) AS total_trips, sum(total_amount) AS gross_revenue, is_rebuilt
FROM versions
WHERE is_rebuilt = ((pickup_month IN ('2024-11', '2024-12', '2025-01')) IS TRUE)
GROUP BY ALL
