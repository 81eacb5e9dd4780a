SELECT trip_id, taxi_type, pu_borough, pickup_datetime, time_slot, total_amount, revenue_per_mile,
    n / ceil(n / 100) AS sample_weight
FROM (
    SELECT *, count(*) OVER stratum AS n, row_number() OVER (stratum ORDER BY trip_id) AS place
    FROM $fct_trips
    WINDOW stratum AS (PARTITION BY taxi_type, pu_borough)
)
WHERE place <= ceil(n / 100)
