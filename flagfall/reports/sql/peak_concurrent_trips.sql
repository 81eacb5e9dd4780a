WITH steps AS (
    SELECT
        taxi_type,
        unnest([pickup_datetime, dropoff_datetime, pickup_datetime::DATE::TIMESTAMP]) AS instant,
        unnest([1, -1, 0]) AS step
    FROM $fct_trips
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
),
levels AS (SELECT *, (sum(step) OVER (PARTITION BY taxi_type ORDER BY instant))::BIGINT AS under_way FROM steps)
SELECT
    taxi_type, instant::DATE AS trip_date, count(*) FILTER (step = 1) AS trips_started,
    max(under_way) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
HAVING trips_started > 0
