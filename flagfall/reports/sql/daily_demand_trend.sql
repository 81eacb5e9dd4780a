WITH counts AS (SELECT taxi_type, pickup_datetime::DATE AS day, count(*) AS n FROM $fct_trips GROUP BY ALL),
calendar AS (
    SELECT unnest(['yellow', 'green']) AS taxi_type, day::DATE AS trip_date
    FROM generate_series(DATE '2024-01-01', DATE '2025-03-31', INTERVAL 1 DAY) AS days(day)
),
compared AS (
    SELECT
        taxi_type, trip_date,
        sum(if(day = trip_date, n, 0))::BIGINT AS total_trips,
        sum(if(trip_date - day BETWEEN 0 AND 6, n, 0)) / 7 AS avg_7_days,
        sum(if(trip_date - day IN (7, 14, 21, 28), n, 0)) / 4 AS usual_trips
    FROM calendar LEFT JOIN counts USING (taxi_type)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN usual_trips = 0 THEN 'no_history'
        WHEN total_trips > 2 * usual_trips THEN 'surge'
        WHEN 2 * total_trips < usual_trips THEN 'slump'
        ELSE 'normal'
    END AS demand_flag
FROM compared
