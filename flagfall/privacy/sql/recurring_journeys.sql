WITH days AS (
    SELECT
        pu_location_id, do_location_id, day_of_week_name,
        60 * hour(pickup_datetime) + minute(pickup_datetime) // 15 * 15 AS start_minute,
        pickup_datetime::DATE AS day, count(*) AS trips
    FROM $fct_trips
    WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *, day - 7 * (row_number() OVER pattern)::INT AS island
    FROM days
    WINDOW pattern AS (PARTITION BY pu_location_id, do_location_id, day_of_week_name, start_minute ORDER BY day)
)
SELECT
    pu_location_id, do_location_id, day_of_week_name, start_minute, sum(trips)::BIGINT AS total_trips,
    count(*) AS weeks_seen, min(day) AS first_date, max(day) AS last_date, max(streak) AS longest_streak
FROM (
    SELECT *, count(*) OVER (PARTITION BY pu_location_id, do_location_id, start_minute, island) AS streak FROM islands
)
GROUP BY ALL
HAVING weeks_seen >= 4
