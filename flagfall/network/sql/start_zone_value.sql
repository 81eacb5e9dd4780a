WITH RECURSIVE trips AS (
    SELECT time_slot, origin, destination, total_amount, trip_duration_min
    FROM $listed_trips
    WHERE time_slot IS NOT NULL AND total_amount IS NOT NULL AND trip_duration_min IS NOT NULL
),
shifts(fares, time_slot, location_id, start_trips, expected_revenue, expected_minutes) AS (
    SELECT 1, time_slot, origin, count(*), avg(total_amount), avg(trip_duration_min)
    FROM trips
    GROUP BY time_slot, origin
    UNION ALL
    SELECT
        (SELECT max(fares) + 1 FROM shifts), trips.time_slot, origin, count(*),
        avg(total_amount + ifnull(expected_revenue, 0)), avg(trip_duration_min + ifnull(expected_minutes, 0))
    FROM trips LEFT JOIN shifts ON shifts.time_slot = trips.time_slot AND location_id = destination
    WHERE (SELECT max(fares) FROM shifts) < 8
    GROUP BY trips.time_slot, origin
)
SELECT * EXCLUDE (fares), 60 * expected_revenue / expected_minutes AS revenue_per_hour FROM shifts WHERE fares = 8
