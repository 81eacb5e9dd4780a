WITH trips AS $fct_trips,
waits AS (
    SELECT
        ended.do_location_id AS location_id, hour(ended.dropoff_datetime) AS hour_of_day,
        (epoch_us(begun.pickup_datetime) - epoch_us(ended.dropoff_datetime)) / 1e6 AS wait
    FROM (FROM trips WHERE dropoff_datetime IS NOT NULL AND do_location_id IS NOT NULL) AS ended
    ASOF LEFT JOIN (FROM trips WHERE pickup_datetime IS NOT NULL) AS begun
        ON begun.pu_location_id = ended.do_location_id AND ended.dropoff_datetime < begun.pickup_datetime
)
SELECT
    location_id, hour_of_day, count(*) AS dropoffs,
    count(*) FILTER (wait <= 3600) AS followed_dropoffs,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds,
    max(wait) FILTER (wait <= 3600) AS max_wait_seconds
FROM waits
GROUP BY ALL
