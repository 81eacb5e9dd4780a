WITH trips AS $fct_trips,
starts(location_id, hour_of_day, n) AS (SELECT pu_location_id, hour(pickup_datetime), count(*) FROM trips GROUP BY ALL),
stops(location_id, hour_of_day, n) AS (SELECT do_location_id, hour(dropoff_datetime), count(*) FROM trips GROUP BY ALL)
SELECT
    location_id, hour_of_day, ifnull(starts.n, 0) AS pickups, ifnull(stops.n, 0) AS dropoffs,
    dropoffs - pickups AS net_inflow,
    (sum(net_inflow) OVER (PARTITION BY location_id ORDER BY hour_of_day))::BIGINT AS running_inflow
FROM starts FULL JOIN stops USING (location_id, hour_of_day)
WHERE location_id IS NOT NULL AND hour_of_day IS NOT NULL
