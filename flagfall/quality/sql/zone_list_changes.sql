WITH changes AS (
    SELECT if(locationid IN (SELECT locationid FROM taxi_zone_lookup), 'update', 'insert') AS change_type, *
    FROM (FROM taxi_zone_revision EXCEPT FROM taxi_zone_lookup)
    UNION ALL
    SELECT 'delete', * FROM taxi_zone_lookup ANTI JOIN taxi_zone_revision USING (locationid)
)
SELECT change_type, locationid AS location_id, borough, zone, service_zone, count(trip_id) AS total_trips
FROM changes LEFT JOIN $fct_trips ON locationid IN (pu_location_id, do_location_id)
GROUP BY ALL
