-- The fact rows whose two ends are both in the zone list.
SELECT *, pu_location_id AS origin, do_location_id AS destination
FROM $fct_trips
WHERE pu_location_id IN (SELECT locationid FROM taxi_zone_lookup)
    AND do_location_id IN (SELECT locationid FROM taxi_zone_lookup)
